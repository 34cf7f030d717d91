"""Text preprocessing for language model training.

Document operators read the columns ``doc_id`` (an integer) and ``text``. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- each input row produces one output row, including duplicates and rows with a null id;
- other columns are ignored regardless of name, and the ``drop_*`` filters pass them through unchanged;
- empty input produces empty output.
"""
