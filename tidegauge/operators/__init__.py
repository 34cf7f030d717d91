"""Reusable DataFrame transformations.

Operators use two table layouts. A *long* table has ``series``, ``obs_date`` and ``obs_value``. A
*panel* has ``obs_date`` and one column per feature. Both may include ``keys``: non-null columns, such
as a market or a user, that identify independent panels. Empty ``keys`` mean a single panel.

Raw rows are always partially aggregated to one row per panel and date before any grouping by panel
alone. A panel's size is therefore bounded by the number of dates, regardless of how many raw rows
its key has, so per-panel window functions and collected lists are safe under any data skew.
"""
