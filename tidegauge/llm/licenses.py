"""License notice detection by diagonal voting, using only built-in Spark functions.

Each word n-gram is hashed and joined to its positions in the templates. A match votes for its diagonal:
the word offset at which the template would start. An inserted or deleted word shifts the rest of a notice
to an adjacent diagonal, so nearby diagonals are merged. Spans with enough votes are then verified by their
word-level edit distance to the template. Texts are scanned once, and only votes are shuffled.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tidegauge.llm.rows import row_key, text_or_empty
from tidegauge.llm.tables import read_table
from tidegauge.operators.planning import MAX_BROADCAST_ROWS

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_WORDS = 3
CHUNK_WORDS = 2048

# (label, phrase) pairs. A document containing the phrase always gets the label.
BASE_PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# (label, text) pairs with the names of public licenses and the opening words of their standard notices.
NOTICE_TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

BASE_PHRASES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), flat AS (
    SELECT doc_id, generate_subscripts(words, 1) - 1 AS start, unnest(words) AS a, unnest(words[2:]) AS b,
           unnest(words[3:]) AS c
    FROM split
), places AS (
    SELECT doc_id, start, CASE
        WHEN a = 'cc' AND b = 'by' THEN 'cc-by'
        WHEN a = 'general' AND b = 'public' AND c = 'license' THEN 'gpl'
        WHEN a = 'all' AND b = 'rights' AND c = 'reserved' THEN 'reserved' END AS label
    FROM flat WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(start) AS first_word,
       max(start) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

_TEMPLATE_SCHEMA = "template INT, label STRING, least_votes INT, symbols MAP<STRING, STRING>, spelling STRING"
_NGRAM_POSITION_SCHEMA = (
    "template INT, size INT, edits INT, offset INT, gram ARRAY<STRING>"
)


def _build_template_tables(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_similarity: float
) -> tuple[DataFrame, DataFrame, list[int], int]:
    """Return the template table, the n-gram position table, the n-gram sizes and the maximum notice span in words.

    Each distinct word of a template is encoded as one character, so character edit distance counts word edits.
    """
    template_rows, ngram_rows = [], []
    for template_id, (label, text) in enumerate(templates):
        words = re.findall(
            WORD_PATTERN,
            text.translate(
                str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
            ),
        )
        max_edits = math.floor(len(words) * (1 - min_similarity) + 1e-9)
        # Each edit breaks at most n of the n-grams, so choose n small enough that at least one still matches.
        n = min(NGRAM_WORDS, len(words) // (max_edits + 1))
        if n < 1:
            raise ValueError(
                f"the template {text!r} has no word that a notice must keep"
            )
        symbols = {word: chr(0x10000 + position) for position, word in enumerate(words)}
        min_votes = len(words) - n + 1 - n * max_edits
        template_rows.append(
            (template_id, label, min_votes, symbols, "".join(map(symbols.get, words)))
        )
        ngram_rows += [
            (template_id, len(words), max_edits, i, words[i : i + n])
            for i in range(len(words) - n + 1)
        ]
    if not ngram_rows:
        raise ValueError("there are no templates")

    def create_lookup_table(rows: list[tuple], ddl: str) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        json_literal = F.lit(json.dumps([dict(zip(schema.names, row)) for row in rows]))
        df = spark.range(1, numPartitions=1).select(
            F.inline(F.from_json(json_literal, ArrayType(schema)))
        )
        return F.broadcast(df) if len(ngram_rows) <= MAX_BROADCAST_ROWS else df

    return (
        create_lookup_table(template_rows, _TEMPLATE_SCHEMA),
        create_lookup_table(ngram_rows, _NGRAM_POSITION_SCHEMA)
        .withColumn("hash", F.xxhash64("gram"))
        .drop("gram"),
        sorted({len(ngram) for *_, ngram in ngram_rows}),
        max(size + 2 * max_edits for _, size, max_edits, *_ in ngram_rows),
    )


def _extract_ngrams(
    docs: DataFrame, ngram_sizes: list[int], max_span: int
) -> DataFrame:
    """Return each n-gram's ``hash`` and ``position``, with the surrounding words (``nearby``) starting at ``origin``.

    Words are first split into overlapping chunks, so row size does not grow with document length.
    A document with no words still produces a row, with position 0.
    """
    lowercase_text = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )

    def build_chunk(start: Column) -> Column:
        origin = F.greatest(start - max_span, F.lit(0))
        chunk_words = F.slice("words", origin + 1, CHUNK_WORDS + 2 * max_span)
        return F.struct(
            start.alias("start"), origin.alias("origin"), chunk_words.alias("nearby")
        )

    chunk_starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(CHUNK_WORDS)
    )
    field_names = [f"word{shift}" for shift in range(ngram_sizes[-1])]
    slice_start = F.col("start") - F.col("origin") + 1
    shifted_words = [
        F.slice("nearby", slice_start + shift, CHUNK_WORDS).alias(name)
        for shift, name in enumerate(field_names)
    ]
    hashes = [
        F.xxhash64(*[F.col("gram")[name] for name in field_names[:n]])
        for n in ngram_sizes
    ]
    return (
        docs.select(
            row_key().alias("key"),
            F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0).alias("words"),
        )
        .select(
            "key",
            F.size("words").alias("n_words"),
            F.transform(chunk_starts, build_chunk).alias("stretches"),
        )
        .select("key", "n_words", F.inline_outer("stretches"))
        .select(
            "*", F.posexplode_outer(F.arrays_zip(*shifted_words)).alias("step", "gram")
        )
        .select("*", F.posexplode_outer(F.array(*hashes)).alias("width_no", "hash"))
        .withColumn("position", F.col("start") + F.coalesce("step", F.lit(0)))
    )


def _count_diagonal_votes(
    ngrams_df: DataFrame, template_ngrams_df: DataFrame
) -> DataFrame:
    """Count votes per document, template and diagonal, keeping the ``context`` words a notice there could span.

    Each document row also casts one vote for a null template, so documents without matches stay in the result.
    """
    is_first_ngram = (F.col("position") == 0) & (F.col("width_no") == 0)
    join_keys = F.when(is_first_ngram, F.array("hash", F.lit(None))).otherwise(
        F.array("hash")
    )
    return (
        ngrams_df.withColumn("hash", F.explode_outer(join_keys))
        .join(template_ngrams_df, "hash", "left")
        .filter("template IS NOT NULL OR hash IS NULL")
        .withColumn("diagonal", F.col("position") - F.col("offset"))
        .withColumn("context_start", F.expr("greatest(diagonal - edits, 0)"))
        .withColumn(
            "context",
            F.expr("slice(nearby, context_start - origin + 1, size + 2 * edits)"),
        )
        .groupBy(
            "key",
            "n_words",
            "template",
            "size",
            "edits",
            "diagonal",
            "context_start",
            "context",
        )
        .agg(F.count("*").alias("votes"))
    )


def _merge_diagonal_bands(votes_df: DataFrame) -> DataFrame:
    """Merge diagonals within a template's maximum edit distance of each other into a ``band`` and sum its ``votes``."""
    window = Window.partitionBy("key").orderBy("template", "diagonal")
    is_band_start = F.coalesce(
        F.col("diagonal") - F.lag("diagonal").over(window) > F.col("edits"), F.lit(True)
    )
    banded_df = votes_df.withColumn(
        "band", F.sum(is_band_start.cast("int")).over(window)
    )
    return banded_df.withColumn(
        "votes", F.sum("votes").over(Window.partitionBy("key", "template", "band"))
    )


def _verify_candidate_spans(diagonals_df: DataFrame) -> DataFrame:
    """Find each band's ``span`` with the lowest edit distance. Either end may be off a diagonal by the allowed edits."""
    expected_start = F.col("diagonal") - F.col("context_start")
    max_edits = F.col("edits")

    def positions_around(position: Column) -> Column:
        return F.sequence(
            *(
                F.least(F.greatest(position + delta, F.lit(0)), F.size("context"))
                for delta in (-max_edits, max_edits)
            )
        )

    def find_best_span(start: Column) -> Column:
        def score_span(stop: Column) -> Column:
            distance = F.levenshtein(
                F.substr("spelled", start + 1, stop - start), "spelling"
            ).alias("distance")
            return F.struct(
                distance,
                (stop - start).alias("length"),
                (start + F.col("context_start")).alias("start"),
            )

        return F.array_min(
            F.transform(positions_around(expected_start + F.col("size")), score_span)
        )

    symbols = F.transform(
        "context",
        lambda word: F.coalesce(F.try_element_at("symbols", word), F.lit("?")),
    )
    return (
        diagonals_df.withColumn("spelled", F.concat_ws("", symbols))
        .groupBy(
            "key", "n_words", "template", "label", "size", "edits", "band", "votes"
        )
        .agg(
            F.min(
                F.array_min(
                    F.transform(positions_around(expected_start), find_best_span)
                )
            ).alias("span")
        )
    )


def find_notices(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = BASE_PHRASES + NOTICE_TEMPLATES,
    min_similarity: float = 0.85,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``notices``: the spans that match a (label, text) pair in ``templates``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, indexed from 0.
    Each notice has a ``first_word``, ``last_word``, ``label``, ``template`` index and ``similarity``
    (1 - edit distance / template word count). Templates too short to allow an edit must match exactly, and
    all their occurrences are reported, including overlapping ones. For longer templates, matches offset by
    no more than the allowed edits are deduplicated to the best one, with ties going to the shortest and
    then the earliest.
    """
    templates_df, template_ngrams_df, ngram_sizes, max_span = _build_template_tables(
        docs.sparkSession, templates, min_similarity
    )
    diagonals_df = _merge_diagonal_bands(
        _count_diagonal_votes(
            _extract_ngrams(docs, ngram_sizes, max_span), template_ngrams_df
        )
    ).join(templates_df, "template", "left")
    notice = F.struct(
        F.col("span.start").cast("bigint").alias("first_word"),
        F.expr("span.start + span.length - 1").cast("bigint").alias("last_word"),
        "label",
        "template",
        (1 - F.col("span.distance") / F.col("size")).alias("similarity"),
    )
    return (
        _verify_candidate_spans(
            diagonals_df.filter("template IS NULL OR votes >= least_votes")
        )
        .groupBy("key", "n_words")
        .agg(
            F.sum(F.when(F.isnull("template"), F.col("votes"))).alias("rows"),
            F.sort_array(
                F.collect_list(F.when(F.col("span.distance") <= F.col("edits"), notice))
            ).alias("notices"),
        )
        .withColumn("row", F.expr("explode(sequence(1, rows))"))
        .select("key.doc_id", F.col("n_words").cast("bigint"), "notices")
    )


def summarise_notices(notices_df: DataFrame) -> DataFrame:
    """Summarise the output of ``find_notices`` run with the default templates.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` give the count, first and last start positions
    (null if none) and labels of the base phrase matches. ``labels`` covers all notices, and ``score`` is the
    highest similarity, or 0 if there are no notices.
    """
    base_notices = F.filter(
        "notices", lambda notice: notice["template"] < len(BASE_PHRASES)
    )

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    return notices_df.select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("bigint").alias("n_base"),
        F.array_min(base_notices["first_word"]).alias("first_word"),
        F.array_max(base_notices["first_word"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)).alias("score"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license labels detected in each document."""
    return summarise_notices(find_notices(read_table(spark, data_dir, "documents")))
