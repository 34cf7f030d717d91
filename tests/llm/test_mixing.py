"""Tests for weighted source mixing."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import rows
from tidegauge.llm import mixing
from tidegauge.llm.mixing import MixConfig, cycling_weights, mix_documents, mix_report


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {None: 30, "é": 10, "a": 100, "Z": 860, "empty": 0}
    assert cycling_weights(list(sizes)) == {"Z": 1, "a": 2, "empty": 3, "é": 1, None: 2}
    assert mixing.compute_source_targets(sizes, MixConfig(cycling_weights)) == {
        None: 90,
        "é": 30,
        "a": 300,
        "Z": 580,
        "empty": 0,
    }
    half_scale_config = MixConfig({"a": 1, "b": 2}, scale=0.5)
    assert mixing.compute_source_targets(
        {"a": 60, "b": 40, "c": 20}, half_scale_config
    ) == {"a": 20, "b": 40, "c": 0}


def test_assigns_each_draw_to_one_shard_with_hypergeometric_counts():
    quotas = np.array([30_001, 0, 9_000, 1_000, 2])
    offsets, counts = np.array(
        [mixing.compute_shard_draws(quotas, 397, shard, 0) for shard in range(397)]
    ).transpose(1, 0, 2)
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert (counts.sum(axis=0) == quotas).all()
    assert set(counts.sum(axis=1)) == {100, 101}
    assert counts[:, 0].var() == pytest.approx(101 * 0.75 * 0.25, rel=0.25)


@pytest.mark.parametrize("length", [1, 2, 30, 97, 4096])
def test_affine_permute_returns_valid_permutation(length):
    for key in range(20):
        assert sorted(
            mixing.affine_permute(
                np.arange(length), *np.full((length, 2), [length, key]).T
            )
        ) == [*range(length)]


def test_mix_matches_report_regardless_of_row_order_and_partitioning(spark):
    sources = ["hot", "hot", "hot", "mid", None]
    records = [
        (doc_id, prose(doc_id, 5 + doc_id % 90), sources[doc_id % 5])
        for doc_id in range(900)
    ]
    records += [
        (900, "tiny\xa0source", "tiny"),
        (901, " ", "blank"),
        *[(*row, "odd") for row in EDGE_CASE_ROWS],
    ]
    weights = {"hot": 1, "mid": 2, None: 1, "tiny": 1, "blank": 1, "odd": 15}
    config = MixConfig(weights, block_words=200, shard_blocks=64)
    report = mix_report(documents(spark, records, ", source STRING"), config).toPandas()
    per_source = report.groupby("source", dropna=False).agg(
        {"size": "sum", "target": "max", "taken": "sum"}
    )
    assert len(report) == len(records)
    assert per_source["target"].sum() == pytest.approx(report["size"].sum())
    assert per_source.loc["tiny"].tolist() == [1, 3, 3]
    assert ((per_source["taken"] - per_source["target"]).drop("odd").abs() <= 3).all()
    assert set(report["taken"] / report["size"].clip(lower=1)) == {0, 1, 2, 3}

    mixed_df = mix_documents(
        documents(spark, records[::-1], ", source STRING").repartition(5), config
    )
    mixed_rows = rows(mixed_df.select("shard", "position", "epoch", "doc_id", "source"))
    expected_counts = (
        (report["taken"] // report["size"].clip(lower=1))
        .groupby(report["doc_id"])
        .sum()
    )
    assert Counter(row[3] for row in mixed_rows if row[3] is not None) == Counter(
        expected_counts.to_dict()
    )
    assert len({row[2:4] for row in mixed_rows if row[4] != "odd"}) == sum(
        row[4] != "odd" for row in mixed_rows
    )
    for shard, size in Counter(row[0] for row in mixed_rows).items():
        shard_rows = [row for row in mixed_rows if row[0] == shard]
        assert [row[1] for row in shard_rows] == [*range(size)]
        assert sum(a[4] != b[4] for a, b in zip(shard_rows, shard_rows[1:])) > size / 4


def test_sample_data_sources_are_within_tolerance_of_targets(spark, sample_dir):
    report = mixing.source_mix(spark, sample_dir).toPandas()
    per_source = report.groupby("source").agg({"target": "max", "taken": "sum"})
    assert per_source["taken"].to_numpy() == pytest.approx(
        per_source["target"].to_numpy(), rel=0.05
    )


def test_empty_input_returns_empty_report(spark):
    assert (
        rows(
            mix_report(
                documents(spark, [], ", source STRING"), MixConfig(cycling_weights)
            )
        )
        == []
    )
