"""Tests for versioned tables, the document store and scratch folders."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import make_df, make_timestamp, rows
from tidegauge.sinks import versioned
from tidegauge.sinks.documents import DocumentStore
from tidegauge.sinks.folders import (
    IterationMaterializer,
    materialized,
    create_scratch_folder,
)
from tidegauge.sinks.versioned import TOMBSTONE_COLUMN, VersionedTable

SCHEMA = "k INT, version INT, v STRING"
CHANGES_SCHEMA = f"{SCHEMA}, {TOMBSTONE_COLUMN} BOOLEAN"


def test_reads_are_snapshot_isolated_and_ignore_incomplete_commits(
    spark, out, stop_at_write
):
    table = VersionedTable(spark, out, SCHEMA)
    assert rows(table.read()) == []
    table.replace(make_df(spark, SCHEMA, [(1, 1, "old")]))
    old_version_df = table.read()
    with stop_at_write("out"):
        table.replace(make_df(spark, SCHEMA, [(1, 2, "lost")]))
    assert rows(table.read()) == [(1, 1, "old")]
    table.replace(make_df(spark, SCHEMA, [(2, 3, "new")]))
    assert rows(table.read()) == [(2, 3, "new")]
    assert rows(old_version_df) == [(1, 1, "old")]
    assert len(table.superseded()) == 2


def test_append_is_idempotent_per_tag(spark, out):
    table = VersionedTable(spark, out, SCHEMA)
    for tag in ["a", "a", "b"]:
        table.append(make_df(spark, SCHEMA, [(1, 1, tag)]), tag)
    assert rows(table.read()) == [(1, 1, "a"), (1, 1, "b")]


@pytest.mark.parametrize("compact_after", [1, 64])
def test_stale_upserts_do_not_overwrite_rows_or_restore_deleted_keys(
    spark, out, compact_after
):
    table = VersionedTable(
        spark, out, SCHEMA, ["k"], ["version"], compact_after=compact_after
    )
    table.upsert(
        make_df(spark, SCHEMA, [(1, 5, "kept"), (2, 5, "replaced"), (3, 5, "deleted")]),
        "first",
    )
    table.upsert(
        make_df(
            spark,
            CHANGES_SCHEMA,
            [(2, 5, "same version, later write", False), (3, 6, None, True)],
        )
    )
    table.upsert(
        make_df(spark, SCHEMA, [(1, 4, "stale"), (3, 5, "stale"), (4, 1, "added")])
    )
    assert rows(table.read()) == [
        (1, 5, "kept"),
        (2, 5, "same version, later write"),
        (4, 1, "added"),
    ]
    assert table.tags() == ["first"]
    assert not any(folder.endswith("first") for folder in table.superseded())


def test_compaction_merges_appended_parts_above_threshold(spark, out):
    table = VersionedTable(spark, out, SCHEMA, compact_after=2)
    row_counts = []
    for tag in "abc":
        table.append(make_df(spark, SCHEMA, [(1, 1, "same")]), tag)
        table.compact_if_due(lambda df: df.distinct())
        row_counts.append(table.read().count())
    assert row_counts == [1, 2, 1]
    assert table.tags() == ["a", "b", "c"]


def test_upsert_replaces_all_rows_for_key(spark, out):
    table = VersionedTable(spark, out, SCHEMA, ["k"])
    table.upsert(
        make_df(spark, SCHEMA, [(1, 1, "a"), (1, 2, "a"), (2, 1, "a"), (2, 2, "a")])
    )
    table.upsert(make_df(spark, SCHEMA, [(1, 3, "b")]))
    assert rows(table.read()) == [(1, 3, "b"), (2, 1, "a"), (2, 2, "a")]


def test_only_commits_since_last_full_commit_are_inspected(spark, out, monkeypatch):
    for commit_id in range(1, 300):
        Path(out, f"commit={commit_id:09d}-part-old, {commit_id}").mkdir(parents=True)
    VersionedTable(spark, out, SCHEMA).replace(make_df(spark, SCHEMA, [(1, 1, "a")]))
    inspected_paths = []
    monkeypatch.setattr(
        versioned, "is_written", lambda _, path: inspected_paths.append(path) or True
    )
    VersionedTable(spark, out, SCHEMA, ["k"]).upsert(
        make_df(spark, SCHEMA, [(1, 2, "b")]), "new"
    )
    assert [Path(path).name for path in inspected_paths] == [
        "commit=000000301-part-new",
        "commit=000000300-full-",
    ]


def test_document_is_replaced_atomically_and_only_by_newer_run(spark, out):
    def publish(*versions):
        records = [
            (market_id, run_id, make_timestamp(run_id), len(document), document)
            for market_id, run_id, document in versions
        ]
        schema = "market_id BIGINT, run_id BIGINT, started_at TIMESTAMP_NTZ, size INT, document STRING"
        store.publish(make_df(spark, schema, records))
        return {
            file.name: (file.read_text(), file.stat().st_ino)
            for file in folder.iterdir()
        }

    store = DocumentStore(spark, f"{out}/a é, b", "job", "size INT")
    folder = Path(out, "a é, b", "job")
    initial_files = publish(
        (-1, 5, '["é"]'), (2, 5, "[5]"), (2, 4, "[4]"), (3, 5, "[5]")
    )
    (folder / ".3.json.draft0").write_text("[left by a sto")
    updated_files = publish((-1, 5, '["é"]'), (2, 3, "[3]"), (3, 6, "[6]"))
    assert updated_files == {
        **initial_files,
        "3.json": ("[6]", updated_files["3.json"][1]),
    }
    current_rows = rows(store.read().select("market_id", "run_id", "document"))
    assert current_rows == [(-1, 5, '["é"]'), (2, 5, "[5]"), (3, 6, "[6]")]


def test_iteration_materializer_retains_only_latest_state(spark):
    materializer = IterationMaterializer()
    first_df = materializer.advance(spark.range(3))
    data_file = Path(urlparse(first_df.inputFiles()[0]).path)
    assert rows(materializer.advance(first_df.filter("id > 1"))) == [(2,)]
    assert not data_file.exists()


def test_materialized_files_are_deleted_on_context_exit(spark):
    with materialized(spark.range(3)) as materialized_df:
        assert materialized_df.count() == 3
        data_file = Path(urlparse(materialized_df.inputFiles()[0]).path)
    assert not data_file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
