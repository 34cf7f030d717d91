"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from tests.support import make_df, rows
from tidegauge.operators.payloads import join_responses
from tidegauge.operators.planning import (
    broadcast_if_small,
    find_hot_keys,
    add_salt,
    salted_join,
    prefilter_by_key,
)
from tidegauge.plans import history, panels, responses, scores, tone
from tidegauge.sinks.versioned import VersionedTable
from tidegauge.sources.tables import read_table


@pytest.fixture
def final_plan(spark, capsys):
    """Provide a function that executes a DataFrame and returns its final adaptive (AQE) plan."""

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]

    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield get_final_plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_index_scans_once_and_preaggregates_before_grouping_by_market(
    spark, awkward_dir, final_plan
):
    plan = final_plan(scores.compute_market_scores(spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert "GreaterThanOrEqual(obs_date,2023-06-30)" in plan
    assert "received_at" not in plan
    assert re.search(
        r"Exchange hashpartitioning\(market_id#\w+, obs_date.*\n.*partial_max", plan
    )
    # Two exchanges shuffle the daily rows; the third carries only the models.
    assert len(re.findall(r"\+- Exchange", plan)) == 3
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1


def test_backtest_builds_panels_once_without_shuffling_them(
    spark, awkward_dir, final_plan
):
    plan = final_plan(history.stress_backtest(spark, awkward_dir))
    assert plan.count("last(spread") == 1
    assert "label_date" not in "".join(
        re.findall(r"Exchange .*", plan[plan.index("last(spread") :].split("Join")[0])
    )


def test_backtest_sorts_panels_once_and_does_not_pass_keys_to_udf(
    spark, awkward_dir, final_plan
):
    plan = final_plan(history.stress_backtest(spark, awkward_dir))
    assert len(re.findall(r"Sort \[market_id.*label_date", plan)) == 1
    (udf_args,) = re.findall(r"ArrowEvalPython \[score\((.*?)\)", plan)
    assert not re.search("market_id|label_date|stressed", udf_args)


def test_single_panel_avoids_cross_join(spark, awkward_dir, final_plan):
    assert not re.search(
        "Cartesian|NestedLoop",
        final_plan(scores.business_activity_index(spark, awkward_dir)),
    )


def test_bodies_are_decoded_once_and_records_are_not_shuffled(
    spark, awkward_dir, final_plan
):
    plan = final_plan(responses.clean_strict(spark, awkward_dir))
    assert plan.count("StructField(observations,ArrayType(StructType") == 1
    assert plan.rindex("Generate") < plan.index("Exchange")


def test_unrequested_runs_are_filtered_before_shuffling_bodies(
    spark, awkward_dir, final_plan
):
    requests_df = make_df(spark, "run_id BIGINT, series STRING", [(1, "REPO")])
    plan = final_plan(
        join_responses(requests_df, read_table(spark, awkward_dir, "responses"), "left")
    )
    assert (
        plan.rindex("partial_first(body")
        < plan.index("LeftSemi")
        < plan.index("responses.parquet")
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    retained_ids = {
        row_id
        for (row_id,) in rows(
            prefilter_by_key(spark.range(100_000), spark.range(0, 100_000, 10), "id")
        )
    }
    assert retained_ids >= set(range(0, 100_000, 10))
    assert len(retained_ids) < 10_100


def test_salting_distributes_hot_key_without_losing_rows(spark):
    facts_df = spark.range(3000).selectExpr("id", "if(id < 2000, 0, id) AS k")
    hot_keys_df = find_hot_keys(facts_df.groupBy("k").count(), ["k"])
    assert rows(hot_keys_df) == [(0, 8)]
    assert (
        max(
            row_count
            for *_, row_count in rows(
                add_salt(facts_df, hot_keys_df, "id").groupBy("k", "_salt").count()
            )
        )
        < 400
    )
    joined_df = salted_join(
        facts_df,
        make_df(spark, "k BIGINT, v INT", [(0, 1), (2500, 2)]),
        ["k"],
        hot_keys_df,
        "id",
        "left",
    )
    assert rows(joined_df.groupBy("v").count()) == [(1, 2000), (2, 1), (None, 999)]


def test_theme_filter_is_pushed_down_to_scan(spark, awkward_dir, final_plan):
    plan = final_plan(tone.weighted_tone(spark, awkward_dir))
    assert "Or(StringStartsWith(themes,ECON_),StringContains(themes,;ECON_))" in plan
    assert "SortAggregate" not in plan


@pytest.mark.parametrize("job", [panels.resample_series, tone.release_tone_reaction])
def test_plan_branches_reuse_single_scan(spark, awkward_dir, final_plan, job):
    assert final_plan(job(spark, awkward_dir)).count("observations.parquet") == 1


def test_lookup_pushes_time_filter_down_to_scan(spark, out, final_plan):
    table = VersionedTable(spark, out, "k INT, t INT", ["k", "t"])
    for time in (1, 2):
        table.upsert(make_df(spark, "k INT, t INT", [(1, time)]))
    assert (
        "t#"
        in re.search(
            r"DataFilters: \[.*?>=", final_plan(table.lookup(table.read(), ["k"], "t"))
        )[0]
    )


def test_broadcast_hint_applies_only_to_small_tables(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, max_rows=9) is df
    assert broadcast_if_small(df, max_rows=10) is not df
