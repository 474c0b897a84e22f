"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from keyrelay.jobs import command_log, records, translation
from keyrelay.operators.skew import HOT_KEY_ROWS_SETTING
from keyrelay.plans.command_log import compact
from keyrelay.plans.registrations import registration_history
from keyrelay.plans.translation import (
    to_command_records,
    find_null_key_changes,
    trace_stops,
    translate,
)
from keyrelay.sources.tables import read_table
from tests.support import settings


@pytest.fixture
def plan_of(spark, capsys):
    def explain_plan(df, mode: str = "simple") -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain(mode)
        return capsys.readouterr().out

    return explain_plan


def test_translation_uses_one_pruned_scan_and_one_shuffle(spark, sample, plan_of):
    plan = plan_of(
        to_command_records(translate(read_table(spark, sample.path, "registrations")))
    )
    assert [
        plan.count(node) for node in ("FileScan", "Exchange", "Sort [", "Window [")
    ] == [1] * 4
    assert "Python" not in plan and "PushedFilters: [IsNotNull(alarm)" in plan
    columns_read = re.findall(r"(\w+):", plan.partition("ReadSchema: ")[2])
    assert set(columns_read) == {
        *("log_partition", "log_offset", "alarm"),
        *("registration", "source", "kind", "pv"),
    }


def test_translation_with_hot_key_splitting_shuffles_log_once(spark, sample, plan_of):
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, {HOT_KEY_ROWS_SETTING: "500", **no_broadcast}):
        plan = plan_of(translate(read_table(spark, sample.path, "registrations")))
    plan_above_scan = plan.partition("FileScan")[0]
    assert [plan_above_scan.count(node) for node in ("Join", "Exchange", "Sort [")] == [
        1,
        1,
        1,
    ]


@pytest.mark.parametrize("plan", [trace_stops, registration_history])
def test_chained_hot_key_scans_do_not_multiply_source_reads(
    spark, sample, plan_of, plan
):
    log_df = read_table(spark, sample.path, "registrations")
    with settings(spark, {HOT_KEY_ROWS_SETTING: "500"}):
        assert plan_of(plan(log_df)).count("registrations.parquet") == 2


def test_null_key_check_prunes_unused_columns(spark, sample, plan_of):
    plan = plan_of(
        find_null_key_changes(read_table(spark, sample.path, "registrations"))
    )
    assert "IsNull(alarm)" in plan and not re.search(
        "headers|screencommand|location", plan
    )


def test_sink_is_read_back_without_a_shuffle(spark, sample, plan_of):
    assert "Exchange" not in plan_of(translation.command_sink(spark, sample.path))


def test_compaction_partially_aggregates_before_shuffle(spark, sample, plan_of):
    plan = plan_of(compact(read_table(spark, sample.path, "command_log")))
    assert (
        plan.count("Exchange") == 1
        and "partial_max_by" in plan.partition("Exchange")[2]
    )


@pytest.mark.parametrize(
    ("job", "texts"),
    [(records.decode_registrations, 1), (command_log.parse_commands, 2)],
)
def test_json_is_reparsed_only_when_first_parse_is_ambiguous(
    spark, sample, plan_of, job, texts
):
    plan = plan_of(job(spark, sample.path), "formatted")
    assert plan.count("parseJson") == 2 * texts
    assert plan.count("prune(") == plan.count("prune(CASE WHEN") == texts
