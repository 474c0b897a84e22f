"""Tests for batch logs, keyed tables and the shared directory."""

import random
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import col, isnull

from keyrelay.sources.batches import LARGE_TABLE_SETTING, BatchLog, KeyedTable
from keyrelay.sources.storage import materialize, get_shared_dir, write_table
from tests.support import frame, count_scanned_rows, settings


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(8).selectExpr("if(id = 7, raise_error('lost'), id) AS id")
    with pytest.raises(SparkRuntimeException, match="lost"):
        log.append(0, failing_df)
    assert log.read().count() == 0

    log.append(0, spark.range(1))
    log.append(0, spark.range(5))
    log.append(10, spark.range(1))
    assert sorted(log.read().collect()) == [(0, 0), (0, 10)]
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_keyed_table_matches_dict_model_across_compaction_levels(spark, tmp_path):
    schema = "key int, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], fan_in=2)
    rng, expected = random.Random(0), {}
    for batch_id in range(11):
        changes = {
            key: rng.choice([None, batch_id]) for key in rng.sample(range(12), 6)
        }
        changes_df = frame(
            spark, [{"key": key, "value": changes[key]} for key in changes], schema
        )
        for _ in range(2):
            table.merge(batch_id, changes_df, delete=isnull("value"))
        assert sorted(table.read(before=batch_id).collect()) == sorted(expected.items())
        assert table.merged_in(batch_id).count() == len(changes)
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert {row.batch for row in table.versions().collect()} == {7, 9, 10}


def test_large_table_is_filtered_to_requested_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.merge(0, spark.range(100))
    with settings(spark, {LARGE_TABLE_SETTING: "0"}):
        assert sorted(table.read(covering=spark.range(98, 105)).collect()) == [
            (98,),
            (99,),
        ]


def test_key_lookup_scans_and_returns_small_fraction_of_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.merge(0, spark.range(0, 2_000_000, 1, 4))
    single_key_df = table.versions(covering=spark.range(77, 78))
    assert (
        77 in {row.id for row in single_key_df.collect()}
        and count_scanned_rows(single_key_df) <= 20_000
    )

    many_keys_df = table.versions(covering=spark.range(150_000))
    assert (
        many_keys_df.where("id < 150000").count() == 150_000
        and many_keys_df.count() < 160_000
    )


@pytest.mark.parametrize("stored", [40_000, 400_000])
def test_large_batch_keys_are_not_inlined_in_plan(spark, tmp_path, stored):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    num_keys = 20_000
    table.merge(0, spark.range(stored))
    with settings(spark, {LARGE_TABLE_SETTING: "0"}):
        df = table.versions(covering=spark.range(num_keys))
    assert "LocalRelation" not in df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        df.where(col("id") < num_keys).count() == num_keys
        and df.count() <= 2 * num_keys
    )


def test_existing_table_is_never_overwritten(spark, tmp_path):
    original_df = write_table(spark.range(3), f"{tmp_path}/table")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(1), f"{tmp_path}/table")
    assert original_df.count() == 3


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
