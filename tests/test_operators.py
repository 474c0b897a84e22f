"""Tests for the correctness and skew handling of the general-purpose operators."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    last,
    lead,
    row_number,
    spark_partition_id,
)

from keyrelay.operators import sequences as S
from keyrelay.operators.changelog import latest_log_records
from keyrelay.operators.graph import connected_components, resolve_terminal_nodes
from keyrelay.operators.matching import match_in_order
from keyrelay.operators.sessions import merge_spans, to_spans
from keyrelay.operators.skew import (
    try_broadcast,
    broadcast_if_small,
    find_skew_split,
    salted_lookup_join,
)
from tests.support import (
    START,
    assert_same_rows,
    frame,
    make_log_df,
    make_record,
    collect_rows,
    settings,
)

NUM_ROWS = 600_000
NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where key 0 has a third of the rows, in two distant offset ranges."""
    offset_expr = "id + if(id > 500000, shiftleft(1L, 50), 0) AS offset"
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        yield spark.range(NUM_ROWS).selectExpr(
            "if(id % 3 = 0, 0, id % 50000 + 1) AS key", offset_expr
        )


def largest_task_share(df) -> float:
    partition_sizes = df.groupBy(spark_partition_id()).agg(count(F.hash("*"))).collect()
    return max(size for _, size in partition_sizes) / sum(
        size for _, size in partition_sizes
    )


@pytest.mark.parametrize("copies", [1, 2, 40])
def test_split_scans_match_window_functions(spark, split_keys, copies):
    rng = random.Random(copies)
    keys = ["hot"] * 10 + list("abcdefghij")
    values = [None] * 12 + list(range(5))
    rows = [
        {"key": key, "major": n // 7 - 20, "minor": str(n), "value": rng.choice(values)}
        for n, key in enumerate(rng.choices(keys, k=300))
    ]
    rows.append({"key": "lone", "major": None, "minor": "", "value": 1})
    schema = "key string, major bigint, minor string, value int"
    duplicated_df = frame(spark, rows + rows[::50] * (copies - 1), schema)

    window = Window.partitionBy("key").orderBy("major", "minor")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cases = [
        (S.last_non_null("value"), last("value", ignorenulls=True).over(window)),
        (S.running_max("value"), F.max("value").over(window)),
        (
            S.running_max("value", inclusive=False),
            F.max("value").over(preceding_window),
        ),
        (S.running_count(), row_number().over(window)),
        (S.running_count(col("value") > 1), count_if(col("value") > 1).over(window)),
        (S.lag_value("value"), lag("value").over(window)),
        (S.lead_value("value"), lead("value").over(window)),
    ]
    sequences = S.build_sequences(duplicated_df, ["key"], ["major", "minor"])
    assert sequences.split is not None
    for step, window_expr in cases:
        expected_df = frame(spark, rows, schema).withColumn("result", window_expr)
        assert_same_rows(sequences.scan(result=step).rows(), expected_df)


def test_scan_distributes_hot_key_across_tasks(skewed):
    scanned_df = (
        S.build_sequences(skewed, ["key"], ["offset"])
        .scan(number=S.running_count())
        .rows()
    )
    assert largest_task_share(scanned_df) < 0.2
    mismatched_df = scanned_df.where(
        "key = 0 AND number != offset % shiftleft(1L, 50) / 3 + 1"
    )
    assert (scanned_df.count(), mismatched_df.count()) == (NUM_ROWS, 0)


def test_salted_join_distributes_hot_key_across_tasks(spark, skewed):
    lookup_df = spark.range(60_000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_lookup_join(skewed, lookup_df, ["key"], ["offset"])
    assert largest_task_share(joined_df) < 0.2
    assert joined_df.where("value = -key").count() == joined_df.count() == NUM_ROWS


def test_heavily_duplicated_rows_are_deduplicated_before_window(skewed):
    duplicated_df = skewed.withColumn("offset", expr("if(key = 0, 7, offset)"))
    sequences = S.build_sequences(duplicated_df, ["key"], ["offset"])
    assert sequences.frame.where("key = 0").count() == 1


def test_uniformly_distributed_keys_are_not_split(skewed):
    assert find_skew_split(skewed.where("key != 0"), ["key"], [col("offset")]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, split_keys, how):
    df = spark.range(200).selectExpr("if(id < 150, nullif(id % 4, 0), id) AS key", "id")
    lookup_df = spark.range(2, 170).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        salted_lookup_join(df, lookup_df, ["key"], ["id"], how),
        df.join(lookup_df, "key", how),
    )


def test_broadcasts_only_tables_within_row_limit(spark):
    df = spark.range(10)
    assert try_broadcast(df, max_rows=9) is None
    assert_same_rows(try_broadcast(df, max_rows=10), df)
    assert_same_rows(broadcast_if_small(df, max_rows=9), df)


def test_latest_record_is_selected_by_offset_then_time_then_partition(spark):
    log = [
        make_record(1, "backwards", None, partition=0, second=90),
        make_record(2, "backwards", None, partition=0, second=10),
        make_record(1, "backwards", None, partition=1, second=50),
        make_record(9, "tied", None, partition=0, second=5),
        make_record(3, "tied", None, partition=1, second=5),
    ]
    assert_same_rows(
        latest_log_records(make_log_df(spark, log), "alarm"), [log[2], log[4]]
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(120), 120)
    edges = [(f"c{a}", f"c{b}") for a, b in zip(chain, chain[1:])]
    edges += [("s", f"s{n}") for n in range(40)] + [
        (f"r{n}", f"r{(n + 1) % 5}") for n in range(5)
    ]
    edges += [("loop", "loop"), ("r1", "r0")]
    edges_df = frame(
        spark, [{"left": a, "right": b} for a, b in edges], "left string, right string"
    )
    labels = connected_components(edges_df).collect()
    assert all(node[0] == component[0] for node, component in labels)
    assert sorted(Counter(component for _, component in labels).values()) == [
        1,
        5,
        41,
        120,
    ]


def test_resolves_terminal_nodes_and_detects_cycles(spark):
    successors = {n: n + 1 for n in range(70)} | {
        100: 101,
        101: 102,
        102: 103,
        103: 101,
        200: 200,
    }
    edges = [
        {"node": node, "successor": successor} for node, successor in successors.items()
    ]
    expected = [
        (
            {**edge, "end": 70, "hops": 70 - edge["node"]}
            if edge["node"] < 70
            else {**edge, "end": None, "hops": None}
        )
        for edge in edges
    ]
    assert_same_rows(
        resolve_terminal_nodes(frame(spark, edges, "node int, successor int")), expected
    )


def test_session_gap_boundary_is_inclusive(spark):
    gap = timedelta(seconds=600)
    events = [
        {"key": 1, "at": START + timedelta(seconds=s)}
        for s in (1, 601, 1201.000001, 1300)
    ]
    spans_df = to_spans(
        frame(spark, events, "key int, at timestamp"),
        ["key"],
        "at",
        gap,
        count("*").alias("n"),
    )
    sessions = collect_rows(
        merge_spans(spans_df, ["key"], gap, F.sum("n").alias("n")).orderBy("first_at")
    )
    assert [(s["first_at"], s["n"]) for s in sessions] == [
        (e["at"], 2) for e in events[::2]
    ]


def test_blockwise_matching_of_hot_key_is_fifo(spark, split_keys):
    rng = random.Random(0)
    max_delay = timedelta(seconds=4)
    requests, responses = (
        [
            {
                "key": 1,
                "time": START + timedelta(seconds=rng.randrange(150)),
                "record": n,
            }
            for n in range(200)
        ]
        for _ in range(2)
    )
    unmatched, expected = (
        sorted((response["time"], response["record"]) for response in responses),
        [],
    )
    for request_time, request_id in sorted(
        (request["time"], request["record"]) for request in requests
    ):
        matched = next(
            (r for r in unmatched if request_time <= r[0] <= request_time + max_delay),
            (None, None),
        )
        unmatched = [response for response in unmatched if response != matched]
        expected.append(
            {
                "time": request_time,
                "record": request_id,
                "answer_time": matched[0],
                "answer": matched[1],
            }
        )
    input_dfs = (
        frame(spark, rows * 2, "key int, time timestamp, record int")
        for rows in (requests, responses)
    )
    assert_same_rows(match_in_order(*input_dfs, max_delay, block=6), expected)
