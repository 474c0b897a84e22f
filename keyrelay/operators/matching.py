"""FIFO matching of requests to the responses that follow them in time.

Matching looks sequential, since each request depends on which responses earlier ones consumed. But
with indexed responses, a request only increments the next available index and clamps it to its own
time bounds. The composition of clamps is a clamp, so a key of any size can be processed in blocks.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    col,
    collect_list,
    element_at,
    expr,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    zip_with,
)

from keyrelay.functions.times import shift_timestamp
from keyrelay.operators.sequences import running_count, build_sequences
from keyrelay.sources.storage import materialize

# Sort order for events with the same timestamp, which makes both time bounds inclusive.
_OPENS, _ANSWER, _CLOSES = range(3)
_UNBOUNDED = 2**62


def match_in_order(
    requests: DataFrame, responses: DataFrame, max_delay: timedelta, block: int = 256
) -> DataFrame:
    """Match each request, in order, to the earliest unmatched response with the same key.

    A response must follow its request by at most ``max_delay``. Both inputs have non-null ``key``
    and ``time`` columns and a ``record`` tiebreaker, and are deduplicated on all three. Returns each
    request's ``time`` and ``record`` with ``answer_time`` and ``answer``, both null if unmatched.
    """

    def to_events(
        df: DataFrame, event_type: int, event_time: Column, record_alias: str
    ) -> DataFrame:
        return df.select(
            "key",
            event_time.alias("at"),
            lit(event_type).alias("event"),
            col("record").alias(record_alias),
        )

    timeline = (
        to_events(requests, _OPENS, col("time"), "record")
        .unionByName(
            to_events(requests, _CLOSES, shift_timestamp("time", max_delay), "record")
        )
        .unionByName(
            to_events(responses, _ANSWER, col("time"), "answer"),
            allowMissingColumns=True,
        )
    )
    is_response = col("event") == _ANSWER
    running_counts = materialize(
        build_sequences(timeline, ["key"], ["at", "event", "record", "answer"])
        .scan(
            answered=running_count(is_response),
            opened=running_count(col("event") == _OPENS),
        )
        .rows()
    )
    # Indexes are zero-based. Request n can match responses in the range [`first`, `end`).
    candidate_ranges = (
        running_counts.where(~is_response)
        .groupBy("key", "record")
        .agg(
            F.min("at").alias("time"),
            (F.min("opened") - 1).alias("n"),
            F.min("answered").alias("first"),
            F.max("answered").alias("end"),
        )
    )
    # The clamped value is the next available response index minus the number of requests so far.
    steps = candidate_ranges.selectExpr(
        "*", "first - n AS low", "`end` - n - 1 AS high"
    )
    max_requests_per_key = running_counts.agg(F.max("opened")).first()[0] or 0
    next_index = greatest(col("before") + col("n"), "first")
    assignments = _with_clamped_running_value(
        steps, max_requests_per_key, block
    ).select(
        "key",
        "time",
        "record",
        next_index.alias("number"),
        (next_index < col("end")).alias("is_served"),
    )
    indexed_responses = running_counts.where(is_response).selectExpr(
        "key", "answered - 1 AS number", "at AS answer_time", "answer"
    )
    # Exclude unmatched requests from the join: they would share one index and cause skew.
    matched = assignments.where("is_served").join(indexed_responses, ["key", "number"])
    all_requests = matched.unionByName(
        assignments.where("NOT is_served"), allowMissingColumns=True
    )
    return all_requests.select("time", "record", "answer_time", "answer")


def _with_clamped_running_value(
    steps: DataFrame, max_steps: int, block: int
) -> DataFrame:
    """Add ``before``: a running value clamped to ``low`` and ``high`` of each earlier step ``n``."""

    def clamp(value: Column, step: Column) -> Column:
        return least(greatest(value, step["low"]), step["high"])

    fields = ["n", *(name for name in steps.columns if name not in ("key", "n"))]
    sorted_steps = sort_array(collect_list(struct(*fields))).alias("steps")
    blocks = steps.groupBy("key", expr(f"n div {block} AS block")).agg(sorted_steps)
    if max_steps <= block:
        blocks = blocks.withColumn("before", lit(-_UNBOUNDED))
    else:
        blocks = materialize(blocks)
        low, high = (
            aggregate("steps", lit(bound), clamp) for bound in (-_UNBOUNDED, _UNBOUNDED)
        )
        block_bounds = blocks.select(
            "key", col("block").alias("n"), low.alias("low"), high.alias("high")
        )
        initial_values = _with_clamped_running_value(
            block_bounds, math.ceil(max_steps / block), block
        )
        blocks = blocks.join(
            initial_values.selectExpr("key", "n AS block", "before"), ["key", "block"]
        )

    running_values = aggregate(
        "steps",
        array("before"),
        lambda acc, step: array_append(acc, clamp(element_at(acc, -1), step)),
    )
    rows = zip_with(
        "steps", running_values, lambda step, value: step.withField("before", value)
    )
    return blocks.select("key", inline(array_compact(rows)))
