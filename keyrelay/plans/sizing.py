"""Metrics for sizing a translator: key skew, state growth and state age."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from keyrelay.functions.registrations import (
    is_tombstone,
    has_channel_source,
    requested_channel,
)
from keyrelay.functions.times import utc_date
from keyrelay.operators.sequences import last_non_null, build_sequences
from keyrelay.plans.registrations import filter_keyed_records
from keyrelay.plans.translation import ALARM_RULE, STATE_KEY
from keyrelay.schemas import POSITION_COLUMNS

# 2^16 HyperLogLog registers give a standard error of about 0.4%.
_SKETCH_BITS = 16
_QUANTILE_ACCURACY = 2000


def find_hot_keys(log: DataFrame, min_share: float) -> DataFrame:
    """Find alarms and channels with at least ``min_share`` of all rows. Duplicates count as load."""
    channel = when(has_channel_source(), col("registration.source.pv")).alias("channel")
    return (
        log.select("alarm", channel)
        .unpivot([], ["alarm", "channel"], "key_type", "key_text")
        .where("key_text IS NOT NULL")
        .groupBy("key_type", "key_text")
        .agg(count("*").alias("estimated_rows"))
        .where(col("estimated_rows") >= log.agg(count("*") * min_share).scalar())
    )


def estimate_state_growth(log: DataFrame) -> DataFrame:
    """Estimate the cumulative number of distinct state entries and channels for each day.

    Only fixed-size HyperLogLog sketches are shuffled, one per day and task.
    """
    daily_sketches = (
        filter_keyed_records(log)
        .where(has_channel_source())
        .groupBy(utc_date("log_time").alias("log_day"))
        .agg(
            hll_sketch_agg(xxhash64(*STATE_KEY), _SKETCH_BITS).alias("state_entries"),
            hll_sketch_agg(xxhash64(requested_channel()), _SKETCH_BITS).alias(
                "channels"
            ),
        )
    )
    cumulative_window = Window.orderBy("log_day")
    estimates = {
        name: hll_sketch_estimate(hll_union_agg(name).over(cumulative_window))
        for name in ("state_entries", "channels")
    }
    return daily_sketches.withColumns(estimates)


def tombstone_age_quantiles(log: DataFrame) -> DataFrame:
    """Compute age quantiles (ms) per action for the registrations that tombstones look up."""
    action = coalesce("registration.action", lit("(none)")).alias("action")
    start = when(~is_tombstone(), struct("log_time", action)).alias("start")
    changes = (
        filter_keyed_records(log)
        .where(ALARM_RULE.is_change())
        .select(
            *POSITION_COLUMNS,
            "alarm",
            "log_time",
            is_tombstone().alias("is_stop"),
            start
        )
    )
    age_ms = expr(
        "greatest(unix_micros(log_time) - unix_micros(start.log_time), 0) div 1000"
    )
    return (
        build_sequences(changes, STATE_KEY, ["log_offset"], sample_from=log)
        .scan(start=last_non_null("start"))
        .rows()
        .where("is_stop AND start IS NOT NULL")
        .groupBy("start.action")
        .agg(
            count("*").alias("tombstones"),
            percentile_approx(age_ms, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "ages"
            ),
        )
        .selectExpr(
            "action",
            "tombstones",
            "ages[0] AS p50_ms",
            "ages[1] AS p90_ms",
            "ages[2] AS p99_ms",
        )
    )
