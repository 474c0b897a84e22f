"""Models of editing activity. Each is fitted by aggregation, so training takes a single pass."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from keyrelay.functions.headers import header_value
from keyrelay.functions.registrations import is_tombstone, requested_channel
from keyrelay.functions.times import (
    HOUR,
    max_log_time,
    shift_timestamp,
    window_index,
    span_start,
)
from keyrelay.operators.sequences import lead_value, lag_value, build_sequences
from keyrelay.operators.skew import salted_lookup_join
from keyrelay.plans.registrations import filter_keyed_records
from keyrelay.plans.translation import STATE_KEY
from keyrelay.schemas import POSITION_COLUMNS
from keyrelay.sources.storage import materialize

# Bucket upper bounds, in seconds, for the time gap since an alarm's previous record.
_GAP_BUCKET_SECONDS = (60, 600, 3600, 86400)
# Weight of the prior, as a pseudo-count, when smoothing a group's rate towards its parent group's.
_PRIOR_EXAMPLES = 20

_HOURS_PER_WEEK = 168


def score_quick_deletes(
    log: DataFrame, horizon: timedelta, holdout: timedelta
) -> DataFrame:
    """Score registrations in the final ``holdout`` period for deletion within ``horizon``.

    ``score`` is the deletion rate of pre-holdout registrations with the same action, producer and
    bucketed time gap since the alarm's previous record. Sparse groups are smoothed towards the rate
    for their action and producer, and that towards the global rate. ``deleted_soon`` is the label.
    """
    examples = materialize(_quick_delete_examples(log, horizon, holdout))
    train_count = count_if(~col("is_held_out"))
    delete_count = count_if(~col("is_held_out") & col("deleted_soon"))
    groups = examples.groupBy("origin", "pause").agg(
        train_count.alias("seen"), delete_count.alias("deleted")
    )

    origin_window = Window.partitionBy("origin")
    global_rate = examples.agg((delete_count + 0.5) / (train_count + 1)).scalar()
    origin_rate = _smoothed_rate(
        F.sum("deleted").over(origin_window),
        F.sum("seen").over(origin_window),
        col("overall"),
    )
    model = groups.withColumn("overall", global_rate).select(
        "origin",
        "pause",
        _smoothed_rate(col("deleted"), col("seen"), origin_rate).alias("score"),
    )
    scored = salted_lookup_join(
        examples.where("is_held_out"),
        model,
        ["origin", "pause"],
        POSITION_COLUMNS,
        "inner",
    )
    return scored.select(*POSITION_COLUMNS, "deleted_soon", "score")


def count_hourly_records(log: DataFrame) -> DataFrame:
    """Count distinct ``records`` per partition and ``hour`` (hours since the epoch)."""
    return (
        log.select(*POSITION_COLUMNS, window_index("log_time", HOUR).alias("hour"))
        .distinct()
        .groupBy("log_partition", "hour")
        .agg(count("*").alias("records"))
    )


def forecast_load(hourly_counts: DataFrame, history_weeks: int) -> DataFrame:
    """Return the last week of ``count_hourly_records`` output with a ``forecast`` from prior weeks.

    The baseline is the partition's mean for that hour of the week, which is noisy. It is shrunk
    towards a smoother profile, built from comparable hours on other days and from other partitions,
    but only as far as week-to-week noise can explain the difference (James-Stein shrinkage). A
    high-volume partition therefore keeps its own seasonality.
    """
    # The epoch began on a Thursday, so days 2 and 3 of its weeks are the weekend.
    is_weekend = pmod(floor(col("hour") / 24), lit(7)).isin(2, 3)
    seasonal_window = Window.partitionBy(
        "log_partition", pmod("hour", lit(24)), is_weekend
    )
    hour_window = Window.partitionBy("hour")
    partition_window = Window.partitionBy("log_partition")
    volume_share = zeroifnull(try_divide("volume", F.sum("volume").over(hour_window)))
    smoothed = (
        avg("usual").over(seasonal_window)
        + volume_share * F.sum("usual").over(hour_window)
    ) / 2
    shrinkage = try_divide(
        F.sum("noise").over(partition_window),
        F.sum(col("gap") ** 2).over(partition_window),
    )
    return (
        _last_week_with_baseline(materialize(hourly_counts), history_weeks)
        .withColumn("volume", F.sum("usual").over(partition_window))
        .withColumn("gap", smoothed - col("usual"))
        .withColumn("pull", least(shrinkage, lit(1.0)))
        .selectExpr(
            "log_partition",
            "timestamp_seconds(hour * 3600) AS hour_start",
            "records",
            "greatest(usual + pull * gap, 0) AS forecast",
        )
    )


def detect_unusual_bursts(
    log: DataFrame, window_size: timedelta, min_edits: int, max_p_value: float
) -> DataFrame:
    """Find time windows in which a user and producer deleted or moved far more alarms than usual.

    ``usual`` is their leave-one-out mean over active windows, so a burst cannot inflate its own
    baseline. ``chance`` is the probability that any of their windows reaches this count at random.
    It is the Chernoff bound for Poisson counts, adjusted for each editor's overdispersion, so a
    long history produces no more false positives than a short one.
    """
    editor_keys = ("user_name", "producer")
    records = filter_keyed_records(log).select(
        *POSITION_COLUMNS,
        "alarm",
        header_value("user").alias("user_name"),
        header_value("producer").alias("producer"),
        span_start("log_time", window_size).alias("span_start"),
        is_tombstone().alias("is_delete"),
        requested_channel().alias("channel"),
    )
    counts = (
        build_sequences(records, STATE_KEY, ["log_offset"], sample_from=log)
        .scan(channel_before=lag_value("channel"))
        .rows()
        .groupBy(*editor_keys, "span_start")
        .agg(
            count("*").alias("records"),
            count_if("is_delete").alias("delete"),
            count_if(col("channel") != col("channel_before")).alias("move"),
        )
        .unpivot(
            [*editor_keys, "span_start", "records"],
            ["delete", "move"],
            "edit_type",
            "edits",
        )
    )

    edits = col("edits")
    editor_window = Window.partitionBy(*editor_keys, "edit_type")
    num_windows = count("*").over(editor_window)
    num_other_windows = greatest(num_windows - 1, lit(1))
    baseline = (F.sum(edits).over(editor_window) - edits) / num_other_windows
    variance = (
        F.sum(edits**2).over(editor_window) - edits**2
    ) / num_other_windows - baseline**2
    # A pseudo-count of one keeps the rate above zero for an editor with little or no history.
    rate = baseline + 1 / num_other_windows
    dispersion = greatest(variance / rate, lit(1))
    chernoff_exponent = (edits * F.log(edits / rate) - (edits - rate)) / dispersion
    p_value = when(edits > rate, num_windows * exp(-chernoff_exponent))
    scored = counts.withColumns({"usual": baseline, "chance": p_value})
    return scored.where((edits >= min_edits) & (col("chance") <= max_p_value))


def _last_week_with_baseline(hourly_counts: DataFrame, history_weeks: int) -> DataFrame:
    """Return each partition's last 168 hours with a baseline (``usual``) and its variance (``noise``)."""
    hourly_counts = hourly_counts.withColumn(
        "last_hour", hourly_counts.agg(F.max("hour")).scalar()
    )
    weeks_back = floor((col("last_hour") - col("hour")) / _HOURS_PER_WEEK)
    aligned_counts = hourly_counts.select(
        "log_partition",
        (col("hour") + weeks_back * _HOURS_PER_WEEK).alias("hour"),
        when(weeks_back == 0, col("records")).alias("records"),
        when(weeks_back.between(1, history_weeks), col("records")).alias("earlier"),
    )
    last_week_hours = sequence(col("last_hour") - (_HOURS_PER_WEEK - 1), "last_hour")
    baseline = F.sum("earlier") / history_weeks
    variance = (F.sum(col("earlier") ** 2) / history_weeks - baseline**2) / max(
        history_weeks - 1, 1
    )
    return (
        hourly_counts.select("log_partition", "last_hour")
        .distinct()
        .select("log_partition", explode(last_week_hours).alias("hour"))
        .unionByName(aligned_counts, allowMissingColumns=True)
        .groupBy("log_partition", "hour")
        .agg(
            F.sum("records").alias("records"),
            baseline.alias("usual"),
            variance.alias("noise"),
        )
        .fillna(0)
    )


def _quick_delete_examples(
    log: DataFrame, horizon: timedelta, holdout: timedelta
) -> DataFrame:
    origin = struct("registration.action", header_value("producer").alias("producer"))
    records = filter_keyed_records(log).select(
        *POSITION_COLUMNS,
        "alarm",
        "log_time",
        when(~is_tombstone(), origin).alias("origin"),
    )
    gap_seconds = unix_seconds("log_time") - unix_seconds("time_before")
    gap_bucket = sum(
        (gap_seconds >= bound).cast("int") for bound in _GAP_BUCKET_SECONDS
    )
    deleted_soon = (
        col("deleted_at") <= shift_timestamp("log_time", horizon)
    ).eqNullSafe(True)
    return (
        build_sequences(records, STATE_KEY, ["log_offset"], sample_from=log)
        .scan(
            time_before=lag_value("log_time"),
            deleted_at=lead_value(when(isnull("origin"), col("log_time"))),
        )
        .rows()
        .where("origin IS NOT NULL")
        .select(
            *POSITION_COLUMNS,
            "origin",
            coalesce(gap_bucket, lit(-1)).alias("pause"),
            deleted_soon.alias("deleted_soon"),
            (col("log_time") > shift_timestamp(max_log_time(log), -holdout)).alias(
                "is_held_out"
            ),
        )
    )


def _smoothed_rate(successes: Column, trials: Column, prior: Column) -> Column:
    return (successes + _PRIOR_EXAMPLES * prior) / (trials + _PRIOR_EXAMPLES)
