"""Estimates and forecasts for sizing and operating a translator."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from keyrelay.functions.times import HOUR, WEEK
from keyrelay.plans import activity, sizing
from keyrelay.sources.tables import read_table


def hot_keys(
    spark: SparkSession, tables: str, *, min_share: float = 0.0015
) -> DataFrame:
    """Find the alarms and channels that dominate the log's traffic."""
    return sizing.find_hot_keys(read_table(spark, tables, "registrations"), min_share)


def approx_state_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate daily growth in state size (with no TTL) and distinct channel count."""
    return sizing.estimate_state_growth(read_table(spark, tables, "registrations"))


def tombstone_age_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate required state retention from the age of the state read by deletes, per action."""
    return sizing.tombstone_age_quantiles(read_table(spark, tables, "registrations"))


def forecast_registration_load(
    spark: SparkSession, tables: str, *, history_weeks: int = 7
) -> DataFrame:
    """Forecast hourly traffic per partition for the log's last week, alongside the actuals."""
    hourly_counts_df = activity.count_hourly_records(
        read_table(spark, tables, "registrations")
    )
    return activity.forecast_load(hourly_counts_df, history_weeks)


def predict_quick_deletes(
    spark: SparkSession,
    tables: str,
    *,
    horizon: timedelta = HOUR,
    holdout: timedelta = 2 * WEEK,
) -> DataFrame:
    """Score each recent registration's probability of early deletion, alongside the outcome."""
    log_df = read_table(spark, tables, "registrations")
    return activity.score_quick_deletes(log_df, horizon, holdout)


def unusual_edit_bursts(
    spark: SparkSession,
    tables: str,
    *,
    span: timedelta = timedelta(minutes=10),
    min_edits: int = 3,
    max_chance: float = 0.1,
) -> DataFrame:
    """Flag bursts of deletes or channel changes that deviate from the user/producer baseline."""
    log_df = read_table(spark, tables, "registrations")
    return activity.detect_unusual_bursts(log_df, span, min_edits, max_chance)
