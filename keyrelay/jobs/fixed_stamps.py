"""Provenance stamping jobs with a fixed clock and identity, for reproducible output."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from keyrelay.functions.headers import Provenance
from keyrelay.jobs import steps, translation

FIXED_PROVENANCE = Provenance(
    user="svc-alarms",
    producer="translator",
    host=None,
    clock=datetime(2025, 5, 1, tzinfo=timezone.utc),
)


def stamp_commands(spark: SparkSession, tables: str) -> DataFrame:
    return translation.stamp_commands(spark, tables, provenance=FIXED_PROVENANCE)


def stamp_processing_time(spark: SparkSession, tables: str) -> DataFrame:
    return steps.stamp_processing_time(spark, tables, provenance=FIXED_PROVENANCE)


def provenance_headers(spark: SparkSession, tables: str) -> DataFrame:
    return steps.provenance_headers(spark, tables, provenance=FIXED_PROVENANCE)
