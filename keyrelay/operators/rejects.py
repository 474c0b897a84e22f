"""Quarantine records that cannot be processed, or fail on them in strict mode."""

from pyspark.sql import DataFrame

from keyrelay.schemas import POSITION_COLUMNS


class RejectedRecordError(ValueError):
    """Raised in strict mode when a record cannot be processed."""


def fail_on_rejects(rejects: DataFrame) -> None:
    """Raise for the first rejected record, if any. Requires position and ``reason`` columns."""
    first = (
        rejects.select(*POSITION_COLUMNS, "reason").orderBy(*POSITION_COLUMNS).first()
    )
    if first is not None:
        raise RejectedRecordError(
            f"{first.reason} in partition {first.log_partition} at offset {first.log_offset}"
        )


def set_aside(rejects: DataFrame, path: str, strict: bool) -> None:
    """Write deduplicated ``rejects`` to a new table or, if ``strict``, fail if there are any."""
    if strict:
        fail_on_rejects(rejects)
    else:
        rejects.distinct().write.parquet(path)
