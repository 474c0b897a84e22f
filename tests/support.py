"""Test helpers for building small logs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyrelay import schemas

START = datetime(2025, 3, 3, tzinfo=timezone.utc)


class Dataset:
    """A directory of Parquet tables that can be read as Python dicts or queried with DuckDB."""

    def __init__(self, path: str):
        self.path = path
        self._duckdb = duckdb.connect()
        for file in Path(path).glob("*.parquet"):
            self._duckdb.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")

    def sql(self, query: str) -> list[dict]:
        return self._duckdb.sql(query).to_arrow_table().to_pylist()

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{table}.parquet").to_pylist()

    def records(self, table: str) -> list[dict]:
        """Return a log's records, deduplicated and sorted by partition and offset."""
        by_position = {
            (r.get("log_partition"), r["log_offset"]): r for r in self.rows(table)
        }
        return [by_position[position] for position in sorted(by_position)]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def collect_rows(result: DataFrame | list[dict]) -> list[dict]:
    return result.toArrow().to_pylist() if isinstance(result, DataFrame) else result


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows decoded by Parquet scans. Call immediately after collecting ``df``."""
    leaves = (
        df._jdf.queryExecution().executedPlan().executedPlan().plan().collectLeaves()
    )
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        s.longMetric("numOutputRows").value()
        for s in scans
        if "Scan parquet" in s.nodeName()
    )


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows are equal as multisets, matching columns by name."""
    actual_counts, expected_counts = (
        Counter(map(_to_hashable, collect_rows(result)))
        for result in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not (
        extra or missing
    ), f"{len(extra)} extra rows like {extra[:2]} and {len(missing)} missing like {missing[:2]}"


def arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet, leaving unspecified tables empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), directory / f"{name}.parquet"
        )
    return str(directory)


def registration(
    pv=None, kind="EPICSSource", action="base", location=("INJ",), screen="/"
) -> dict:
    return {
        "source": {"kind": kind, "pv": pv},
        "action": action,
        "location": None if location is None else list(location),
        "screencommand": screen,
    }


def make_record(
    offset: int, alarm, value, partition: int = 0, second=None, headers=None
) -> dict:
    return {
        "log_partition": partition,
        "log_offset": offset,
        "log_time": START + timedelta(seconds=offset if second is None else second),
        "alarm": alarm,
        "registration": value,
        "headers": headers,
    }


def parse_log_shorthand(
    text: str, first_offset: int = 0, partition: int = 0
) -> list[dict]:
    """Parse shorthand into log records.

    ``a=x`` registers alarm a on channel x, ``a=*`` registers it with a non-EPICS source,
    and ``a=-`` is a tombstone.
    """
    special_values = {"-": None, "*": registration(kind="ManualSource")}
    entries = (token.split("=") for token in text.split())
    return [
        make_record(
            offset, alarm, special_values.get(target, registration(target)), partition
        )
        for offset, (alarm, target) in enumerate(entries, first_offset)
    ]


def make_log_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    return frame(spark, records, schemas.REGISTRATION_LOG_SCHEMA)


def to_command_shorthand(commands_df: DataFrame) -> str:
    """Format commands in offset order: ``x=a`` starts channel x for alarm a; ``x=-`` stops it."""
    ordered = sorted(
        collect_rows(commands_df), key=lambda c: (c["log_offset"], not c["is_stop"])
    )
    return " ".join(
        f"{c['channel']}={'-' if c['is_stop'] else c['alarm']}" for c in ordered
    )


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((name, _to_hashable(value[name])) for name in sorted(value))
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value
