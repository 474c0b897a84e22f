"""Input tables, each stored as a ``NAME.parquet`` file or directory under a base directory."""

from pyspark.sql import DataFrame, SparkSession

from keyrelay import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a whole table with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(tables_dir, name)
    )
