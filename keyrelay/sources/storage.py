"""Utilities for directories and Parquet tables on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# Narrow rows compress so well that the default size yields too few row groups for parallel reads.
SCRATCH_OPTIONS = {"parquet.block.row.count.limit": "250000"}


class Folder:
    """Wraps a path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> None:
        """Create the directory and its parents if they do not already exist."""
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str | None:
        """Read a small text file in the directory, or return ``None`` if it does not exist."""
        file_path = self._path.suffix(f"/{name}")
        if not self._fs.exists(file_path):
            return None
        with closing(self._fs.open(file_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to the directory. Fails if the file already exists."""
        with closing(self._fs.create(self._path.suffix(f"/{name}"), False)) as stream:
            stream.write(text.encode())

    def publish_as(self, target: "Folder") -> None:
        """Rename the directory to ``target`` so that its files become visible atomically."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self._path} to {target._path}")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    configured_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that the whole cluster shares"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyrelay-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/keyrelay/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_dir(spark: SparkSession) -> Iterator[str]:
    """Create a shared scratch directory, deleted on application exit if the block succeeds."""
    path = new_scratch_path(spark, "scratch")
    folder = Folder(spark, path)
    folder.create()
    yield path
    folder._fs.deleteOnExit(folder._path)


def write_table(
    df: DataFrame, path: str, *partition_by: str, **options: str
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.options(**options).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` to a scratch table that survives executor loss."""
    with scratch_dir(df.sparkSession) as temp_dir:
        return write_table(df, f"{temp_dir}/rows", *partition_by, **SCRATCH_OPTIONS)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function for loops. Its tables are deleted if the block succeeds."""
    with scratch_dir(spark) as temp_dir:
        yield lambda df: write_table(
            df, f"{temp_dir}/{uuid.uuid4().hex}", **SCRATCH_OPTIONS
        )
        folder = Folder(spark, temp_dir)
        folder._fs.delete(folder._path, True)
