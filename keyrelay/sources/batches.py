"""Incremental Parquet outputs with idempotent batch writes.

Two rules make any step built on these safe to retry after a crash at any point: it reads only data
written *before* its batch, and writing an existing batch is a no-op. Like a streaming checkpoint,
these outputs require a single writer and a file system with atomic renames. Files are never
deleted or overwritten.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from keyrelay.operators.changelog import latest_per_key
from keyrelay.operators.key_filter import SLOT, prune_by_buckets, hash_bucket
from keyrelay.sources.storage import Folder

BATCH = "batch"

# Session config: the size in bytes above which reads of a keyed table use bucket pruning.
LARGE_TABLE_SETTING = "spark.keyrelay.largeTableBytes"
_LARGE_TABLE_BYTES = 4 << 20

# Keep Parquet pages small, since a page is the smallest unit a reader can skip.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


class BatchMetadataStore:
    """A store with one ``batch=N`` directory per batch, each with optional JSON metadata."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def batches(self, before: int | None = None) -> list[int]:
        parts = (
            name.partition("=") for name in Folder(self._spark, self._path).names()
        )
        batch_ids = sorted(int(value) for column, _, value in parts if column == BATCH)
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def last_batch(self, before: int | None = None) -> list[int]:
        """Return the latest batch ID as a one-element list, or an empty list if there is none."""
        if before is not None and self.has(before - 1):
            return [before - 1]
        return self.batches(before)[-1:]

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def has(self, batch_id: int) -> bool:
        return Folder(self._spark, self._folder(batch_id)).exists()

    def note(self, batch_id: int):
        """Return the metadata committed with a batch, or ``None`` if there is none."""
        text = Folder(self._spark, self._folder(batch_id)).read_text("_note.json")
        return text and json.loads(text)

    def pending(self) -> str:
        """Return a new staging path for a batch. Staged files are not visible to readers."""
        return f"{self._path}/_pending/{uuid.uuid4().hex}"

    def publish(
        self, batch_id: int, note=None, staging_path: str | None = None
    ) -> None:
        """Atomically commit a batch with its ``note`` metadata and any staged files."""
        folder = Folder(self._spark, staging_path or self.pending())
        if note is not None:
            folder.write_text("_note.json", json.dumps(note))
        folder.publish_as(Folder(self._spark, self._folder(batch_id)))

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/{BATCH}={batch_id}"


class BatchLog(BatchMetadataStore):
    """An append-only Parquet table partitioned by batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self._schema = StructType.fromDDL(f"{schema}, {BATCH} bigint")

    def size(self, batches: Sequence[int]) -> int:
        return sum(
            Folder(self._spark, self._folder(batch_id)).size() for batch_id in batches
        )

    def append(self, batch_id: int, df: DataFrame, note=None, **options: str) -> None:
        if not self.has(batch_id):
            staging_path = self.pending()
            df.select(*self._schema.names[:-1]).write.options(**options).parquet(
                staging_path
            )
            self.publish(batch_id, note, staging_path)

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch`` column."""
        paths = [
            self._folder(b) for b in (self.batches() if batches is None else batches)
        ]
        if not paths:
            return self._spark.range(0).to(self._schema).limit(0)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths)


class VersionedTable:
    """A table replaced atomically. Readers see the old version until the new one is committed."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._versions = BatchLog(spark, path, schema)

    def replace(self, df: DataFrame) -> None:
        self._versions.append(self._versions.next_batch(), df)

    def read(self) -> DataFrame:
        return self._versions.read(self._versions.last_batch()).drop(BATCH)


class KeyedTable:
    """A table with one row per key, where upsert and delete cost scales with batch size.

    A batch writes only its changed rows, sorted by a hash of the ``lookup`` columns (the keys by
    default), and reads only the pages that may contain its keys. As in an LSM tree, every
    ``fan_in`` batches on one level are compacted into a single batch on the next. Each row is
    therefore rewritten once per level, and a read opens few directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        lookup: Sequence[str] | None = None,
        fan_in: int = 8,
    ):
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, is_deleted boolean, {SLOT} int"
        self._keys = list(keys)
        self._slot = hash_bucket(lookup or keys)
        self._fan_in = fan_in

    def read(
        self, before: int | None = None, covering: DataFrame | None = None
    ) -> DataFrame:
        """Return a snapshot of the table prior to batch ``before``.

        ``covering`` holds the lookup column values of the required rows; other rows may be pruned.
        """
        latest_df = latest_per_key(self.versions(before, covering), self._keys, BATCH)
        return latest_df.where("NOT is_deleted").drop("is_deleted", BATCH)

    def versions(
        self, before: int | None = None, covering: DataFrame | None = None
    ) -> DataFrame:
        """Like ``read``, but without its shuffle, so superseded and deleted rows are included."""
        levels = list(self._levels(before))
        df = reduce(
            DataFrame.unionByName, (log.read(batches) for log, batches in levels)
        )
        threshold_bytes = int(
            self._spark.conf.get(LARGE_TABLE_SETTING, str(_LARGE_TABLE_BYTES))
        )
        if (
            covering is not None
            and sum(log.size(batches) for log, batches in levels) > threshold_bytes
        ):
            df = prune_by_buckets(df, covering.select(self._slot))
        return df.drop(SLOT)

    def merge(self, batch_id: int, df: DataFrame, delete: Column | None = None) -> None:
        """Upsert ``df`` (at most one row per key). Rows matching ``delete`` delete their key."""
        is_deleted = lit(False) if delete is None else delete.eqNullSafe(True)
        df = df.withColumns({"is_deleted": is_deleted, SLOT: self._slot})
        levels = list(self._levels(batch_id))
        for level in count():
            log, prior_batches = (
                levels.pop() if levels else (self._level(level, "start"), [])
            )
            log.append(batch_id, df.sortWithinPartitions(SLOT), **_SMALL_PAGE_OPTIONS)
            if len(prior_batches) + 1 < self._fan_in:
                return
            df = latest_per_key(log.read([*prior_batches, batch_id]), self._keys, BATCH)
            # Retain tombstones as long as a higher level may still contain the deleted row.
            df = (df if levels else df.where("NOT is_deleted")).repartitionByRange(SLOT)

    def merged_in(self, batch_id: int) -> DataFrame:
        """Return the rows merged by a batch, including the ``is_deleted`` flag."""
        *_, (log, _) = self._levels(batch_id)
        return log.read([batch_id]).drop(BATCH, SLOT)

    def _levels(self, before: int | None) -> Iterator[tuple[BatchLog, list[int]]]:
        """Yield each level, highest first, with its batches not yet compacted into a higher one."""
        names = Folder(self._spark, self._path).names()
        since_batch = "start"
        for level in reversed(
            range(sum(name.startswith("level-") for name in names) or 1)
        ):
            log = self._level(level, since_batch)
            batches = log.batches(before)
            yield log, batches
            since_batch = batches[-1] if batches else since_batch

    def _level(self, level: int, since_batch: int | str) -> BatchLog:
        return BatchLog(
            self._spark, f"{self._path}/level-{level}/since-{since_batch}", self._schema
        )
