"""Translator backed by Spark's state store, for small, frequent batches.

Spark calls Python once per state key, which costs far more than processing a single alarm. State is
therefore keyed by hash bucket, with one compressed table of alarm entries per bucket. A batch only
accesses the buckets of its own alarms and makes at most one call per bucket, regardless of size.
Large state requires the RocksDB provider (``spark.sql.streaming.stateStore.providerClass``).
"""

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyrelay.operators.skew import key_hash
from keyrelay.plans.translation import (
    STATE_KEY,
    find_null_key_changes,
    select_changes,
    translate_from_state,
)
from keyrelay.streaming.runner import cached
from keyrelay.streaming.translator import Translator

_STATE_ENTRY_SCHEMA = (
    "log_partition int, alarm string, log_offset bigint, channel string"
)

# A bucket can hold any number of alarms. Changing this value breaks existing checkpoints.
_NUM_BUCKETS = 2048


class StateStoreTranslator(Translator):
    """A ``Translator`` backed by the state store. Run ``apply`` on the ``with_memory`` stream.

    The store only returns each alarm's previous state and updates it. The batch itself is
    translated by the standard plan, so a hot key is still split across many tasks.
    """

    def with_memory(self, changelog: DataFrame) -> DataFrame:
        # Each batch is cached, so select the changes rather than the full records.
        changes = select_changes(changelog, self.options.rule)
        rejects = find_null_key_changes(changelog, self.options.rule)
        return with_previous_state(
            changes.unionByName(rejects, allowMissingColumns=True), changes
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with records_and_state(batch) as (records, state):
            self.reject(records.where("reason IS NOT NULL"), batch_id)
            changes = records.where("reason IS NULL").drop("reason")
            self.send(translate_from_state(changes, state), batch_id)


def with_previous_state(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Union each batch of ``records`` with a previous-state row per known alarm in ``changes``."""
    previous_state = _get_and_update_state(_preaggregate_changes(changes)).select(
        struct("*").alias("remembered")
    )
    return records.unionByName(previous_state, allowMissingColumns=True)


@contextmanager
def records_and_state(batch: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split a batch from ``with_previous_state`` into its records and previous state."""
    with cached(batch):
        # The state store commits a partition only after it has been fully evaluated.
        batch.count()
        state = batch.where("remembered IS NOT NULL").select("remembered.*")
        yield batch.where("remembered IS NULL").drop("remembered"), state


def _preaggregate_changes(changes: DataFrame) -> DataFrame:
    """Reduce each Arrow batch to the latest start and tombstone per alarm before the shuffle."""
    keys = list(STATE_KEY)

    def keep_latest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = pa.table(batch).sort_by("log_offset")
            latest = ordered.group_by([*keys, "is_stop"], use_threads=False).aggregate(
                [("log_offset", "last"), ("channel", "last")]
            )
            entries = latest.select([*keys, "log_offset_last", "channel_last"])
            yield from entries.rename_columns(
                [*keys, "log_offset", "channel"]
            ).to_batches()

    return changes.mapInArrow(keep_latest, _STATE_ENTRY_SCHEMA)


def _get_and_update_state(changes: DataFrame) -> DataFrame:
    """Update the state store and return the previous entry of each known alarm in ``changes``."""
    keys = list(STATE_KEY)
    schema = to_arrow_schema(changes.schema)

    def serialize(entries: pa.Table) -> bytes:
        buffer = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(buffer, schema, options=options) as writer:
            writer.write_table(entries)
        return buffer.getvalue().to_pybytes()

    def update_bucket(
        bucket: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        entries = pa.concat_tables(
            pa.table({name: chunk[name] for name in schema.names}, schema=schema)
            for chunk in chunks
        )
        if state.exists:
            previous = pa.ipc.open_stream(state.get[0]).read_all()
            matched = previous.join(
                entries, keys, join_type="left semi", use_threads=False
            )
            yield matched.to_pandas(use_threads=False)
            entries = pa.concat_tables([previous, entries])
        # "last" skips nulls, so a tombstone advances the offset but preserves the channel.
        grouped = entries.sort_by("log_offset").group_by(keys, use_threads=False)
        latest = grouped.aggregate([("log_offset", "last"), ("channel", "last")])
        updated = latest.select([*keys, "log_offset_last", "channel_last"]).drop_null()
        if updated.num_rows:
            state.update((serialize(updated.rename_columns(schema.names)),))

    bucketed = changes.withColumn("bucket", pmod(key_hash(keys), lit(_NUM_BUCKETS)))
    return bucketed.groupBy("bucket").applyInPandasWithState(
        update_bucket,
        _STATE_ENTRY_SCHEMA,
        "entries binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
