"""Jobs that run the streaming and incremental steps over stored logs, for backfills or testing.

Each job replays its log in ``batches`` consecutive micro-batches, stops, and returns the stored
result. The steps are defined in ``keyrelay.streaming`` and run unchanged on a live stream. When
rerun with the same ``output``, a streaming job resumes: it completes any interrupted batch and
processes only the records after its saved offsets.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from keyrelay import schemas
from keyrelay.functions.registrations import FIELDS
from keyrelay.plans import recovery
from keyrelay.plans.channels import channel_requests
from keyrelay.plans.command_log import compact
from keyrelay.schemas import COMMAND_COLUMNS, POSITION_COLUMNS
from keyrelay.sources.command_output import CommandOutput
from keyrelay.sources.storage import new_scratch_path
from keyrelay.sources.tables import read_table, table_path
from keyrelay.streaming.archive import RegistrationArchive
from keyrelay.streaming.channel_tables import (
    MonitorConfiguration,
    MonitoredChannels,
    timed_changes,
)
from keyrelay.streaming.command_rates import CommandRates
from keyrelay.streaming.flapping import EditBursts, edits
from keyrelay.streaming.live_counts import LiveCounts, located_records
from keyrelay.streaming.positions import OffsetTracker
from keyrelay.streaming.replay import (
    DEFAULT_SLICES,
    feed_slices,
    feed_slices_in_lockstep,
    replay,
    sliced,
)
from keyrelay.streaming.runner import start_stream, stream_files
from keyrelay.streaming.state_store import StateStoreTranslator
from keyrelay.streaming.translator import Translator, TranslatorOptions
from keyrelay.streaming.unmonitored import UnmonitoredAlarms, requests_and_commands


def changelog_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    max_files: int = 1000,
) -> DataFrame:
    """Stream the registration log's files into ``archive``, writing each record exactly once.

    A rerun with the same output reads only the files added since the previous run.
    """
    output = output or new_scratch_path(spark, "changelog_stream")
    source_path = table_path(tables, "registrations")
    stream = stream_files(
        spark, source_path, schemas.REGISTRATION_LOG_SCHEMA, max_files
    )
    archive = RegistrationArchive(spark, f"{output}/archive")
    start_stream(
        stream, archive.apply, f"{output}/checkpoint", interval=None
    ).awaitTermination()
    return archive.log.read().selectExpr(
        *POSITION_COLUMNS,
        "log_time",
        "log_day",
        "alarm",
        "registration IS NULL AS is_tombstone",
        *FIELDS,
        "coalesce(array_size(headers), 0) AS header_count",
    )


def translate_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    batches: int = DEFAULT_SLICES,
    options: TranslatorOptions | None = None,
    state_store: bool = False,
) -> DataFrame:
    """Translate the registration stream into ``commands``, keeping channel state with no TTL.

    State is kept in a table, or in Spark's state store if ``state_store`` is set. An output must
    always use the same state backend. Changes with a null key are written to ``state/rejects``.
    """
    output = output or new_scratch_path(spark, "translate_stream")
    commands = CommandOutput(spark, f"{output}/commands")
    translator_cls = StateStoreTranslator if state_store else Translator
    state_path = f"{output}/state"
    translator = translator_cls(spark, state_path, commands.sink(state_path), options)
    with sliced(
        _read_registrations(spark, tables), f"{output}/replayed", batches
    ) as log:
        stream = translator.with_memory(log.stream())
        feed_slices(start_stream(stream, translator.apply, f"{output}/checkpoint"), log)
    return commands.read().select(*COMMAND_COLUMNS)


def translate_with_state_store(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    batches: int = DEFAULT_SLICES,
) -> DataFrame:
    """Translate the registration stream with each alarm's channel kept in Spark's state store."""
    return translate_stream(spark, tables, output, batches=batches, state_store=True)


def resume_stream(
    spark: SparkSession, tables: str, output: str | None = None, *, runs: int = 3
) -> DataFrame:
    """Translate the stream in several runs that share only persisted state.

    ``run_no`` is stored with each command. Numbering continues from any existing output.
    """
    output = output or new_scratch_path(spark, "resume_stream")
    commands = CommandOutput(spark, f"{output}/commands", "run_no int")
    state_path = f"{output}/state"
    with sliced(_read_registrations(spark, tables), f"{output}/replayed", runs) as log:
        for _ in log.releases():
            translator = Translator(
                spark,
                state_path,
                commands.sink(state_path, run_no=log.positions.steps() + 1),
            )
            start_stream(
                log.stream(), translator.apply, f"{output}/checkpoint", None
            ).awaitTermination()
    return commands.read().select(*COMMAND_COLUMNS, "run_no")


def take_over_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    group: str = recovery.TRANSLATOR_GROUP,
    batches: int = DEFAULT_SLICES,
    options: TranslatorOptions | None = None,
) -> DataFrame:
    """Take over from a running translator using its state backup and committed offsets.

    Both are copied once; later runs resume from this job's own state and offsets.
    ``learned_from`` records whether a stop command's channel came from the 'backup', the 'log'
    before the committed offsets, or the 'stream'.
    """
    output = output or new_scratch_path(spark, "take_over_stream")
    commands = CommandOutput(spark, f"{output}/commands", "learned_from string")
    translator = Translator(
        spark, f"{output}/state", commands.sink(f"{output}/state"), options
    )
    log = _read_registrations(spark, tables)
    offset_tracker = OffsetTracker(spark, f"{output}/replayed")
    if not offset_tracker.steps():
        commits = read_table(spark, tables, "consumer_commits")
        offset_tracker.save(0, recovery.get_last_consumed_offsets(commits, group))
    backup = read_table(spark, tables, "state_backup")
    translator.memory.seed(
        recovery.restore_state(log, backup, offset_tracker.reached(before=1))
    )
    replay(log, translator.apply, output, batches)
    return commands.read().select(*COMMAND_COLUMNS, "learned_from")


def stream_channel_table(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    batches: int = DEFAULT_SLICES,
) -> DataFrame:
    """Incrementally update the ``monitored_channels`` table from the registration stream."""
    output = output or new_scratch_path(spark, "stream_channel_table")
    log = timed_changes(_read_registrations(spark, tables))
    channels = MonitoredChannels(spark, output)
    replay(log, channels.apply, output, batches)
    return channels.table.read()


def merge_channel_table(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    batches: int = DEFAULT_SLICES,
) -> DataFrame:
    """Incrementally merge newly translated commands into the deployed ``configuration``.

    A rerun with the same output applies only unprocessed records.
    """
    output = output or new_scratch_path(spark, "merge_channel_table")
    deployed_commands = read_table(spark, tables, "command_log").drop(
        "log_time", "headers"
    )
    configuration = MonitorConfiguration(spark, output)
    configuration.initialise(compact(deployed_commands))
    replay(
        timed_changes(_read_registrations(spark, tables)),
        configuration.apply,
        output,
        batches,
    )
    return configuration.table.read()


def stream_live_counts(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    batches: int = DEFAULT_SLICES,
) -> DataFrame:
    """Update ``live_counts``, the live alarm count per location, from the registration stream."""
    output = output or new_scratch_path(spark, "stream_live_counts")
    log = located_records(_read_registrations(spark, tables))
    counts = LiveCounts(spark, output)
    replay(log, counts.apply, output, batches)
    return counts.table.read()


def stream_command_rates(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    batches: int = DEFAULT_SLICES,
    span: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Update ``command_rates``, the start and stop counts per window, from the command stream."""
    output = output or new_scratch_path(spark, "stream_command_rates")
    log = _read_command_log(spark, tables)
    rates = CommandRates(spark, output, span)
    replay(log, rates.apply, output, batches)
    return rates.table.read()


def stream_flapping_alarms(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    batches: int = DEFAULT_SLICES,
    gap: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Detect bursts in which an alarm is repeatedly registered and deleted."""
    output = output or new_scratch_path(spark, "stream_flapping_alarms")
    log = edits(_read_registrations(spark, tables))
    bursts = EditBursts(spark, output, gap)
    replay(log, bursts.apply, output, batches)
    return bursts.flapping()


def stream_unmonitored_alarms(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    batches: int = DEFAULT_SLICES,
) -> DataFrame:
    """Update ``unmonitored_alarms`` from the combined registration and command streams."""
    output = output or new_scratch_path(spark, "stream_unmonitored_alarms")
    alarms = UnmonitoredAlarms(spark, output)
    request_log = channel_requests(_read_registrations(spark, tables))
    with (
        sliced(request_log, f"{output}/replayed/requests", batches) as requests,
        sliced(
            _read_command_log(spark, tables), f"{output}/replayed/commands", batches
        ) as commands,
    ):
        combined = requests_and_commands(requests.stream(), commands.stream())
        checkpoint_path = f"{output}/checkpoint"
        feed_slices_in_lockstep(
            lambda: start_stream(combined, alarms.apply, checkpoint_path),
            requests,
            commands,
        )
    return alarms.table.read()


def _read_registrations(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "registrations").drop("headers")


def _read_command_log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "command_log").drop("headers")
