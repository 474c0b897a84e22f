"""Kafka sources for raw logs and sinks for commands. Requires ``spark-sql-kafka-0-10``."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from keyrelay.schemas import POSITION_COLUMNS
from keyrelay.sources.command_output import CommandSink

_MAX_BATCH_RECORDS = 10_000_000
# Topic partitions are split across tasks so that no task reads more records than this.
_MAX_TASK_RECORDS = 250_000


def as_raw_log(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to ``schemas.RAW_LOG_SCHEMA``."""
    return kafka_df.selectExpr(
        "`partition` AS log_partition",
        "`offset` AS log_offset",
        "`timestamp` AS log_time",
        "key AS raw_key",
        "value AS raw_value",
        "headers",
    )


def as_producer_records(commands: DataFrame) -> DataFrame:
    """Convert command records to the schema that Spark's Kafka sink expects.

    Kafka only preserves ordering per producer, so all commands for a key must be sent by the
    same task. Use this on size-limited micro-batches.
    """
    return (
        commands.repartition("command_key")
        .sortWithinPartitions(*POSITION_COLUMNS)
        .selectExpr("command_key AS key", "command_value AS value", "headers")
    )


class KafkaLogs:
    """Reads and writes logs stored as Kafka topics.

    ``client_settings`` (e.g. for authentication) are passed to every client. Topics are created
    with ``partitions`` partitions and the broker's default replication factor.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        client_settings: Mapping[str, str] | None = None,
        partitions: int = 1,
    ):
        self._spark = spark
        self._partitions = partitions
        self._settings = {**(client_settings or {}), "bootstrap.servers": servers}
        self._options = {
            f"kafka.{name}": value for name, value in self._settings.items()
        }

    def exists(self, topic: str) -> bool:
        with self._admin() as (_, client):
            return client.listTopics().names().get().contains(topic)

    def create(self, topic: str) -> None:
        """Create a compacted topic if it does not already exist."""
        optional = self._spark._jvm.java.util.Optional
        with self._admin() as (admin_package, client):
            new_topic = admin_package.NewTopic(
                topic, optional.of(self._partitions), optional.empty()
            )
            try:
                client.createTopics(
                    [new_topic.configs({"cleanup.policy": "compact"})]
                ).all().get()
            except Py4JJavaError as error:
                if "TopicExistsException" not in str(error):
                    raise

    def read(self, topic: str) -> DataFrame:
        """Batch-read the topic from the earliest to the latest offset."""
        return as_raw_log(
            self._spark.read.load(format="kafka", **self._from_earliest(topic))
        )

    def stream(self, topic: str) -> DataFrame:
        """Stream the topic from the earliest offset in size-limited micro-batches."""
        options = {
            **self._from_earliest(topic),
            "maxOffsetsPerTrigger": _MAX_BATCH_RECORDS,
        }
        return as_raw_log(self._spark.readStream.load(format="kafka", **options))

    def sink(self, topic: str) -> CommandSink:
        """Return a command sink with at-least-once delivery: a retried batch is sent again."""

        def write_batch(batch_id: int, commands: DataFrame) -> None:
            writer = as_producer_records(commands).write
            writer.save(format="kafka", mode="append", topic=topic, **self._options)

        return write_batch

    def _from_earliest(self, topic: str) -> dict:
        return {
            **self._options,
            "subscribe": topic,
            "startingOffsets": "earliest",
            "includeHeaders": True,
            "maxRecordsPerPartition": _MAX_TASK_RECORDS,
        }

    @contextmanager
    def _admin(self) -> Iterator[tuple]:
        admin_package = self._spark._jvm.org.apache.kafka.clients.admin
        client = admin_package.AdminClient.create(self._settings)
        try:
            yield admin_package, client
        finally:
            client.close()
