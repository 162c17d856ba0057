"""Message sources and sinks: Kafka topics and file-backed substitutes. All use ``RECORD_SCHEMA`` rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from filmloom.sources import files
from filmloom.streaming.messages import (
    KEEP_NULLS_OPTIONS,
    RECORD_SCHEMA,
    deserialize_records,
    serialize_records,
)
from filmloom.streaming.replay import NO_FILE_AGE_LIMIT

TOPIC_NAME = "page-changes"
MAX_MESSAGES_PER_TRIGGER = 10_000
JSON_READ_OPTIONS = {"recursiveFileLookup": "true", "mode": "DROPMALFORMED"}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic on the bootstrap ``servers``. Requires the ``spark-sql-kafka-0-10`` package on the classpath."""

    servers: str
    name: str = TOPIC_NAME
    starting_offsets: str = "latest"
    max_per_trigger: int = MAX_MESSAGES_PER_TRIGGER

    def source_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "maxOffsetsPerTrigger": str(self.max_per_trigger),
            # Keep the monitor running if retention deletes messages before they are consumed.
            "failOnDataLoss": "false",
        }

    def sink_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}

    def read_stream(self, spark: SparkSession) -> DataFrame:
        raw_records = (
            spark.readStream.format("kafka").options(**self.source_options()).load()
        )
        return deserialize_records(raw_records.select(col("value").cast("string")))

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return (
            serialize_records(records)
            .writeStream.format("kafka")
            .options(**self.sink_options())
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory tree of JSON Lines files, with a ``key`` and the message as ``value``.

    If set, ``max_per_trigger`` caps the messages per file, and each micro-batch reads one file.
    """

    folder: str
    max_per_trigger: int | None = None

    def read_stream(self, spark: SparkSession) -> DataFrame:
        files.make_folder(spark, self.folder)
        rate_limit_options = {"maxFilesPerTrigger": "1"} if self.max_per_trigger else {}
        return (
            spark.readStream.schema(RECORD_SCHEMA)
            .options(**JSON_READ_OPTIONS, **NO_FILE_AGE_LIMIT, **rate_limit_options)
            .json(self.folder)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records published so far."""
        if not files.exists(spark, self.folder):
            return files.empty_table(spark, RECORD_SCHEMA)
        return (
            spark.read.schema(RECORD_SCHEMA)
            .options(**JSON_READ_OPTIONS)
            .json(self.folder)
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        options = {"path": self.folder, "maxRecordsPerFile": self.max_per_trigger or 0}
        return records.writeStream.format("json").options(
            **options, **KEEP_NULLS_OPTIONS
        )


@dataclass(frozen=True)
class MessageFileSource:
    """A landing directory for files from external tools, with one message per line and no key/value envelope."""

    folder: str

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return deserialize_records(
            spark.readStream.options(**NO_FILE_AGE_LIMIT).text(self.folder)
        )
