"""Message topics as batch or streaming DataFrames.

A topic is read through Spark's Kafka source when it has a broker, or from
a folder of Parquet files holding records in the Kafka source's columns
(``key, value, topic, partition, offset, timestamp, timestampType``).  The
folder form serves exports of a topic and places without a broker; jobs
see the same columns either way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

#: Columns of a topic record, as Spark's Kafka source yields them.
RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


@dataclass(frozen=True)
class Topic:
    """``fmt`` is ``kafka`` (``options`` carry ``kafka.*`` settings) or
    ``parquet`` (records under ``path``, files matching ``glob``)."""

    name: str
    fmt: str = "kafka"
    options: dict[str, str] = field(default_factory=dict)
    path: str | None = None
    glob: str | None = None

    @property
    def is_kafka(self) -> bool:
        return self.fmt == "kafka"


def _file_reader(reader, topic: Topic):
    reader = reader.schema(RECORD_SCHEMA).options(**topic.options)
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    return reader.format(topic.fmt)


def read_stream(spark: SparkSession, topic: Topic, max_per_trigger: int | None = None) -> DataFrame:
    """The topic from its earliest record, as a stream."""
    if topic.is_kafka:
        reader = (
            spark.readStream.format("kafka")
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .options(**topic.options)
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load()
    reader = _file_reader(spark.readStream, topic)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.load(topic.path)


def read_batch(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every record currently in the topic."""
    if topic.is_kafka:
        return (
            spark.read.format("kafka")
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .options(**topic.options)
            .load()
        )
    return _file_reader(spark.read, topic).load(topic.path)
