"""Jobs over message topics and document streams.

``source_dir`` holds topic exports as ``<topic>.parquet``, files or folders of
files, in the Kafka source's record columns; the same jobs run against a broker by passing a
Kafka :class:`~tidemark.sources.topics.Topic` to the streaming functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import specs
from tidemark.session import stream_path, work_dir
from tidemark.sinks.keyed import create_database
from tidemark.sinks.versioned import VersionedTable
from tidemark.sources.topics import Topic
from tidemark.streaming import sync as stream_sync
from tidemark.streaming import topics as streams
from tidemark.streaming.characters import keep_characters
from tidemark.streaming.visits import keep_daily_visits

TOPIC = "topic_messages"


def exported_topic(source_dir: str, name: str = TOPIC) -> Topic:
    """The topic exported as ``<name>.parquet`` in ``source_dir``."""
    return Topic(name=name, fmt="parquet", path=stream_path(source_dir, name))


def topic_to_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the topic from its earliest record into text files."""
    root = work_dir(spark, "topic_to_text")
    return streams.drain_to_text(spark, exported_topic(source_dir), f"{root}/text", f"{root}/checkpoint")


def received_messages_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the topic into the named result ``received_messages`` and
    select its values with SQL."""
    root = work_dir(spark, "received_messages")
    return streams.drain_to_named_result(
        spark,
        exported_topic(source_dir),
        "received_messages",
        f"{root}/checkpoint",
        folder=f"{root}/rows",
    )


def topic_team_counts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running count of messages per ``Teams`` value."""
    root = work_dir(spark, "topic_team_counts")
    return streams.running_team_counts(
        spark, exported_topic(source_dir), VersionedTable(spark, f"{root}/table"), f"{root}/checkpoint"
    )


def topic_distinct_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct message value once, with copies and first position."""
    root = work_dir(spark, "topic_distinct")
    return streams.distinct_messages(
        spark, exported_topic(source_dir), VersionedTable(spark, f"{root}/table"), f"{root}/checkpoint"
    )


def topic_to_character_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each character's latest message as a row; unreadable messages are set aside."""
    root = work_dir(spark, "characters")
    database = create_database(spark, f"characters_{root[-12:]}", f"{root}/tables")
    return keep_characters(spark, exported_topic(source_dir), f"{database}.characters", f"{root}/checkpoint")


def _event_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The event documents as a stream.  All that are there make one batch, so
    the order of their files doesn't matter."""
    spec = specs.EVENT_LOGS
    return spark.readStream.schema(spec.source_schema).parquet(stream_path(source_dir, spec.collection))


def live_daily_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits and events per day from the stream of events, late ones apart."""
    root = work_dir(spark, "daily_visits")
    database = create_database(spark, f"visits_{root[-12:]}", f"{root}/tables")
    return keep_daily_visits(spark, _event_documents(spark, source_dir), f"{database}.visits", f"{root}/checkpoint")


def stream_sync_event_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep ``event_logs`` current from the event documents read as a stream."""
    spec = specs.EVENT_LOGS
    root = work_dir(spark, "stream_event_logs")
    return stream_sync.stream_sync(
        spark, _event_documents(spark, source_dir), spec, VersionedTable(spark, f"{root}/table"), f"{root}/checkpoint"
    )
