"""Keep a table of characters current from their topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sinks.keyed import create_keyed_table, merge_newest_rows, read_keyed_table
from tidemark.sources.csv import CHARACTER_COLUMNS
from tidemark.sources.topics import Topic, read_stream
from tidemark.streaming.topics import is_json_object

POSITION = "struct<timestamp: timestamp, partition: int, offset: bigint>"
_MEMBERS = ", ".join(f"{c} string" for c in CHARACTER_COLUMNS)


def read_characters(records: DataFrame) -> DataFrame:
    """Topic records with ``text``, ``position`` and ``character``, the members
    of a message by their exact names.  ``character`` is null for a message
    that isn't a JSON object with an ``id``.  Null and empty ones are left out."""
    position = F.struct("timestamp", "partition", "offset")
    text = F.col("value").cast("string")
    members = F.from_json(text, _MEMBERS)
    rows = records.where(F.octet_length("value") > 0).select(text.alias("text"), position.alias("position"), members.alias("character"))
    readable = is_json_object(F.col("text")) & F.col("character.id").isNotNull()
    return rows.withColumn("character", F.when(readable, F.col("character")))


def keep_characters(spark: SparkSession, topic: Topic, table: str, checkpoint: str, max_per_trigger: int | None = None) -> DataFrame:
    """Bring ``table`` up to date with all that the topic holds, and return it.

    Each character has the row of its latest message, by time, partition and
    offset, whatever batch that came in.  Messages that can't be read go to the
    table ``<table>_unreadable`` with their position.
    """
    create_keyed_table(spark, table, f"{_MEMBERS}, position {POSITION}")
    create_keyed_table(spark, f"{table}_unreadable", f"place string, text string, position {POSITION}")

    def merge(batch: DataFrame, _: int) -> None:
        rows = read_characters(batch).persist()
        merge_newest_rows(rows.where("character is not null").select("character.*", "position"), table, "id", "position")
        place = F.concat_ws(":", "position.partition", "position.offset")
        merge_newest_rows(rows.where("character is null").select(place.alias("place"), "text", "position"), f"{table}_unreadable", "place", "position")
        rows.unpersist()

    stream = read_stream(spark, topic, max_per_trigger).writeStream.foreachBatch(merge)
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return read_keyed_table(spark, table).select(*CHARACTER_COLUMNS)
