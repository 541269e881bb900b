"""Structured Streaming jobs over a message topic.

All jobs read the topic from its earliest record, process everything that
is available and stop (``availableNow``), keeping progress in a checkpoint
so a rerun on the same checkpoint adds nothing and a fresh checkpoint
replays the topic.  Running aggregates keep their state in the streaming
state store and publish each micro-batch as one table version, tagged with
its batch id, so a batch replayed after a failure is not applied twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.merge import upsert
from tidemark.sinks.versioned import VersionedTable, write_part
from tidemark.sources.topics import Topic, read_stream


def message_text(records: DataFrame) -> DataFrame:
    """Non-null message values decoded as UTF-8 text; empty values stay."""
    return records.select(F.col("value").cast("string").alias("value")).where(F.col("value").isNotNull())


def is_json_object(text: Column) -> Column:
    """True for text that is valid UTF-8 and is one JSON object as a whole.

    Parsers stop at the end of the first value.  Text that follows it breaks
    an enclosing array or an enclosing object, whatever bracket it begins with."""
    enclosed = [F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit('{"x":'), text, F.lit("}"))]
    whole = F.lit(True)
    for wrapped in enclosed:
        whole = whole & F.try_parse_json(wrapped).isNotNull()
    single = F.json_array_length(enclosed[0]) == 1
    return F.coalesce(F.is_valid_utf8(text) & F.json_object_keys(text).isNotNull() & whole & single, F.lit(False))


def stream_identity(spark: SparkSession, checkpoint: str) -> str:
    """What tells the stream kept in ``checkpoint`` from all others, one that
    began anew in the same folder included."""
    return spark.read.text(f"{checkpoint}/metadata").first()[0]


def _run_available(writer, checkpoint: str, path: str | None = None) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    handle = query.start(path) if path else query.start()
    handle.awaitTermination()


def drain_to_text(spark: SparkSession, topic: Topic, folder: str, checkpoint: str) -> DataFrame:
    """Write every non-null message to text files in ``folder`` (a value
    with a line break becomes several lines) and return the files' lines."""
    _run_available(message_text(read_stream(spark, topic)).writeStream.format("text"), checkpoint, folder)
    return spark.read.text(folder)


def drain_to_named_result(
    spark: SparkSession,
    topic: Topic,
    name: str,
    checkpoint: str,
    folder: str | None = None,
) -> DataFrame:
    """Drain the topic into a result registered for SQL as ``name``.

    With a ``folder`` the rows go to Parquet files there and the view reads
    them, so the result never has to fit in driver memory.  Without one the
    memory sink is used, which keeps the rows on the driver: for previews.
    """
    rows = message_text(read_stream(spark, topic))
    if folder is None:
        _run_available(rows.writeStream.format("memory").queryName(name), checkpoint)
    else:
        _run_available(rows.writeStream.format("parquet"), checkpoint, folder)
        # A topic without messages leaves no file to take the schema from.
        spark.read.schema("value string").parquet(folder).createOrReplaceTempView(name)
    return spark.sql(f"SELECT value FROM {name}")


def _publish_batches(table: VersionedTable, keys: list[str], null_safe: bool, checkpoint: str):
    """A ``foreachBatch`` function upserting each batch of updated groups
    into ``table``; a batch id already published is skipped."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        stream = stream_identity(table.spark, checkpoint)
        if table.has_batch(stream, batch_id):
            return
        head = table.head()
        previous = table.read("result", batch.schema, at=head) if head else batch.limit(0)
        merged = upsert(previous, batch, keys, null_safe=null_safe)
        version, path = table.begin(head)
        write_part(merged, f"{path}/result")
        table.commit(version, path, batch_id=batch_id, stream=stream)

    return apply


def running_team_counts(
    spark: SparkSession, topic: Topic, table: VersionedTable, checkpoint: str
) -> DataFrame:
    """Messages per ``Teams`` member of JSON-object messages, kept as a
    running count across micro-batches (null ``Teams`` is one group)."""
    text = message_text(read_stream(spark, topic))
    teams = text.where(is_json_object(F.col("value"))).select(
        F.get_json_object("value", "$.Teams").alias("Teams")
    )
    counts = teams.groupBy("Teams").agg(F.count(F.lit(1)).alias("messages"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        _publish_batches(table, ["Teams"], null_safe=True, checkpoint=checkpoint)
    )
    _run_available(writer, checkpoint)
    return table.read("result", "Teams string, messages bigint")


def distinct_messages(
    spark: SparkSession, topic: Topic, table: VersionedTable, checkpoint: str
) -> DataFrame:
    """Each distinct non-null message value once, with its number of copies
    and the partition and offset of its earliest copy (least timestamp,
    then partition, then offset)."""
    records = read_stream(spark, topic).where(F.col("value").isNotNull())
    first = F.min(F.struct("timestamp", "partition", "offset"))
    grouped = records.groupBy("value").agg(F.count(F.lit(1)).alias("copies"), first.alias("first"))
    flat = grouped.select(
        "value",
        "copies",
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
    )
    writer = flat.writeStream.outputMode("update").foreachBatch(
        _publish_batches(table, ["value"], null_safe=False, checkpoint=checkpoint)
    )
    _run_available(writer, checkpoint)
    return table.read("result", "value binary, copies bigint, first_partition int, first_offset bigint")
