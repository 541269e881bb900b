"""Daily visit figures kept current from the stream of arriving events.

An event counts once, however often its document arrives: the state store
remembers the first document of each.  Events are then stored by day, and a
batch works out anew only the days that it adds events to, and the days after
them, whose first visits may have begun the night before.  Events that arrive
long after they happened are stored and counted apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import arrival_seconds, duration_micros, ntz_literal
from tidemark.plans import replication as rep
from tidemark.plans.journeys import VISIT_GAP_MINUTES, address_visits
from tidemark.plans.reports import DETAILS
from tidemark.plans.specs import EVENT_LOGS
from tidemark.sinks.keyed import create_keyed_table, merge_newest_rows, read_keyed_table
from tidemark.streaming.topics import stream_identity

LATE_AFTER = dt.timedelta(hours=24)
_EVENTS = "event_id string, ip string, timestamp timestamp_ntz, event_type string, store_id string"


def arriving_events(documents: DataFrame, late_after: dt.timedelta = LATE_AFTER) -> DataFrame:
    """The first document of each valid event with an address, and whether it
    was ``late``.  ``documents`` may be a stream."""
    valid = rep.accepted(rep.judged(documents, EVENT_LOGS)).select("event_id", F.from_json("details", DETAILS)["ip"].alias("ip"), "timestamp", "event_type", F.col("_id").alias("store_id"))
    first = valid.where("ip is not null").groupBy("event_id").agg(F.min(F.struct("store_id", "ip", "timestamp", "event_type")).alias("event"))
    happened = duration_micros(ntz_literal("1970-01-01 00:00:00"), F.col("timestamp"))
    lag = arrival_seconds(F.col("store_id")) * 1_000_000 - happened
    return first.select("event_id", "event.*").withColumn("late", lag > late_after // dt.timedelta(microseconds=1))


def keep_daily_visits(spark: SparkSession, documents: DataFrame, tables: str, checkpoint: str) -> DataFrame:
    """Take in everything available on ``documents``, a stream in order of
    arrival, and return visits, events and late events per day.

    Three tables are kept, whose names begin with ``tables``: ``_events`` and
    ``_late_events`` by day and batch, and ``_daily`` with the figures.
    """
    for kind in ("events", "late_events"):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {tables}_{kind} ({_EVENTS}, day date, batch string) USING parquet "
            "OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (day, batch)"
        )
    create_keyed_table(spark, f"{tables}_daily", "day date, visits bigint, events bigint, late_events bigint, state struct<known: bigint, joined: bigint>")

    def take_in(batch: DataFrame, batch_id: int) -> None:
        # A batch that is replayed replaces what it wrote before.
        session, part = batch.sparkSession, F.lit(f"{stream_identity(spark, checkpoint)}-{batch_id}")
        rows = batch.withColumn("day", F.col("timestamp").cast("date")).withColumn("batch", F.md5(part)).checkpoint()
        for kind, late in (("events", False), ("late_events", True)):
            columns = session.table(f"{tables}_{kind}").columns
            rows.where(F.col("late") == late).select(*columns).repartition("day").write.mode("overwrite").insertInto(f"{tables}_{kind}")
        touched = {r.day for r in rows.select("day").distinct().collect()}
        days = sorted(touched | {day + dt.timedelta(days=1) for day in touched})
        if days:
            merge_newest_rows(_figures(session, tables, days), f"{tables}_daily", "day", "state", buckets=1)

    stream = arriving_events(documents).writeStream.outputMode("update").foreachBatch(take_in)
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return read_keyed_table(spark, f"{tables}_daily").select("day", "visits", "events", "late_events")


def _figures(spark: SparkSession, tables: str, days: list[dt.date]) -> DataFrame:
    """Figures of ``days``.

    More events make newer figures.  Those of the night before can only join a
    day's first visits to earlier ones, so of equal events fewer visits are newer.
    """
    def stored(kind: str) -> DataFrame:
        return read_keyed_table(spark, f"{tables}_{kind}").drop("batch")

    next_day = F.date_add("day", 1)
    night = next_day.isin(days) & (F.col("timestamp") >= next_day.cast("timestamp_ntz") - F.expr(f"INTERVAL {VISIT_GAP_MINUTES} MINUTES"))
    events = stored("events").where(F.col("day").isin(days) | night).dropDuplicates(["event_id"])
    figures = address_visits(events).groupBy(F.col("visit_start").cast("date").alias("day")).agg(F.count("*").alias("visits"))
    for kind in ("events", "late_events"):
        once = stored(kind).where(F.col("day").isin(days)).dropDuplicates(["event_id"])
        figures = figures.join(once.groupBy("day").agg(F.count("*").alias(kind)), "day", "full")
    figures = figures.where(F.col("day").isin(days)).na.fill(0)
    # A day may have no event of its own, only the end of a visit before it.
    figures = figures.where(F.col("events") + F.col("late_events") > 0)
    return figures.withColumn("state", F.struct((F.col("events") + F.col("late_events")).alias("known"), (-F.col("visits")).alias("joined")))
