"""User activity kept current from what each session sync changed.

``MartChanges`` turns the difference between two versions of ``user_sessions``
into new figures of the users concerned; ``active_users`` counts users over
moving windows from one small summary a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import duration_micros, ntz_literal
from tidemark.plans.specs import USER_SESSIONS
from tidemark.sinks.keyed import create_keyed_table, merge_newest_rows, read_keyed_table
from tidemark.sinks.versioned import VersionedTable

SUMS = ["sessions", "micros", "pages"]
_SUMS = "sessions bigint, micros decimal(38,0), pages bigint"


def _figures(rows: DataFrame) -> list:
    """The mart's columns from a user's sums; null for a user without sessions."""
    some = F.col("sessions") > 0
    mean = (F.col("micros") / F.col("sessions")).cast("double") / F.lit(1_000_000.0)
    return [
        F.when(some, F.col("sessions")).alias("total_sessions"),
        F.when(some, mean).alias("avg_session_duration"),
        F.when(some, F.col("pages")).alias("total_pages_viewed"),
    ]


class MartChanges:
    """The user activity mart in tables that begin with ``name``, brought up to
    date from the versions of a sessions table.

    ``<name>_changes`` has the users whose figures each version changed, and
    ``<name>`` everyone's sums.  A version's changes are published once, with
    their new sums, before the mart takes them over.  A run that stopped
    anywhere in between can be repeated, and goes on where the last one ended.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        create_keyed_table(spark, name, f"user_id string, {_SUMS}, version bigint")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name}_changes (run_at timestamp_ntz, user_id string, change string, {_SUMS}, version bigint) "
            "USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (version)"
        )

    def update(self, sessions: VersionedTable, run_at: dt.datetime) -> None:
        """Publish what changed since the last published version."""
        head = sessions.head()
        if head is None:
            return
        published = read_keyed_table(self.spark, f"{self.name}_changes")
        last = published.agg(F.max("version")).first()[0]
        if last != head.version:
            self._publish(self._changed_sums(sessions, last, head), run_at, head.version)
            published = read_keyed_table(self.spark, f"{self.name}_changes")
        newest = published.where(F.col("version") == head.version)
        merge_newest_rows(newest.select("user_id", *SUMS, "version"), self.name, "user_id", "version")

    def _changed_sums(self, sessions: VersionedTable, last: int | None, head) -> DataFrame:
        """What to add to the sums of each user.  Folders that both versions
        share hold the same rows, and are not read."""
        before = set(sessions.version(last).part_paths("target")) if last is not None else set()
        after = set(head.part_paths("target"))
        pages = F.json_array_length("pages_visited").cast("long")
        micros = duration_micros(F.col("start_time"), F.col("end_time")).cast("decimal(38,0)")
        signed = self.spark.createDataFrame([], f"user_id string, {_SUMS}")
        for sign, folders in ((1, after - before), (-1, before - after)):
            if folders:
                rows = self.spark.read.schema(USER_SESSIONS.target_ddl).parquet(*sorted(folders))
                signed = signed.union(rows.select("user_id", F.lit(sign).cast("long"), sign * micros, sign * pages))
        sums = signed.groupBy("user_id").agg(*[F.sum(c).alias(f"more_{c}") for c in SUMS])
        return sums.where(" or ".join(f"more_{c} <> 0" for c in SUMS))

    def _publish(self, more: DataFrame, run_at: dt.datetime, version: int) -> None:
        held = read_keyed_table(self.spark, self.name).drop("version", "bucket")
        # Both sides grow with the users: neither should pass through the driver.
        rows = more.join(held.hint("merge"), "user_id", "left").na.fill(0, SUMS)
        old = F.col("sessions")
        change = F.when(old == 0, "added").when(old + F.col("more_sessions") == 0, "removed").otherwise("changed")
        sums = [(F.col(c) + F.col(f"more_{c}")).cast(t).alias(c) for c, t in zip(SUMS, ("long", "decimal(38,0)", "long"))]
        rows = rows.select(ntz_literal(run_at).alias("run_at"), "user_id", change.alias("change"), *sums, F.lit(version).cast("long").alias("version"))
        rows.write.mode("overwrite").insertInto(f"{self.name}_changes")

    def changes(self) -> DataFrame:
        """Every published change with the user's new figures."""
        rows = read_keyed_table(self.spark, f"{self.name}_changes")
        return rows.select("run_at", "user_id", "change", *_figures(rows))

    def mart(self) -> DataFrame:
        """The mart as it is now."""
        rows = read_keyed_table(self.spark, self.name).where("sessions > 0")
        return rows.select("user_id", *_figures(rows))


# -- moving windows --------------------------------------------------------------

#: Size of a day's sketch: 2^14 registers, a standard error of 0.8%.
SKETCH_BITS = 14


def create_day_summaries(spark: SparkSession, name: str) -> None:
    create_keyed_table(spark, name, "day date, users binary, run bigint")


def summarise_days(sessions: DataFrame, name: str, run: int) -> None:
    """Store a sketch of each day's users in the table ``name``.  ``sessions``
    has all sessions of the days it has any of; a later ``run`` replaces a day."""
    daily = sessions.groupBy(F.col("start_time").cast("date").alias("day")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
    merge_newest_rows(daily.withColumn("run", F.lit(run).cast("long")), name, "day", "run", buckets=1)


def active_users(summaries: DataFrame, short: int = 7, long: int = 28) -> DataFrame:
    """Distinct users of the ``short`` and the ``long`` number of days up to each
    day, estimated from the summaries.  Days without anyone in the longer window
    have no row, nor have days after the last summary."""
    last = summaries.agg(F.max("day")).scalar()
    offset = F.explode(F.sequence(F.lit(0), F.lit(long - 1))).alias("offset")
    counted = summaries.select("day", "users", offset).select(F.date_add("day", F.col("offset")).alias("day"), "offset", "users")
    recent = F.hll_union_agg(F.when(F.col("offset") < short, F.col("users")))
    windows = counted.where(F.col("day") <= last).groupBy("day").agg(recent.alias("recent"), F.hll_union_agg("users").alias("all"))
    return windows.select("day", *[F.coalesce(F.hll_sketch_estimate(c), F.lit(0)).alias(f"active_{n}d") for c, n in (("recent", short), ("all", long))])
