"""What users, addresses and tickets did over time.

Time orders the rows of one user, address or ticket, and any of these may
hold a large part of all rows.  Each function therefore first combines rows
within short periods, by aggregates or windows that many tasks share, and
orders only the few rows that remain of each key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timestamps import duration_micros, ntz_literal
from tidemark.operators.intervals import latest_open
from tidemark.plans.reports import DETAILS

VISIT_GAP_MINUTES = 30


def visits(events: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Events per client address and visit; a visit ends when its address is
    idle for more than ``gap_minutes``.  Events without an address are left out."""
    addressed = events.select(F.from_json("details", DETAILS)["ip"].alias("ip"), "timestamp", "event_type")
    return address_visits(addressed.where("ip is not null"), gap_minutes)


def address_visits(events: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """The visits of ``events(ip, timestamp, event_type)``.

    Events in one clock period of the gap's length always belong together, so a
    plain aggregate combines them before the periods are put in order.
    """
    gap = gap_minutes * 60_000_000
    period = F.floor(duration_micros(ntz_literal("1970-01-01 00:00:00"), F.col("timestamp")) / gap)
    periods = (
        events.groupBy("ip", period.alias("period"))
        .agg(
            F.min("timestamp").alias("visit_start"),
            F.max("timestamp").alias("visit_end"),
            F.count("*").alias("events"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        )
    )
    order = Window.partitionBy("ip").orderBy("period")
    idle = duration_micros(F.lag("visit_end").over(order), F.col("visit_start"))
    numbered = periods.withColumn("opens", F.coalesce(idle > gap, F.lit(True)).cast("int")).withColumn("visit", F.sum("opens").over(order))
    return (
        numbered.groupBy("ip", "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
        )
        .drop("visit")
    )


def search_sessions(searches: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each search with the session of its user that was open at the time, null
    if none was.  Of several the one that started last counts."""
    asked = searches.select(F.col("user_id").alias("key"), F.col("query_id").alias("moment_id"), F.col("timestamp").alias("at"))
    held = sessions.select(F.col("user_id").alias("key"), F.col("session_id").alias("interval_id"), F.col("start_time").alias("start"), F.col("end_time").alias("end"))
    found = latest_open(asked, held).select(F.col("moment_id").alias("query_id"), F.col("interval_id").alias("session_id"))
    return searches.select("query_id", "user_id", F.col("timestamp").alias("searched_at")).join(found, "query_id", "left")


def _month(time: str) -> Column:
    return F.trunc(F.col(time).cast("date"), "month")


def retention(sessions: DataFrame) -> DataFrame:
    """How many users of each starting month have sessions in later months,
    as a number and as a share of all users who started in that month."""
    months = sessions.select("user_id", _month("start_time").alias("month")).distinct()
    started = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = started.groupBy("cohort_month", later.cast("int").alias("months_later")).agg(F.count("*").alias("active_users"))
    users = F.max(F.when(F.col("months_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("retention", F.col("active_users") / users)


def status_periods(versions: DataFrame) -> DataFrame:
    """Each status that a ticket went through, with the time it held.

    ``versions`` has every valid version of every ticket, with ``_id``.  Of
    versions with equal ``last_modified`` the one with the greatest ``_id``
    counts.  ``valid_to`` is null for a ticket's present status.
    """
    single = versions.groupBy("ticket_id", F.col("last_modified").alias("valid_from")).agg(
        F.max_by("status", "_id").alias("status"), F.lit(1).cast("long").alias("versions")
    )
    monthly = _joined_neighbours(single.withColumn("month", _month("valid_from")), "ticket_id", "month")
    periods = _joined_neighbours(monthly, "ticket_id")
    following = F.lead("valid_from").over(Window.partitionBy("ticket_id").orderBy("valid_from"))
    return periods.select("ticket_id", "status", "valid_from", following.alias("valid_to"), "versions")


def _joined_neighbours(periods: DataFrame, *keys: str) -> DataFrame:
    """Periods with neighbours of equal status made one, within ``keys``."""
    order = Window.partitionBy(*keys).orderBy("valid_from")
    changes = F.coalesce(F.lag("status").over(order) != F.col("status"), F.lit(True)).cast("int")
    numbered = periods.withColumn("changes", changes).withColumn("number", F.sum("changes").over(order))
    return numbered.groupBy(*keys, "number", "status").agg(F.min("valid_from").alias("valid_from"), F.sum("versions").alias("versions"))


#: What counts as a user's activity: target, its time column, the count's name.
ACTIVITIES = [
    ("user_sessions", "start_time", "sessions"),
    ("support_tickets", "created_at", "tickets"),
    ("search_queries", "timestamp", "searches"),
    ("moderation_queue", "submitted_at", "reviews"),
]


def user_overview(targets: dict[str, DataFrame]) -> DataFrame:
    """One row per user of any target: rows in each, length of the
    recommendation list (null without one), first and last activity."""
    counts = [name for _, _, name in ACTIVITIES]
    rows = targets["user_recommendations"].select(
        "user_id", F.json_array_length("recommended_products").alias("recommended_products")
    )
    for target, time, name in ACTIVITIES:
        rows = rows.unionByName(targets[target].select("user_id", F.col(time).alias("at"), F.lit(1).alias(name)), allowMissingColumns=True)
    return rows.groupBy("user_id").agg(
        *[F.count(name).alias(name) for name in counts],
        F.max("recommended_products").alias("recommended_products"),
        F.min("at").alias("first_seen"),
        F.max("at").alias("last_seen"),
    )
