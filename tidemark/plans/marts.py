"""The two aggregate marts and their joint publication.

Both are single group-bys over one target table; Spark aggregates partially
inside each task before the shuffle, so a user holding a large share of the
sessions costs one partial row per task, not one row per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timestamps import duration_micros, mean_seconds
from tidemark.sinks.versioned import Version, VersionedTable, write_part

USER_ACTIVITY_SCHEMA = (
    "user_id string, total_sessions bigint, avg_session_duration double, total_pages_viewed bigint"
)
SUPPORT_EFFICIENCY_SCHEMA = (
    "status string, issue_type string, ticket_count bigint, avg_resolution_time double"
)


def user_activity(user_sessions: DataFrame) -> DataFrame:
    """Per user: sessions, mean session length in seconds, pages viewed.

    Negative lengths are averaged as they are; every element of
    ``pages_visited`` counts, repeats and nulls included.
    """
    return user_sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        mean_seconds(duration_micros(F.col("start_time"), F.col("end_time"))).alias(
            "avg_session_duration"
        ),
        F.sum(F.json_array_length("pages_visited")).cast("bigint").alias("total_pages_viewed"),
    )


def support_efficiency(support_tickets: DataFrame) -> DataFrame:
    """Per (status, issue_type) as raw text: tickets and mean seconds from
    creation to last update, open and pending tickets included."""
    return support_tickets.groupBy("status", "issue_type").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        mean_seconds(duration_micros(F.col("created_at"), F.col("updated_at"))).alias(
            "avg_resolution_time"
        ),
    )


def refresh_marts(
    user_sessions: DataFrame, support_tickets: DataFrame, marts: VersionedTable
) -> Version:
    """Recompute both marts in full and publish them as one version, so a
    reader never sees one mart refreshed and the other stale."""
    version, path = marts.begin()
    write_part(user_activity(user_sessions), f"{path}/user_activity")
    write_part(support_efficiency(support_tickets), f"{path}/support_efficiency")
    return marts.commit(version, path)


def read_mart(marts: VersionedTable, name: str) -> DataFrame:
    schema = {"user_activity": USER_ACTIVITY_SCHEMA, "support_efficiency": SUPPORT_EFFICIENCY_SCHEMA}
    return marts.read(name, schema[name])
