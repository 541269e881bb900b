"""Document collections as DataFrames with explicit nested schemas.

An explicit schema means no inference pass over the data, stable column
types whatever the first documents hold, and a Parquet scan that reads
only the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S = StringType()
TS = TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


USER_SESSION_DOCS = _schema(
    ("_id", S),
    ("session_id", S),
    ("user_id", S),
    ("start_time", TS),
    ("end_time", TS),
    ("pages_visited", ArrayType(S)),
    ("device", S),
    ("actions", ArrayType(S)),
    ("last_modified", TS),
)

PRICE_HISTORY_DOCS = _schema(
    ("_id", S),
    ("product_id", S),
    ("price_changes", ArrayType(_schema(("date", TS), ("price", DoubleType())))),
    ("current_price", DoubleType()),
    ("currency", S),
    ("last_modified", TS),
)

EVENT_LOG_DOCS = _schema(
    ("_id", S),
    ("event_id", S),
    ("timestamp", TS),
    ("event_type", S),
    ("details", _schema(("ip", S), ("user_agent", S), ("location", S))),
    ("last_modified", TS),
)

TICKET_DOCS = _schema(
    ("_id", S),
    ("ticket_id", S),
    ("user_id", S),
    ("status", S),
    ("issue_type", S),
    ("messages", ArrayType(S)),
    ("created_at", TS),
    ("updated_at", TS),
    ("last_modified", TS),
)

RECOMMENDATION_DOCS = _schema(
    ("_id", S),
    ("user_id", S),
    ("recommended_products", ArrayType(S)),
    ("last_updated", TS),
    ("last_modified", TS),
)

REVIEW_DOCS = _schema(
    ("_id", S),
    ("review_id", S),
    ("user_id", S),
    ("product_id", S),
    ("review_text", S),
    ("rating", IntegerType()),
    ("moderation_status", S),
    ("flags", ArrayType(S)),
    ("submitted_at", TS),
    ("last_modified", TS),
)

SEARCH_DOCS = _schema(
    ("_id", S),
    ("query_id", S),
    ("user_id", S),
    ("query_text", S),
    ("timestamp", TS),
    ("filters", _schema(("category", S), ("price_min", IntegerType()), ("price_max", IntegerType()))),
    ("results_count", IntegerType()),
    ("last_modified", TS),
)


def read_documents(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a collection export (Parquet, JSON lines, or a connector format
    the session has) with ``schema``."""
    return spark.read.format(fmt).schema(schema).options(**(options or {})).load(path)
