"""Table specs: how each document collection maps onto its typed target.

A spec holds the source schema, the key, the projection to target columns
and the validation rules.  The seven syncs are these specs run through one
generic job, not seven code paths.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions import canonical_uuid, json_text, price_changes_json
from tidemark.operators import quality as q
from tidemark.sources import documents as docs

#: Decimal type of stored prices (two decimals, up to 99999999.99).
PRICE_TYPE = "decimal(10,2)"


#: Target columns that hold JSON text.
_JSON_COLUMNS = {
    "pages_visited",
    "actions",
    "price_changes",
    "details",
    "messages",
    "recommended_products",
    "flags",
    "filters",
}


@dataclass(frozen=True)
class TableSpec:
    collection: str
    target: str
    key: str
    source_schema: StructType
    project: Callable[[DataFrame], list[Column]]
    rules: tuple[q.Rule, ...]
    target_ddl: str
    cursor: str = "last_modified"
    #: Rows per statement batch when the table is loaded over JDBC.
    jdbc_batch_size: int = 1000
    #: A timestamp column whose month partitions the target, so a sync
    #: rewrites only the months its delta touches.  It should be a stable
    #: event time (a later version of a document rarely moves month); rows
    #: that do move are still found and removed from their old month.
    #: Without one, a hash of the key deals the rows into ``key_buckets``.
    partition_month: str | None = None
    #: Must stay the same for all syncs into one table.
    key_buckets: int = 32

    @property
    def relational_types(self) -> dict[str, str]:
        """Columns held as text here that a relational table types more closely."""
        return {c: "uuid" if c.endswith("_id") else "jsonb" for c in self.target_columns if c.endswith("_id") or c in _JSON_COLUMNS}

    def partition_value(self) -> Column:
        """``yyyy-MM`` of ``partition_month`` (zone-free), ``none`` for null; or
        the bucket of the key, from ``k0``, if the target has no such month."""
        if self.partition_month is None:
            return F.concat(F.lit("k"), F.pmod(F.xxhash64(self.key), F.lit(self.key_buckets)).cast("string"))
        month = F.substring(F.col(self.partition_month).cast("timestamp_ntz").cast("string"), 1, 7)
        return F.coalesce(month, F.lit("none"))

    @property
    def target_columns(self) -> list[str]:
        return [c.split()[0] for c in re.split(r",\s*(?=\w+\s)", self.target_ddl)]


def _nulls(*columns: str) -> list[q.Rule]:
    return [q.not_null(c) for c in columns]


def _ids(*columns: str) -> list[q.Rule]:
    return [q.valid_id(c) for c in columns]


def _sessions(d: DataFrame) -> list[Column]:
    return [
        canonical_uuid(d.session_id).alias("session_id"),
        canonical_uuid(d.user_id).alias("user_id"),
        d.start_time,
        d.end_time,
        json_text(d.pages_visited).alias("pages_visited"),
        d.device,
        json_text(d.actions).alias("actions"),
        d.last_modified,
    ]


USER_SESSIONS = TableSpec(
    collection="user_session_docs",
    target="user_sessions",
    key="session_id",
    source_schema=docs.USER_SESSION_DOCS,
    project=_sessions,
    rules=tuple(
        _nulls("session_id", "user_id", "start_time", "end_time", "pages_visited", "device", "actions")
        + _ids("session_id", "user_id")
    ),
    target_ddl=(
        "session_id string, user_id string, start_time timestamp_ntz, end_time timestamp_ntz, "
        "pages_visited string, device string, actions string, last_modified timestamp_ntz"
    ),
    jdbc_batch_size=2000,
    partition_month="start_time",
)


def _prices(d: DataFrame) -> list[Column]:
    return [
        canonical_uuid(d.product_id).alias("product_id"),
        price_changes_json(d.price_changes).alias("price_changes"),
        d.current_price.try_cast(PRICE_TYPE).alias("current_price"),
        d.currency,
        d.last_modified,
    ]


def _null_change(d: DataFrame) -> Column:
    return d.price_changes.isNotNull() & F.exists(
        d.price_changes, lambda x: x.isNull() | x["date"].isNull() | x["price"].isNull()
    )


def _price_overflow(d: DataFrame) -> Column:
    return d.current_price.isNotNull() & d.current_price.try_cast(PRICE_TYPE).isNull()


PRODUCT_PRICES = TableSpec(
    collection="price_history_docs",
    target="product_price_history",
    key="product_id",
    source_schema=docs.PRICE_HISTORY_DOCS,
    project=_prices,
    rules=tuple(
        _nulls("product_id", "price_changes", "current_price", "currency")
        + _ids("product_id")
        + [
            q.Rule(q.NULL_PRICE_CHANGE, "price_changes", _null_change),
            q.max_length("currency", 3),
            q.Rule(q.PRICE_OVERFLOW, "current_price", _price_overflow),
        ]
    ),
    target_ddl=(
        "product_id string, price_changes string, current_price decimal(10,2), currency string, "
        "last_modified timestamp_ntz"
    ),
)


def _events(d: DataFrame) -> list[Column]:
    return [
        canonical_uuid(d.event_id).alias("event_id"),
        d.timestamp,
        d.event_type,
        json_text(d.details).alias("details"),
        d.last_modified,
    ]


EVENT_LOGS = TableSpec(
    collection="event_log_docs",
    target="event_logs",
    key="event_id",
    source_schema=docs.EVENT_LOG_DOCS,
    project=_events,
    rules=tuple(
        _nulls("event_id", "timestamp", "event_type", "details")
        + _ids("event_id")
        + [q.max_length("event_type", 50)]
    ),
    target_ddl=(
        "event_id string, timestamp timestamp_ntz, event_type string, details string, "
        "last_modified timestamp_ntz"
    ),
    partition_month="timestamp",
)


def _tickets(d: DataFrame) -> list[Column]:
    return [
        canonical_uuid(d.ticket_id).alias("ticket_id"),
        canonical_uuid(d.user_id).alias("user_id"),
        d.status,
        d.issue_type,
        json_text(d.messages).alias("messages"),
        d.created_at,
        d.updated_at,
        d.last_modified,
    ]


SUPPORT_TICKETS = TableSpec(
    collection="ticket_docs",
    target="support_tickets",
    key="ticket_id",
    source_schema=docs.TICKET_DOCS,
    project=_tickets,
    rules=tuple(
        _nulls("ticket_id", "user_id", "status", "issue_type", "messages", "created_at", "updated_at")
        + _ids("ticket_id", "user_id")
        + [q.max_length("status", 20), q.max_length("issue_type", 20)]
    ),
    target_ddl=(
        "ticket_id string, user_id string, status string, issue_type string, messages string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz, last_modified timestamp_ntz"
    ),
    partition_month="created_at",
)


def _recommendations(d: DataFrame) -> list[Column]:
    return [
        canonical_uuid(d.user_id).alias("user_id"),
        json_text(d.recommended_products).alias("recommended_products"),
        d.last_updated,
        d.last_modified,
    ]


USER_RECOMMENDATIONS = TableSpec(
    collection="recommendation_docs",
    target="user_recommendations",
    key="user_id",
    source_schema=docs.RECOMMENDATION_DOCS,
    project=_recommendations,
    rules=tuple(_nulls("user_id", "recommended_products", "last_updated") + _ids("user_id")),
    target_ddl=(
        "user_id string, recommended_products string, last_updated timestamp_ntz, "
        "last_modified timestamp_ntz"
    ),
)


def _reviews(d: DataFrame) -> list[Column]:
    return [
        canonical_uuid(d.review_id).alias("review_id"),
        canonical_uuid(d.user_id).alias("user_id"),
        canonical_uuid(d.product_id).alias("product_id"),
        d.review_text,
        d.rating,
        d.moderation_status,
        json_text(d.flags).alias("flags"),
        d.submitted_at,
        d.last_modified,
    ]


MODERATION_QUEUE = TableSpec(
    collection="review_docs",
    target="moderation_queue",
    key="review_id",
    source_schema=docs.REVIEW_DOCS,
    project=_reviews,
    rules=tuple(
        _nulls(
            "review_id",
            "user_id",
            "product_id",
            "review_text",
            "rating",
            "moderation_status",
            "flags",
            "submitted_at",
        )
        + _ids("review_id", "user_id", "product_id")
        + [q.between("rating", 1, 5), q.max_length("moderation_status", 20)]
    ),
    target_ddl=(
        "review_id string, user_id string, product_id string, review_text string, rating int, "
        "moderation_status string, flags string, submitted_at timestamp_ntz, "
        "last_modified timestamp_ntz"
    ),
    partition_month="submitted_at",
)


def _searches(d: DataFrame) -> list[Column]:
    return [
        canonical_uuid(d.query_id).alias("query_id"),
        canonical_uuid(d.user_id).alias("user_id"),
        d.query_text,
        d.timestamp,
        json_text(d.filters).alias("filters"),
        d.results_count,
        d.last_modified,
    ]


SEARCH_QUERIES = TableSpec(
    collection="search_docs",
    target="search_queries",
    key="query_id",
    source_schema=docs.SEARCH_DOCS,
    project=_searches,
    rules=tuple(
        _nulls("query_id", "user_id", "query_text", "timestamp", "filters", "results_count")
        + _ids("query_id", "user_id")
    ),
    target_ddl=(
        "query_id string, user_id string, query_text string, timestamp timestamp_ntz, "
        "filters string, results_count int, last_modified timestamp_ntz"
    ),
    partition_month="timestamp",
)

#: The seven collections in the order the replication job syncs them.
ALL_SPECS: tuple[TableSpec, ...] = (
    USER_SESSIONS,
    PRODUCT_PRICES,
    EVENT_LOGS,
    SUPPORT_TICKETS,
    USER_RECOMMENDATIONS,
    MODERATION_QUEUE,
    SEARCH_QUERIES,
)

SPECS_BY_COLLECTION = {s.collection: s for s in ALL_SPECS}
SPECS_BY_TARGET = {s.target: s for s in ALL_SPECS}
