"""Reproducible sample documents for the seven collections, at any size.

Every value is drawn from a hash of ``(seed, field, row id)``, so a row's
content depends only on its id: the output is the same at any partition
count, and generation is a narrow ``range`` plus column expressions that
runs on every executor with no shuffle.  ``as_of`` stands in for the clock:
documents are stamped with it and their event times fall in its year (or
its month, for the fields that are "this month").
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import epoch_seconds, ntz_literal
from tidemark.plans import specs

# Small vocabularies for generated text.
WORDS = [
    "account", "blog", "brand", "cart", "catalog", "category", "checkout", "compare", "deals",
    "help", "home", "item", "orders", "reviews", "search", "settings", "wishlist",
]
ACTIONS = ["click", "scroll", "share", "sort", "filter", "rate", "expand", "collapse", "pause", "zoom"]
AGENTS = [
    "Mozilla/5.0 (X11; Linux x86_64) Sample/1.0",
    "Mozilla/5.0 (Windows NT 10.0; Win64; x64) Sample/2.0",
    "Mozilla/5.0 (iPhone; CPU OS 17_2 like Mac OS X) Sample/3.0",
    "Mozilla/5.0 (Macintosh; Intel Mac OS X 14_1) Sample/4.0",
]
COUNTRIES = ["US", "DE", "FR", "GB", "JP", "BR", "IN", "CA", "AU", "NL"]
CURRENCIES = ["USD", "EUR", "GBP"]
EVENT_TYPES = ["login", "purchase", "view", "logout"]
TICKET_STATUSES = ["open", "closed", "pending"]
ISSUE_TYPES = ["technical", "billing", "general"]
REVIEW_STATUSES = ["pending", "approved", "rejected"]
FLAGS = ["spam", "inappropriate", "fake", "offensive"]
CATEGORIES = ["electronics", "books", "clothing"]

_SCALE = 1_000_000_007


class Draws:
    """Deterministic draws for one collection."""

    def __init__(self, seed: int, collection: str, row_id: Column):
        self.seed = seed
        self.collection = collection
        self.row_id = row_id

    def raw(self, field: str, *extra: Column) -> Column:
        return F.xxhash64(F.lit(self.seed), F.lit(self.collection), F.lit(field), self.row_id, *extra)

    def integer(self, field: str, low: int, high: int, *extra: Column) -> Column:
        """An integer in [low, high]."""
        return (F.lit(low) + F.pmod(self.raw(field, *extra), F.lit(high - low + 1))).cast("int")

    def choice(self, field: str, values: list[str], *extra: Column) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), self.integer(field, 1, len(values), *extra))

    def uuid(self, field: str, *extra: Column) -> Column:
        key = F.concat_ws(":", F.lit(self.seed), F.lit(self.collection), F.lit(field), self.row_id, *extra)
        digest = F.md5(key)
        parts = [F.substring(digest, s, n) for s, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
        return F.concat_ws("-", *parts)

    def moment(self, field: str, start: dt.datetime, end: dt.datetime, *extra: Column) -> Column:
        """A timestamp in [start, end) with microseconds; ``start`` if that is empty."""
        span = max(1, int((end - start).total_seconds() * 1_000_000))
        micros = F.pmod(self.raw(field, *extra), F.lit(span))
        return F.timestamp_add("MICROSECOND", micros, ntz_literal(start))

    def listing(self, field: str, low: int, high: int, element) -> Column:
        """An array of ``low`` to ``high`` elements; ``element(i)`` builds
        element ``i`` (1-based) from its index column."""
        size = self.integer(f"{field}.size", low, high)
        return F.transform(F.sequence(F.lit(1), size), element)


def generate(
    spark: SparkSession,
    collection: str,
    n: int,
    seed: int = 42,
    as_of: dt.datetime = dt.datetime(2026, 12, 31, 12),
    partitions: int | None = None,
) -> DataFrame:
    """``n`` documents of ``collection`` in its source schema."""
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    d = Draws(seed, collection, F.col("id"))
    year = dt.datetime(as_of.year, 1, 1)
    month = dt.datetime(as_of.year, as_of.month, 1)
    arrival = F.lpad(F.lower(F.hex(F.lit(epoch_seconds(as_of)))), 8, "0")
    tail = F.md5(F.concat_ws(":", F.lit(seed), F.lit(collection), F.col("id")))
    store_id = F.concat(arrival, F.substring(tail, 1, 16))
    stamp = ntz_literal(as_of)

    if collection == "user_session_docs":
        start = d.moment("start", year, as_of)
        row = [
            d.uuid("session").alias("session_id"),
            d.uuid("user").alias("user_id"),
            start.alias("start_time"),
            F.timestamp_add("MINUTE", d.integer("minutes", 1, 120), start).alias("end_time"),
            d.listing("pages", 1, 10, lambda i: F.concat(F.lit("/"), _path(d, i))).alias("pages_visited"),
            d.choice("device", AGENTS).alias("device"),
            d.listing("actions", 1, 5, lambda i: d.choice("action", ACTIONS, i)).alias("actions"),
        ]
    elif collection == "price_history_docs":
        changes = d.listing(
            "changes",
            1,
            5,
            lambda i: F.struct(
                d.moment("change.date", year, as_of, i).alias("date"),
                (d.integer("change.cents", 1000, 100000, i) / F.lit(100.0)).alias("price"),
            ),
        )
        row = [
            d.uuid("product").alias("product_id"),
            changes.alias("price_changes"),
            F.element_at(changes, -1)["price"].alias("current_price"),
            d.choice("currency", CURRENCIES).alias("currency"),
        ]
    elif collection == "event_log_docs":
        ip = F.concat_ws(".", *[d.integer(f"ip{k}", 1, 254).cast("string") for k in range(4)])
        row = [
            d.uuid("event").alias("event_id"),
            d.moment("timestamp", year, as_of).alias("timestamp"),
            d.choice("type", EVENT_TYPES).alias("event_type"),
            F.struct(
                ip.alias("ip"),
                d.choice("agent", AGENTS).alias("user_agent"),
                d.choice("country", COUNTRIES).alias("location"),
            ).alias("details"),
        ]
    elif collection == "ticket_docs":
        created = d.moment("created", year, as_of)
        row = [
            d.uuid("ticket").alias("ticket_id"),
            d.uuid("user").alias("user_id"),
            d.choice("status", TICKET_STATUSES).alias("status"),
            d.choice("issue", ISSUE_TYPES).alias("issue_type"),
            d.listing("messages", 1, 5, lambda i: F.concat(_sentence(d, "message", i), F.lit("."))).alias(
                "messages"
            ),
            created.alias("created_at"),
            F.timestamp_add("HOUR", d.integer("hours", 1, 72), created).alias("updated_at"),
        ]
    elif collection == "recommendation_docs":
        row = [
            d.uuid("user").alias("user_id"),
            d.listing("products", 3, 10, lambda i: d.uuid("product", i)).alias("recommended_products"),
            d.moment("updated", month, as_of).alias("last_updated"),
        ]
    elif collection == "review_docs":
        text = F.substring(_sentence(d, "review", F.lit(0), 5, 30), 1, 200)
        flags = F.slice(
            F.array(*[d.choice("flag", FLAGS, F.lit(k)) for k in range(2)]), 1, d.integer("flags", 0, 2)
        )
        row = [
            d.uuid("review").alias("review_id"),
            d.uuid("user").alias("user_id"),
            d.uuid("product").alias("product_id"),
            text.alias("review_text"),
            d.integer("rating", 1, 5).alias("rating"),
            d.choice("moderation", REVIEW_STATUSES).alias("moderation_status"),
            flags.alias("flags"),
            d.moment("submitted", year, as_of).alias("submitted_at"),
        ]
    elif collection == "search_docs":
        row = [
            d.uuid("query").alias("query_id"),
            d.uuid("user").alias("user_id"),
            F.rtrim(_sentence(d, "query", F.lit(0), 3, 5), F.lit(".")).alias("query_text"),
            d.moment("timestamp", month, as_of).alias("timestamp"),
            F.struct(
                d.choice("category", CATEGORIES).alias("category"),
                d.integer("price_min", 10, 100).alias("price_min"),
                d.integer("price_max", 101, 500).alias("price_max"),
            ).alias("filters"),
            d.integer("results", 0, 500).alias("results_count"),
        ]
    else:
        raise ValueError(f"unknown collection {collection!r}")

    schema = specs.SPECS_BY_COLLECTION[collection].source_schema
    out = ids.select(store_id.alias("_id"), *row, stamp.alias("last_modified"))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _path(d: Draws, i: Column) -> Column:
    parts = F.transform(
        F.sequence(F.lit(1), d.integer("segments", 1, 3, i)), lambda j: d.choice("segment", WORDS, i, j)
    )
    return F.array_join(parts, "/")


def _sentence(d: Draws, field: str, i: Column, low: int = 3, high: int = 8) -> Column:
    words = F.transform(
        F.sequence(F.lit(1), d.integer(f"{field}.words", low, high, i)),
        lambda j: d.choice(f"{field}.word", WORDS, i, j),
    )
    text = F.array_join(words, " ")
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 10_000))


def generate_all(
    spark: SparkSession, sizes: dict[str, int], folder: str, seed: int = 42, as_of: dt.datetime | None = None
) -> dict[str, str]:
    """Generate each collection in ``sizes`` and append it under
    ``folder/<collection>``; returns the paths written.  The collections are
    independent, so their jobs are submitted together from driver threads."""
    paths = {c: f"{folder}/{c}" for c in sizes}
    kwargs = {"as_of": as_of} if as_of else {}

    def write(collection: str) -> None:
        generate(spark, collection, sizes[collection], seed, **kwargs).write.mode("append").parquet(
            paths[collection]
        )

    with ThreadPoolExecutor(max_workers=max(1, len(sizes))) as pool:
        for done in [pool.submit(write, c) for c in sizes]:
            done.result()
    return paths
