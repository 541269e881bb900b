"""Reports over the replicated tables.

Each function takes a target table as a DataFrame (JSON columns as text,
as stored) and returns one aggregate.  All are group-bys with partial
aggregation before the shuffle; distinct counts are done as two group-bys
so a hot key never holds its raw rows in one task; top-k reports use
per-task top-k before a single small merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timestamps import duration_micros

STRING_LIST = "array<string>"
DETAILS = "ip string, user_agent string, location string"
FILTERS = "category string, price_min int, price_max int"
PRICE_CHANGES = "array<struct<date:string,price:double>>"

#: Leading or trailing Unicode white space.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def _ranked(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``.  The limit
    is a per-task top-k and one merge of at most ``k`` rows per task."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


# -- sessions -------------------------------------------------------------


def session_duration_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month of start: exact session count and approximate quartiles and
    95th percentile of length in seconds (rank error at most 1/accuracy)."""
    seconds = duration_micros(F.col("start_time"), F.col("end_time")) / F.lit(1_000_000.0)
    q = F.percentile_approx(seconds, [0.25, 0.5, 0.75, 0.95], accuracy)
    return (
        sessions.groupBy(F.trunc(F.col("start_time").cast("date"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
        .select(
            "month",
            "sessions",
            *[F.col("q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q95"])],
        )
    )


def daily_active_users(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day of start: exact sessions and a HyperLogLog++ distinct-user count."""
    return sessions.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("user_id", rsd).alias("active_users"),
    )


def top_visited_pages(sessions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` paths with most views; every element is a view, ties by path."""
    pages = sessions.select(F.explode(F.from_json("pages_visited", STRING_LIST)).alias("path"))
    views = pages.where(F.col("path").isNotNull()).groupBy("path").agg(F.count(F.lit(1)).alias("views"))
    ranked = _ranked(views, k, [F.desc("views"), F.asc("path")])
    return ranked.select(F.col("rank").cast("int"), "path", "views")


def action_counts(sessions: DataFrame) -> DataFrame:
    """Per action word: every occurrence, and the sessions holding it."""
    per_session = (
        sessions.select("session_id", F.explode(F.from_json("actions", STRING_LIST)).alias("action"))
        .where(F.col("action").isNotNull())
        .groupBy("session_id", "action")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_session.groupBy("action").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("sessions")
    )


# -- events ---------------------------------------------------------------


def daily_event_counts(events: DataFrame) -> DataFrame:
    return events.groupBy(F.to_date("timestamp").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )


def events_by_location(events: DataFrame) -> DataFrame:
    """Per raw location: events and distinct non-null client addresses."""
    d = events.select(F.from_json("details", DETAILS).alias("d")).select("d.location", "d.ip")
    per_ip = d.groupBy("location", "ip").agg(F.count(F.lit(1)).alias("n"))
    return per_ip.groupBy("location").agg(
        F.sum("n").cast("bigint").alias("events"), F.count("ip").alias("distinct_ips")
    )


def heavy_hitter_ips(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Addresses with at least ``share`` of the events that have an address.

    Counts are exact: a partial count per task, then one row per address.
    The total is a scalar subquery evaluated once, not a join.
    """
    ips = events.select(F.get_json_object("details", "$.ip").alias("ip")).where(F.col("ip").isNotNull())
    counts = ips.groupBy("ip").agg(F.count(F.lit(1)).alias("events"))
    total = ips.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("events") >= total * F.lit(share))


# -- prices ---------------------------------------------------------------


def price_change_history(prices: DataFrame) -> DataFrame:
    """One row per stored price change, position from 1 in stored order."""
    changes = prices.select(
        "product_id",
        "currency",
        F.posexplode(F.from_json("price_changes", PRICE_CHANGES)).alias("pos", "c"),
    )
    return changes.select(
        "product_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("c.date").cast("timestamp_ntz").alias("change_date"),
        F.col("c.price").alias("price"),
        "currency",
    )


def _cents_half_away(total_cents: str, count: str) -> Column:
    """``total_cents / count`` rounded to a whole cent, halves away from zero,
    in exact integer arithmetic (no intermediate rounding of the mean)."""
    magnitude = F.expr(f"(abs({total_cents}) * 2 + {count}) div ({count} * 2)")
    return magnitude * F.signum(total_cents).cast("long")


def price_stats_by_currency(prices: DataFrame) -> DataFrame:
    """Per currency as stored: products, min, max and mean current price (to
    the cent, halves away from zero), and the number of recorded changes."""
    agg = prices.groupBy("currency").agg(
        F.count(F.lit(1)).alias("products"),
        F.min("current_price").alias("min_price"),
        F.max("current_price").alias("max_price"),
        F.sum((F.col("current_price") * 100).cast("decimal(38,0)")).alias("_cents"),
        F.count("current_price").alias("_n"),
        F.sum(F.json_array_length("price_changes")).cast("bigint").alias("changes"),
    )
    rounded = _cents_half_away("_cents", "_n")
    return agg.select(
        "currency",
        "products",
        "min_price",
        "max_price",
        (rounded.cast("decimal(38,0)") / 100).cast("decimal(12,2)").alias("avg_price"),
        "changes",
    )


# -- tickets --------------------------------------------------------------


def ticket_volume_by_week(tickets: DataFrame) -> DataFrame:
    """Per ISO week (Monday) of creation and raw issue type."""
    return tickets.groupBy(
        F.trunc(F.to_date("created_at"), "week").alias("week_start"), "issue_type"
    ).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("status") == "closed").alias("closed"),
        F.avg(F.json_array_length("messages")).alias("avg_messages"),
    )


# -- reviews --------------------------------------------------------------


def _flagged(flags: Column) -> Column:
    return F.json_array_length(flags) > 0


def moderation_flag_counts(reviews: DataFrame) -> DataFrame:
    per_review = (
        reviews.select(
            "moderation_status", "review_id", F.explode(F.from_json("flags", STRING_LIST)).alias("flag")
        )
        .where(F.col("flag").isNotNull())
        .groupBy("moderation_status", "review_id", "flag")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_review.groupBy("moderation_status", "flag").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("reviews")
    )


def rating_distribution(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("rating", "moderation_status").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(_flagged(F.col("flags"))).alias("flagged")
    )


def moderation_backlog(reviews: DataFrame) -> DataFrame:
    """Pending reviews per product, with the oldest submission time."""
    return (
        reviews.where(F.col("moderation_status") == "pending")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("pending"),
            F.min("submitted_at").alias("oldest_submitted"),
            F.count_if(_flagged(F.col("flags"))).alias("flagged"),
        )
    )


def product_rating_summary(reviews: DataFrame) -> DataFrame:
    return (
        reviews.where(F.col("moderation_status") == "approved")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"))
    )


# -- searches -------------------------------------------------------------


def search_category_stats(searches: DataFrame) -> DataFrame:
    f = F.from_json("filters", FILTERS)
    s = searches.select(f.alias("f"), "results_count")
    return s.groupBy(F.col("f.category").alias("category")).agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(F.col("results_count") == 0).alias("zero_results"),
        F.avg("results_count").alias("avg_results"),
        F.count_if(F.col("f.price_min") > F.col("f.price_max")).alias("inverted_ranges"),
    )


def normalized_query(text: Column) -> Column:
    """Search text without outer white space, in Unicode lower case."""
    return F.lower(F.regexp_replace(text, _OUTER_SPACE, ""))


def top_search_queries(searches: DataFrame, k: int = 100) -> DataFrame:
    q = searches.select(normalized_query(F.col("query_text")).alias("query"), "results_count")
    counts = (
        q.where(F.length("query") > 0)
        .groupBy("query")
        .agg(
            F.count(F.lit(1)).alias("searches"),
            F.count_if(F.col("results_count") == 0).alias("zero_results"),
        )
    )
    ranked = _ranked(counts, k, [F.desc("searches"), F.asc("query")])
    return ranked.select(F.col("rank").cast("int"), "query", "searches", "zero_results")


def searches_per_user(searches: DataFrame) -> DataFrame:
    per_text = searches.groupBy("user_id", "query_text").agg(
        F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("last")
    )
    return per_text.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("searches"),
        F.count("query_text").alias("distinct_queries"),
        F.max("last").alias("last_search"),
    )


# -- recommendations -----------------------------------------------------


def product_recommendation_counts(recommendations: DataFrame, prices: DataFrame) -> DataFrame:
    """Users recommended each product string, with its price where known.

    Counting first leaves one row per product, so the join with the price
    table is between two key-unique sides and a product that appears in a
    large share of lists does not skew it.
    """
    pairs = (
        recommendations.select(
            "user_id", F.explode(F.from_json("recommended_products", STRING_LIST)).alias("product")
        )
        .where(F.col("product").isNotNull())
        .distinct()
    )
    users = pairs.groupBy("product").agg(F.count(F.lit(1)).alias("users"))
    price = prices.select(F.col("product_id").alias("product"), "current_price", "currency")
    return users.join(price, "product", "left")


def recommendation_freshness(recommendations: DataFrame) -> DataFrame:
    return recommendations.groupBy(F.to_date("last_updated").alias("day")).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.json_array_length("recommended_products")).alias("avg_list_size"),
    )
