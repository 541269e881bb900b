"""The exactly-defined jobs restated as DuckDB SQL.

Each constant is a self-contained query over the collection exports
registered as views under their table names, named for what it computes.
The test suite runs them in DuckDB and compares the results with the Spark
jobs, so every rule of the sync (ID canonical form, rejects, newest valid
version per key, month-end replays) is checked by an independent
implementation in another engine.
"""

from __future__ import annotations

#: 32 hex digits, bare or hyphenated 8-4-4-4-12 (DuckDB regexp, full match).
_UUID = "[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"


def _valid(c: str) -> str:
    return f"coalesce(regexp_full_match({c}, '{_UUID}'), false)"


def _canon(c: str) -> str:
    h = f"lower(replace({c}, '-', ''))"
    return (
        f"CASE WHEN {_valid(c)} THEN substr({h},1,8)||'-'||substr({h},9,4)||'-'||substr({h},13,4)"
        f"||'-'||substr({h},17,4)||'-'||substr({h},21,12) END"
    )


def _iso(ts: str) -> str:
    return (
        f"CASE WHEN epoch_us({ts}) % 1000000 = 0 THEN strftime({ts}, '%Y-%m-%dT%H:%M:%S') "
        f"ELSE strftime({ts}, '%Y-%m-%dT%H:%M:%S.%f') END"
    )


def _price(c: str) -> str:
    return f"TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(10,2))"


# Projection to target columns and the accept condition of each collection.
_TABLES = {
    "user_sessions": (
        "user_session_docs",
        "session_id",
        f"""{_canon('session_id')} AS session_id, {_canon('user_id')} AS user_id, start_time, end_time,
        to_json(pages_visited) AS pages_visited, device, to_json(actions) AS actions, last_modified""",
        f"""{_valid('session_id')} AND {_valid('user_id')} AND start_time IS NOT NULL
        AND end_time IS NOT NULL AND pages_visited IS NOT NULL AND device IS NOT NULL
        AND actions IS NOT NULL""",
    ),
    "product_price_history": (
        "price_history_docs",
        "product_id",
        f"""{_canon('product_id')} AS product_id,
        to_json(list_transform(price_changes,
            lambda x: {{'date': {_iso('x.date')}, 'price': x.price}})) AS price_changes,
        {_price('current_price')} AS current_price, currency, last_modified""",
        f"""{_valid('product_id')} AND price_changes IS NOT NULL
        AND NOT coalesce(list_bool_or(list_transform(price_changes,
            lambda x: x IS NULL OR x.date IS NULL OR x.price IS NULL)), false)
        AND currency IS NOT NULL AND length(currency) <= 3
        AND {_price('current_price')} IS NOT NULL""",
    ),
    "event_logs": (
        "event_log_docs",
        "event_id",
        f"""{_canon('event_id')} AS event_id, "timestamp", event_type, to_json(details) AS details,
        last_modified""",
        f"""{_valid('event_id')} AND "timestamp" IS NOT NULL AND event_type IS NOT NULL
        AND length(event_type) <= 50 AND details IS NOT NULL""",
    ),
    "support_tickets": (
        "ticket_docs",
        "ticket_id",
        f"""{_canon('ticket_id')} AS ticket_id, {_canon('user_id')} AS user_id, status, issue_type,
        to_json(messages) AS messages, created_at, updated_at, last_modified""",
        f"""{_valid('ticket_id')} AND {_valid('user_id')} AND status IS NOT NULL
        AND length(status) <= 20 AND issue_type IS NOT NULL AND length(issue_type) <= 20
        AND messages IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL""",
    ),
    "user_recommendations": (
        "recommendation_docs",
        "user_id",
        f"""{_canon('user_id')} AS user_id, to_json(recommended_products) AS recommended_products,
        last_updated, last_modified""",
        f"""{_valid('user_id')} AND recommended_products IS NOT NULL AND last_updated IS NOT NULL""",
    ),
    "moderation_queue": (
        "review_docs",
        "review_id",
        f"""{_canon('review_id')} AS review_id, {_canon('user_id')} AS user_id,
        {_canon('product_id')} AS product_id, review_text, rating, moderation_status,
        to_json(flags) AS flags, submitted_at, last_modified""",
        f"""{_valid('review_id')} AND {_valid('user_id')} AND {_valid('product_id')}
        AND review_text IS NOT NULL AND rating BETWEEN 1 AND 5 AND moderation_status IS NOT NULL
        AND length(moderation_status) <= 20 AND flags IS NOT NULL AND submitted_at IS NOT NULL""",
    ),
    "search_queries": (
        "search_docs",
        "query_id",
        f"""{_canon('query_id')} AS query_id, {_canon('user_id')} AS user_id, query_text, "timestamp",
        to_json(filters) AS filters, results_count, last_modified""",
        f"""{_valid('query_id')} AND {_valid('user_id')} AND query_text IS NOT NULL
        AND "timestamp" IS NOT NULL AND filters IS NOT NULL AND results_count IS NOT NULL""",
    ),
}


def synced_sql(target: str, source: str | None = None, extra_filter: str = "true") -> str:
    """SQL of the rows a first full sync of ``target`` yields."""
    collection, key, projection, accept = _TABLES[target]
    return f"""
    SELECT * EXCLUDE (_id) FROM (
        SELECT _id, {projection}
        FROM {source or collection}
        WHERE last_modified IS NOT NULL AND {accept} AND {extra_filter}
    )
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY last_modified DESC, _id DESC) = 1
    """


def _over(target: str, body: str) -> str:
    return f"WITH t AS ({synced_sql(target)})\n{body}"


SYNC_USER_SESSIONS_SQL = synced_sql("user_sessions")
SYNC_PRODUCT_PRICES_SQL = synced_sql("product_price_history")
SYNC_EVENT_LOGS_SQL = synced_sql("event_logs")
SYNC_SUPPORT_TICKETS_SQL = synced_sql("support_tickets")
SYNC_RECOMMENDATIONS_SQL = synced_sql("user_recommendations")
SYNC_MODERATION_QUEUE_SQL = synced_sql("moderation_queue")
SYNC_SEARCH_QUERIES_SQL = synced_sql("search_queries")

USER_ACTIVITY_SQL = _over(
    "user_sessions",
    """SELECT user_id, count(*) AS total_sessions,
        avg(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS avg_session_duration,
        sum(json_array_length(pages_visited))::BIGINT AS total_pages_viewed
    FROM t GROUP BY user_id""",
)

SUPPORT_EFFICIENCY_SQL = _over(
    "support_tickets",
    """SELECT status, issue_type, count(*) AS ticket_count,
        avg(epoch_us(updated_at) - epoch_us(created_at)) / 1e6 AS avg_resolution_time
    FROM t GROUP BY status, issue_type""",
)

TOP_VISITED_PAGES_SQL = _over(
    "user_sessions",
    """, v AS (
        SELECT path, count(*) AS views
        FROM (SELECT unnest(from_json(pages_visited, '["VARCHAR"]')) AS path FROM t)
        WHERE path IS NOT NULL GROUP BY path)
    SELECT CAST(row_number() OVER (ORDER BY views DESC, path ASC) AS INTEGER) AS rank, path, views
    FROM v ORDER BY views DESC, path ASC LIMIT 20""",
)

ACTION_COUNTS_SQL = _over(
    "user_sessions",
    """SELECT action, count(*) AS occurrences, count(DISTINCT session_id) AS sessions
    FROM (SELECT session_id, unnest(from_json(actions, '["VARCHAR"]')) AS action FROM t)
    WHERE action IS NOT NULL GROUP BY action""",
)

DAILY_EVENT_COUNTS_SQL = _over(
    "event_logs",
    """SELECT CAST("timestamp" AS DATE) AS day, event_type, count(*) AS events
    FROM t GROUP BY ALL""",
)

EVENTS_BY_LOCATION_SQL = _over(
    "event_logs",
    """SELECT details->>'location' AS location, count(*) AS events,
        count(DISTINCT details->>'ip') AS distinct_ips
    FROM t GROUP BY 1""",
)

HEAVY_HITTER_IPS_SQL = _over(
    "event_logs",
    """, ips AS (SELECT details->>'ip' AS ip FROM t WHERE details->>'ip' IS NOT NULL)
    SELECT ip, count(*) AS events FROM ips GROUP BY ip
    HAVING count(*) >= 0.01 * (SELECT count(*) FROM ips)""",
)

_PRICE_ACCEPT = _TABLES["product_price_history"][3]

PRICE_CHANGE_HISTORY_SQL = f"""
WITH s AS (
    SELECT * FROM (
        SELECT _id, {_canon('product_id')} AS product_id, price_changes AS raw, currency, last_modified
        FROM price_history_docs
        WHERE last_modified IS NOT NULL AND {_PRICE_ACCEPT}
    )
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY last_modified DESC, _id DESC) = 1
)
SELECT product_id, CAST(pos AS INTEGER) AS position, raw[pos].date AS change_date,
    raw[pos].price AS price, currency
FROM (SELECT *, unnest(generate_series(1, len(raw))) AS pos FROM s)
"""

PRICE_STATS_BY_CURRENCY_SQL = _over(
    "product_price_history",
    """SELECT currency, count(*) AS products, min(current_price) AS min_price,
        max(current_price) AS max_price,
        CAST(CAST(sign(sum(current_price)) * ((abs(CAST(sum(current_price) * 100 AS HUGEINT)) * 2
            + count(current_price)) // (2 * count(current_price))) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(12,2)) AS avg_price,
        sum(json_array_length(price_changes))::BIGINT AS changes
    FROM t GROUP BY currency""",
)

TICKET_VOLUME_BY_WEEK_SQL = _over(
    "support_tickets",
    """SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start, issue_type,
        count(*) AS tickets, count(*) FILTER (WHERE status = 'closed') AS closed,
        avg(json_array_length(messages)) AS avg_messages
    FROM t GROUP BY ALL""",
)

MODERATION_FLAG_COUNTS_SQL = _over(
    "moderation_queue",
    """SELECT moderation_status, flag, count(*) AS occurrences, count(DISTINCT review_id) AS reviews
    FROM (SELECT moderation_status, review_id, unnest(from_json(flags, '["VARCHAR"]')) AS flag FROM t)
    WHERE flag IS NOT NULL GROUP BY ALL""",
)

RATING_DISTRIBUTION_SQL = _over(
    "moderation_queue",
    """SELECT rating, moderation_status, count(*) AS reviews,
        count(*) FILTER (WHERE json_array_length(flags) > 0) AS flagged
    FROM t GROUP BY ALL""",
)

MODERATION_BACKLOG_SQL = _over(
    "moderation_queue",
    """SELECT product_id, count(*) AS pending, min(submitted_at) AS oldest_submitted,
        count(*) FILTER (WHERE json_array_length(flags) > 0) AS flagged
    FROM t WHERE moderation_status = 'pending' GROUP BY product_id""",
)

PRODUCT_RATING_SUMMARY_SQL = _over(
    "moderation_queue",
    """SELECT product_id, count(*) AS reviews, avg(rating) AS avg_rating
    FROM t WHERE moderation_status = 'approved' GROUP BY product_id""",
)

SEARCH_CATEGORY_STATS_SQL = _over(
    "search_queries",
    """SELECT filters->>'category' AS category, count(*) AS searches,
        count(*) FILTER (WHERE results_count = 0) AS zero_results,
        avg(results_count) AS avg_results,
        count(*) FILTER (WHERE CAST(filters->>'price_min' AS INTEGER)
                               > CAST(filters->>'price_max' AS INTEGER)) AS inverted_ranges
    FROM t GROUP BY 1""",
)

SEARCHES_PER_USER_SQL = _over(
    "search_queries",
    """SELECT user_id, count(*) AS searches, count(DISTINCT query_text) AS distinct_queries,
        max("timestamp") AS last_search
    FROM t GROUP BY user_id""",
)

RECOMMENDATION_FRESHNESS_SQL = _over(
    "user_recommendations",
    """SELECT CAST(last_updated AS DATE) AS day, count(*) AS users,
        avg(json_array_length(recommended_products)) AS avg_list_size
    FROM t GROUP BY 1""",
)

PRODUCT_RECOMMENDATION_COUNTS_SQL = f"""
WITH r AS ({synced_sql('user_recommendations')}),
p AS ({synced_sql('product_price_history')}),
u AS (
    SELECT product, count(DISTINCT user_id) AS users
    FROM (SELECT user_id, unnest(from_json(recommended_products, '["VARCHAR"]')) AS product FROM r)
    WHERE product IS NOT NULL GROUP BY product)
SELECT u.product, u.users, p.current_price, p.currency
FROM u LEFT JOIN p ON p.product_id = u.product
"""

COLLECTION_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{collection}' AS collection, count(*) AS documents,
        count(last_modified) AS candidates,
        (SELECT count(*) FROM ({synced_sql(target)})) AS target_rows
    FROM {collection}"""
    for target, (collection, _, _, _) in _TABLES.items()
)

HIGH_WATER_MARKS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{target}' AS table_name,
        coalesce(max(last_modified), TIMESTAMP '0001-01-01 00:00:00') AS high_water_mark,
        count(*) AS row_count
    FROM ({synced_sql(target)})"""
    for target in _TABLES
)


def _violations(column: str, rule: str, condition: str) -> str:
    return f"""SELECT _id, '{column}' AS "column", '{rule}' AS rule FROM review_docs
    WHERE last_modified IS NOT NULL AND ({condition})"""


MODERATION_CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [
        _violations(c, "null_value", f"{c} IS NULL")
        for c in (
            "review_id",
            "user_id",
            "product_id",
            "review_text",
            "rating",
            "moderation_status",
            "flags",
            "submitted_at",
        )
    ]
    + [
        _violations(c, "id_invalid", f"{c} IS NOT NULL AND NOT {_valid(c)}")
        for c in ("review_id", "user_id", "product_id")
    ]
    + [
        _violations("rating", "rating_range", "rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5"),
        _violations(
            "moderation_status",
            "too_long",
            "moderation_status IS NOT NULL AND length(moderation_status) > 20",
        ),
    ]
)


def monthly_syncs_sql(lookback_days: int | None = None) -> str:
    """Twelve month-end syncs of ``user_sessions`` unrolled as a chain of
    CTEs: run k sees documents that arrived before its run time, reads those
    above its mark (minus the lookback) and merges them into target k-1."""
    run_times = [f"{2026 + m // 12:04d}-{m % 12 + 1:02d}-01 00:00:00" for m in range(1, 13)]
    arrival = "CAST(('0x' || substr(_id, 1, 8)) AS BIGINT)"
    ctes = ["t0 AS (SELECT * FROM (" + synced_sql("user_sessions", extra_filter="false") + "))"]
    for k, run_at in enumerate(run_times, start=1):
        prev = f"t{k - 1}"
        mark = f"(SELECT max(last_modified) FROM {prev})"
        if lookback_days is None:
            bound = f"coalesce(last_modified > {mark}, true)"
        else:
            bound = f"coalesce(last_modified > {mark} - INTERVAL {lookback_days} DAY, true)"
        seen = (
            f"{arrival} < epoch(TIMESTAMP '{run_at}') AND {bound}"
        )
        ctes.append(f"d{k} AS ({synced_sql('user_sessions', extra_filter=seen)})")
        if lookback_days is None:
            ctes.append(
                f"""t{k} AS (
                SELECT * FROM {prev} WHERE session_id NOT IN (SELECT session_id FROM d{k})
                UNION ALL SELECT * FROM d{k})"""
            )
        else:
            ctes.append(
                f"""t{k} AS (
                SELECT * EXCLUDE (src) FROM (
                    SELECT *, 0 AS src FROM {prev} UNION ALL SELECT *, 1 AS src FROM d{k})
                QUALIFY row_number() OVER (PARTITION BY session_id
                                           ORDER BY last_modified DESC, src DESC) = 1)"""
            )
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM t12"


SESSIONS_AFTER_MONTHLY_SYNCS_SQL = monthly_syncs_sql()
SYNC_WITH_LOOKBACK_SQL = monthly_syncs_sql(lookback_days=30)

GENDER_DISTRIBUTION_SQL = 'SELECT "Gender", count(*) AS characters FROM comic_characters GROUP BY 1'
MARITAL_DISTRIBUTION_SQL = 'SELECT "Marital", count(*) AS characters FROM comic_characters GROUP BY 1'
UNIVERSE_DISTRIBUTION_SQL = 'SELECT "Universe", count(*) AS characters FROM comic_characters GROUP BY 1'
TEAM_COUNTS_SQL = 'SELECT "Teams", count(*) AS count FROM comic_characters GROUP BY 1'
CHARACTER_ROWS_SQL = "SELECT * FROM comic_characters"

TOPIC_DISTINCT_MESSAGES_SQL = """
SELECT value, count(*) AS copies,
    first("partition" ORDER BY "timestamp", "partition", "offset") AS first_partition,
    first("offset" ORDER BY "timestamp", "partition", "offset") AS first_offset
FROM topic_messages WHERE value IS NOT NULL GROUP BY value
"""


def _status(col: str) -> str:
    return f"CASE WHEN {col} IS NULL THEN 'missing' WHEN {col} < newest THEN 'stale' ELSE 'current' END"


_BEFORE_LAST_RUN = "CAST(('0x' || substr(_id, 1, 8)) AS BIGINT) < epoch(TIMESTAMP '2027-01-01 00:00:00')"

_CHARACTER_COLUMNS = ["id", "PageID", "Name", "Universe", "URL", "Identity", "Gender", "Marital", "Teams", "Weight", "Creators"]
TOPIC_TO_CHARACTER_TABLE_SQL = f"""
WITH m AS (SELECT *, try(decode(value)) AS text FROM topic_messages WHERE octet_length(value) > 0)
SELECT {', '.join(f"text->>'$.{c}' AS {c}" for c in _CHARACTER_COLUMNS)}
FROM m WHERE CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' AND text->>'$.id' IS NOT NULL END
QUALIFY row_number() OVER (PARTITION BY text->>'$.id' ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

LATE_ARRIVALS_MISSED_SQL = f"""
WITH n AS (SELECT session_id, last_modified AS newest FROM ({synced_sql('user_sessions', extra_filter=_BEFORE_LAST_RUN)})),
s AS (SELECT session_id, last_modified AS strict FROM ({SESSIONS_AFTER_MONTHLY_SYNCS_SQL})),
l AS (SELECT session_id, last_modified AS lookback FROM ({SYNC_WITH_LOOKBACK_SQL})),
j AS (
    SELECT n.session_id, newest, strict, {_status('strict')} AS strict_status,
        lookback, {_status('lookback')} AS lookback_status
    FROM n LEFT JOIN s ON s.session_id = n.session_id LEFT JOIN l ON l.session_id = n.session_id
)
SELECT * FROM j WHERE strict_status <> 'current' OR lookback_status <> 'current'
"""


def checked_sql(target: str, source: str | None = None) -> str:
    """Every dated document version of ``target``: its columns, and whether it is valid."""
    collection, _, projection, accept = _TABLES[target]
    return f"SELECT _id, {projection}, coalesce({accept}, false) AS valid FROM {source or collection} WHERE last_modified IS NOT NULL"


VISITS_FROM_EVENTS_SQL = _over(
    "event_logs",
    """, e AS (SELECT details->>'ip' AS ip, "timestamp" AS moment, event_type FROM t WHERE details->>'ip' IS NOT NULL),
    o AS (SELECT *, coalesce(epoch_us(moment) - lag(epoch_us(moment)) OVER (PARTITION BY ip ORDER BY moment) > 1800000000, true)::INT AS opens FROM e),
    v AS (SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY moment) AS visit FROM o)
    SELECT ip, min(moment) AS visit_start, max(moment) AS visit_end, count(*) AS events,
        count(*) FILTER (event_type = 'purchase') AS purchases
    FROM v GROUP BY ip, visit""",
)

LIVE_DAILY_VISITS_SQL = f"""
    WITH e AS (SELECT *, details->>'ip' AS ip, "timestamp" AS moment FROM ({checked_sql('event_logs')})
        WHERE valid AND details->>'ip' IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _id) = 1),
    f AS (SELECT *, ('0x' || substr(_id, 1, 8))::BIGINT * 1000000 - epoch_us(moment) > 86400000000 AS late FROM e),
    o AS (SELECT *, NOT late AND coalesce(epoch_us(moment) - lag(epoch_us(moment)) OVER (PARTITION BY ip, late ORDER BY moment) > 1800000000, true) AS opens FROM f)
    SELECT moment::DATE AS day, count(*) FILTER (opens) AS visits, count(*) FILTER (NOT late) AS events,
        count(*) FILTER (late) AS late_events
    FROM o GROUP BY day"""

SEARCH_SESSION_ATTRIBUTION_SQL = f"""
    SELECT query_id, q.user_id, "timestamp" AS searched_at, max_by(session_id, (start_time, session_id)) AS session_id
    FROM ({SYNC_SEARCH_QUERIES_SQL}) q LEFT JOIN ({SYNC_USER_SESSIONS_SQL}) s
        ON s.user_id = q.user_id AND "timestamp" BETWEEN start_time AND end_time
    GROUP BY ALL"""

USER_RETENTION_BY_COHORT_SQL = _over(
    "user_sessions",
    """, c AS (SELECT user_id, date_trunc('month', min(start_time)) AS cohort FROM t GROUP BY user_id),
    n AS (SELECT cohort, count(*) AS users FROM c GROUP BY cohort)
    SELECT cohort::DATE AS cohort_month, date_diff('month', cohort, start_time)::INT AS months_later,
        count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / any_value(users) AS retention
    FROM t JOIN c USING (user_id) JOIN n USING (cohort) GROUP BY ALL""",
)

TICKET_STATUS_HISTORY_SQL = f"""
    WITH d AS (SELECT * FROM ({checked_sql('support_tickets')}) WHERE valid
        QUALIFY row_number() OVER (PARTITION BY ticket_id, last_modified ORDER BY _id DESC) = 1),
    c AS (SELECT *, (lag(status) OVER w IS DISTINCT FROM status)::INT AS changed FROM d
        WINDOW w AS (PARTITION BY ticket_id ORDER BY last_modified)),
    p AS (SELECT *, sum(changed) OVER (PARTITION BY ticket_id ORDER BY last_modified) AS period FROM c),
    g AS (SELECT ticket_id, any_value(status) AS status, min(last_modified) AS valid_from, count(*) AS versions
        FROM p GROUP BY ticket_id, period)
    SELECT ticket_id, status, valid_from,
        lead(valid_from) OVER (PARTITION BY ticket_id ORDER BY valid_from) AS valid_to, versions FROM g"""

USER_OVERVIEW_SQL = f"""
    WITH a AS (
        SELECT user_id, start_time AS moment, 'session' AS kind, NULL AS n FROM ({SYNC_USER_SESSIONS_SQL})
        UNION ALL SELECT user_id, created_at, 'ticket', NULL FROM ({SYNC_SUPPORT_TICKETS_SQL})
        UNION ALL SELECT user_id, "timestamp", 'search', NULL FROM ({SYNC_SEARCH_QUERIES_SQL})
        UNION ALL SELECT user_id, submitted_at, 'review', NULL FROM ({SYNC_MODERATION_QUEUE_SQL})
        UNION ALL SELECT user_id, NULL, 'list', json_array_length(recommended_products) FROM ({SYNC_RECOMMENDATIONS_SQL}))
    SELECT user_id, count(*) FILTER (kind = 'session') AS sessions, count(*) FILTER (kind = 'ticket') AS tickets,
        count(*) FILTER (kind = 'search') AS searches, count(*) FILTER (kind = 'review') AS reviews,
        max(n)::INT AS recommended_products, min(moment) AS first_seen, max(moment) AS last_seen
    FROM a GROUP BY user_id"""

_DATED = " UNION ALL ".join(
    f"SELECT '{source}' AS collection, '{target}' AS target, _id, last_modified, valid FROM ({checked_sql(target, source)})"
    for target, source in [*((t, v[0]) for t, v in _TABLES.items()), ("moderation_queue", "review_change_docs")]
)

REJECT_BACKLOG_AGE_SQL = f"""
    WITH d AS ({_DATED}),
    m AS (SELECT target, coalesce(max(last_modified) FILTER (valid), TIMESTAMP '0001-01-01') AS mark FROM d GROUP BY target)
    SELECT collection, _id, last_modified,
        (epoch_us(TIMESTAMP '2027-01-01') - epoch_us(last_modified)) / 1e6 AS age_seconds
    FROM d JOIN m USING (target) WHERE NOT valid AND last_modified > mark"""


_ALL_REVIEWS = "(SELECT * FROM review_docs UNION ALL BY NAME SELECT * FROM review_change_docs)"

RECONCILE_REVIEWS_WITH_EXPORT_SQL = f"""
    WITH t AS ({synced_sql('moderation_queue', _ALL_REVIEWS)}),
    e AS ({synced_sql('moderation_queue', 'review_export_docs')}),
    k AS (SELECT DISTINCT {_canon('review_id')} AS review_id FROM review_export_docs),
    d AS (SELECT coalesce(t.review_id, e.review_id) AS review_id, CASE
            WHEN t.review_id IS NULL THEN 'missing'
            WHEN e.review_id IS NULL AND t.review_id NOT IN (SELECT review_id FROM k WHERE review_id IS NOT NULL) THEN 'deleted'
            WHEN e.review_id IS NOT NULL AND t::VARCHAR <> e::VARCHAR THEN 'changed' END AS difference,
        t.last_modified AS target_modified, e.last_modified AS export_modified
        FROM t FULL JOIN e ON t.review_id = e.review_id)
    SELECT * FROM d WHERE difference IS NOT NULL"""

_USER_TARGETS = ["user_sessions", "support_tickets", "user_recommendations", "moderation_queue", "search_queries"]
_HELD = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, user_id, last_modified FROM ({synced_sql(t)})" for t in _USER_TARGETS]
    + [f"SELECT 'quarantine', user_id, last_modified FROM ({checked_sql(t)}) WHERE NOT valid" for t in _USER_TARGETS]
)

ERASE_USERS_SQL = f"""
    WITH r AS (SELECT {_canon('user_id')} AS user_id, max(requested_at)::TIMESTAMP AS until FROM erasure_requests
        WHERE {_valid('user_id')} AND requested_at IS NOT NULL GROUP BY 1)
    SELECT table_name, count(*) AS rows_before, count(*) FILTER (last_modified <= until) AS erased,
        count(DISTINCT h.user_id) FILTER (last_modified <= until) AS users
    FROM ({_HELD}) h LEFT JOIN r ON r.user_id = h.user_id GROUP BY table_name"""

_KEYED = "(SELECT DISTINCT * FROM {} WHERE id IS NOT NULL)"
#: Each message's value is a record of all columns here, null for a removed id.
CHARACTER_CHANGES_SQL = f"""
    WITH n AS (SELECT * FROM {_KEYED.format('comic_characters_next')} EXCEPT SELECT * FROM {_KEYED.format('comic_characters')})
    SELECT id AS key, to_json(n)::VARCHAR AS value, CASE WHEN id IN (SELECT id FROM comic_characters WHERE id IS NOT NULL) THEN 'changed' ELSE 'new' END AS change FROM n
    UNION ALL
    SELECT DISTINCT id, NULL, 'removed' FROM comic_characters WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM comic_characters_next WHERE id IS NOT NULL)"""
