"""Runnable jobs over a folder of source tables.

Every function here takes ``(spark, source_dir)``, where ``source_dir``
holds the collection exports as ``<collection>.parquet``, and returns a
DataFrame.  Jobs that persist state (sync targets, rejects, marts) write
under a fresh folder of the session's checkpoint root and return what
they published.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor, wait
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import arrival_seconds, arrived_before, duration_seconds, ntz_literal
from tidemark.operators.marks import EMPTY_MARK
from tidemark.plans import activity, catalog, erasure, generate, journeys, marts, page_paths, reconciliation, reports
from tidemark.plans import replication as rep
from tidemark.plans import specs
from tidemark.plans.field_profile import field_profile
from tidemark.session import table_path, work_dir
from tidemark.sinks import jdbc
from tidemark.sinks.keyed import create_database, read_keyed_table
from tidemark.sinks.versioned import VersionedTable, write_part


def read_source(spark: SparkSession, source_dir: str, spec: specs.TableSpec) -> DataFrame:
    return rep.read_collection(spark, table_path(source_dir, spec.collection), spec)


def synced(spark: SparkSession, source_dir: str, spec: specs.TableSpec) -> DataFrame:
    """Rows a first full sync of ``spec``'s collection yields (lazy, unwritten)."""
    return rep.first_sync_rows(read_source(spark, source_dir, spec), spec)


def _sync_once(spark: SparkSession, source_dir: str, spec: specs.TableSpec) -> DataFrame:
    table = VersionedTable(spark, work_dir(spark, f"sync_{spec.target}"))
    rep.sync_collection(read_source(spark, source_dir, spec), spec, table)
    return rep.read_target(table, spec)


# -- the seven syncs ------------------------------------------------------


def sync_user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replicate session documents into ``user_sessions``."""
    return _sync_once(spark, source_dir, specs.USER_SESSIONS)


def sync_product_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replicate price documents into ``product_price_history``."""
    return _sync_once(spark, source_dir, specs.PRODUCT_PRICES)


def sync_event_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replicate event documents into ``event_logs``."""
    return _sync_once(spark, source_dir, specs.EVENT_LOGS)


def sync_support_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replicate ticket documents into ``support_tickets``."""
    return _sync_once(spark, source_dir, specs.SUPPORT_TICKETS)


def sync_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replicate recommendation documents into ``user_recommendations``."""
    return _sync_once(spark, source_dir, specs.USER_RECOMMENDATIONS)


def sync_moderation_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replicate review documents into ``moderation_queue``."""
    return _sync_once(spark, source_dir, specs.MODERATION_QUEUE)


def sync_search_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replicate search documents into ``search_queries``."""
    return _sync_once(spark, source_dir, specs.SEARCH_QUERIES)


# -- quality and bookkeeping ---------------------------------------------


def quarantine_bad_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every candidate document version the seven syncs reject, with reasons,
    merged into a rejects table keyed by (collection, _id) so reruns do not
    add duplicates."""
    table = VersionedTable(spark, work_dir(spark, "quarantine"))
    found = reduce(
        DataFrame.unionByName,
        [rep.first_sync_rejects(read_source(spark, source_dir, s), s) for s in specs.ALL_SPECS],
    )
    previous = table.read("rejects", rep.REJECT_SCHEMA)
    merged = previous.join(found.select(*rep.REJECT_KEYS), rep.REJECT_KEYS, "left_anti").unionByName(found)
    version, path = table.begin()
    write_part(merged, f"{path}/rejects")
    table.commit(version, path)
    return rep.read_rejects(table)


def moderation_constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every (review document, broken table constraint) pair, after a strict
    load of the same documents: the load fails before publishing when any
    violation exists, and the target keeps its previous state."""
    spec = specs.MODERATION_QUEUE
    docs = read_source(spark, source_dir, spec)
    table = VersionedTable(spark, work_dir(spark, "strict_moderation"))
    before = table.head()
    try:
        rep.sync_collection(docs, spec, table, strict=True)
    except rep.ConstraintViolation:
        if table.head() != before:
            raise RuntimeError("a failed strict load changed its target")
    return rep.constraint_violations(docs, spec)


def collection_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per collection: all documents, sync candidates and synced target rows."""
    parts = []
    for spec in specs.ALL_SPECS:
        docs = read_source(spark, source_dir, spec)
        target_rows = rep.first_sync_rows(docs, spec).agg(F.count(F.lit(1))).scalar()
        parts.append(
            docs.agg(
                F.lit(spec.collection).alias("collection"),
                F.count(F.lit(1)).alias("documents"),
                F.count(spec.cursor).alias("candidates"),
            ).select("collection", "documents", "candidates", target_rows.alias("target_rows"))
        )
    return reduce(DataFrame.unionByName, parts)


def high_water_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per target after a first full sync: the mark the next sync filters
    above, and the row count."""
    parts = [
        synced(spark, source_dir, spec).agg(
            F.lit(spec.target).alias("table_name"),
            F.coalesce(F.max(spec.cursor), F.lit(EMPTY_MARK.isoformat(sep=" ")).cast("timestamp_ntz")).alias(
                "high_water_mark"
            ),
            F.count(F.lit(1)).alias("row_count"),
        )
        for spec in specs.ALL_SPECS
    ]
    return reduce(DataFrame.unionByName, parts)


def reject_reasons_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per collection and broken rule: how many document versions a first
    sync rejects for it, and how many distinct documents those are (by their
    key as stored; all without one count once).  A version breaking several
    rules counts under each."""
    found = reduce(
        DataFrame.unionByName,
        [rep.rejected_keys(read_source(spark, source_dir, s), s) for s in specs.ALL_SPECS],
    )
    per_reason = found.select("collection", "key", F.explode("reasons").alias("reason"))
    return per_reason.groupBy("collection", "reason").agg(
        F.count(F.lit(1)).alias("versions"), F.count_distinct(F.coalesce("key", F.lit(""))).alias("documents")
    )


def arrival_lag_by_collection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per collection: how long documents took to arrive after their
    ``last_modified``, in whole seconds from the second of ``last_modified``
    to the arrival second (which the store id encodes).  Documents
    that arrive late are the ones a strict mark can miss; the lag profile
    sizes the lookback.  Percentiles are approximate (rank error 1/1000)."""
    parts = []
    for spec in specs.ALL_SPECS:
        docs = read_source(spark, source_dir, spec).where(F.col(spec.cursor).isNotNull())
        modified = F.timestamp_diff("SECOND", ntz_literal("1970-01-01 00:00:00"), F.col(spec.cursor))
        lag = (arrival_seconds(F.col("_id")) - modified).alias("lag")
        lags = docs.select(lag)
        parts.append(
            lags.agg(
                F.lit(spec.collection).alias("collection"),
                F.count(F.lit(1)).alias("documents"),
                F.count_if(F.col("lag") > 86_400).alias("late_over_a_day"),
                F.percentile_approx("lag", [0.5, 0.95, 0.99], 1000).alias("p"),
                F.max("lag").alias("max_lag_seconds"),
            ).select(
                "collection",
                "documents",
                "late_over_a_day",
                F.col("p")[0].alias("p50_lag_seconds"),
                F.col("p")[1].alias("p95_lag_seconds"),
                F.col("p")[2].alias("p99_lag_seconds"),
                "max_lag_seconds",
            )
        )
    return reduce(DataFrame.unionByName, parts)


# -- incremental runs ----------------------------------------------------


def monthly_run_times(year: int = 2026) -> list[dt.datetime]:
    """The first instant of each month from February of ``year`` to January
    of the next: one sync at the end of each month."""
    return [dt.datetime(year + (m // 12), m % 12 + 1, 1) for m in range(1, 13)]


def replay_syncs(
    docs: DataFrame,
    spec: specs.TableSpec,
    table: VersionedTable,
    run_times: list[dt.datetime],
    lookback: dt.timedelta | None = None,
) -> list[rep.SyncResult]:
    """Replay a history of scheduled syncs.

    Each run sees only documents that had arrived before it (the store id
    encodes the arrival second), as the hourly job would have.  Documents
    that arrive after a run whose mark already passed them are never
    copied without a lookback; this shows how much a lookback recovers.
    """
    results = []
    for run_at in run_times:
        seen = docs.where(arrived_before(F.col("_id"), run_at))
        results.append(rep.sync_collection(seen, spec, table, lookback=lookback))
    return results


def sessions_after_monthly_syncs(spark: SparkSession, source_dir: str) -> DataFrame:
    """``user_sessions`` after twelve month-end syncs over 2026."""
    table = VersionedTable(spark, work_dir(spark, "monthly_syncs"))
    docs = read_source(spark, source_dir, specs.USER_SESSIONS)
    replay_syncs(docs, specs.USER_SESSIONS, table, monthly_run_times())
    return rep.read_target(table, specs.USER_SESSIONS)


def sync_with_lookback(spark: SparkSession, source_dir: str) -> DataFrame:
    """As the month-end syncs, re-reading 30 days before each mark so late
    documents are still copied, never letting an older row win."""
    table = VersionedTable(spark, work_dir(spark, "lookback_syncs"))
    docs = read_source(spark, source_dir, specs.USER_SESSIONS)
    replay_syncs(docs, specs.USER_SESSIONS, table, monthly_run_times(), lookback=dt.timedelta(days=30))
    return rep.read_target(table, specs.USER_SESSIONS)


def sync_resume_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """A session sync stopped after writing part of its output, then rerun.

    The stop is made real: the first attempt writes its new target folder
    and is cut off before publishing.  The rerun starts from the last
    published state and ends equal to one uninterrupted sync.
    """
    table = VersionedTable(spark, work_dir(spark, "resume_sync"))
    docs = read_source(spark, source_dir, specs.USER_SESSIONS)
    stopped = _StopBeforeCommit(table)
    try:
        rep.sync_collection(docs, specs.USER_SESSIONS, stopped)
    except _Stopped:
        pass
    rep.sync_collection(docs, specs.USER_SESSIONS, table)
    return rep.read_target(table, specs.USER_SESSIONS)


class _Stopped(Exception):
    pass


class _StopBeforeCommit(VersionedTable):
    """A table whose commit fails: the job dies after writing its data."""

    def __init__(self, table: VersionedTable):
        super().__init__(table.spark, table.root)

    def commit(self, *args, **kwargs):
        raise _Stopped("stopped before publishing")


def sync_run_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per month-end run of the session replay, strict and with the
    30-day lookback: when it ran, the mark it published, how many documents
    it read, accepted and rejected, and the target's rows afterwards."""
    rows = []
    for mode, lookback in (("strict", None), ("lookback_30d", dt.timedelta(days=30))):
        table = VersionedTable(spark, work_dir(spark, f"history_{mode}"))
        docs = read_source(spark, source_dir, specs.USER_SESSIONS)
        runs = monthly_run_times()
        for run_at, r in zip(runs, replay_syncs(docs, specs.USER_SESSIONS, table, runs, lookback)):
            rows.append(
                F.struct(
                    F.lit(mode).alias("mode"),
                    ntz_literal(run_at).alias("run_at"),
                    F.lit(r.version).cast("long").alias("version"),
                    _mark_literal(r.high_water_mark).alias("high_water_mark"),
                    F.lit(r.candidates).cast("long").alias("documents_read"),
                    F.lit(r.accepted).cast("long").alias("accepted"),
                    F.lit(r.rejected).cast("long").alias("rejected"),
                    F.lit(r.published).alias("published"),
                )
            )
    return spark.range(1).select(F.inline(F.array(*rows)))


def late_arrivals_missed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions whose replicated row after the month-end replays is not the
    newest valid version: per session key, the version a full sync holds,
    what the strict replay and the 30-day-lookback replay hold, and a status
    for each (current, stale or missing).  Only keys where either replay
    falls short are listed.  One shuffle on the key joins the three."""
    spec = specs.USER_SESSIONS
    docs = read_source(spark, source_dir, spec)
    # What arrived after the last run no replay could have seen.
    arrived = docs.where(arrived_before(F.col("_id"), monthly_run_times()[-1]))
    newest = rep.first_sync_rows(arrived, spec).select(spec.key, F.col(spec.cursor).alias("newest"))
    held = []
    for mode, lookback in (("strict", None), ("lookback", dt.timedelta(days=30))):
        table = VersionedTable(spark, work_dir(spark, f"late_{mode}"))
        replay_syncs(docs, spec, table, monthly_run_times(), lookback)
        # Targets grow with the documents, so their keys stay off the driver at every size.
        held.append(rep.read_target(table, spec).select(spec.key, F.col(spec.cursor).alias(mode)).hint("merge"))
    joined = newest.join(held[0], spec.key, "left").join(held[1], spec.key, "left")

    def status(col: str):
        held_at = F.col(col)
        return F.when(held_at.isNull(), "missing").when(held_at < F.col("newest"), "stale").otherwise("current")

    out = joined.select(
        spec.key,
        "newest",
        "strict",
        status("strict").alias("strict_status"),
        "lookback",
        status("lookback").alias("lookback_status"),
    )
    return out.where((F.col("strict_status") != "current") | (F.col("lookback_status") != "current"))


# -- marts -----------------------------------------------------------------


def user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: sessions, mean length in seconds and pages viewed."""
    return marts.user_activity(synced(spark, source_dir, specs.USER_SESSIONS))


def support_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per status and issue type: tickets and mean seconds to last update."""
    return marts.support_efficiency(synced(spark, source_dir, specs.SUPPORT_TICKETS))


def refresh_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute both marts and publish them as one version; returns both
    published marts, one row per mart row, tagged with the mart name."""
    table = VersionedTable(spark, work_dir(spark, "marts"))
    marts.refresh_marts(
        synced(spark, source_dir, specs.USER_SESSIONS),
        synced(spark, source_dir, specs.SUPPORT_TICKETS),
        table,
    )
    return _published_marts(table)


def user_activity_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """After each month-end session sync, the users whose activity figures it
    changed, with their new figures."""
    root = work_dir(spark, "activity_changes")
    table = VersionedTable(spark, f"{root}/user_sessions")
    mart = activity.MartChanges(spark, f"{create_database(spark, f'activity_{root[-12:]}', f'{root}/tables')}.user_activity")
    docs = read_source(spark, source_dir, specs.USER_SESSIONS)
    for run_at in monthly_run_times():
        replay_syncs(docs, specs.USER_SESSIONS, table, [run_at])
        mart.update(table, run_at)
    return mart.changes()


def rolling_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users active in the 7 and the 28 days up to each day, estimated within a
    few percent from one stored summary per day."""
    root = work_dir(spark, "active_users")
    name = f"{create_database(spark, f'active_users_{root[-12:]}', f'{root}/tables')}.days"
    activity.create_day_summaries(spark, name)
    activity.summarise_days(synced(spark, source_dir, specs.USER_SESSIONS), name, run=1)
    return activity.active_users(read_keyed_table(spark, name))


def _published_marts(table: VersionedTable) -> DataFrame:
    ua = marts.read_mart(table, "user_activity")
    se = marts.read_mart(table, "support_efficiency")
    return ua.select(
        F.lit("user_activity").alias("mart"),
        F.to_json(F.struct(*ua.columns)).alias("row"),
    ).unionByName(
        se.select(F.lit("support_efficiency").alias("mart"), F.to_json(F.struct(*se.columns)).alias("row"))
    )


def sync_all(
    spark: SparkSession,
    documents: dict[str, DataFrame],
    tables: dict[str, VersionedTable],
    max_parallel: int = len(specs.ALL_SPECS),
) -> list[rep.SyncResult]:
    """Run the syncs of several collections at once.

    The syncs are independent, so their Spark jobs are submitted from
    separate driver threads and share the cluster; small deltas no longer
    leave most cores idle while the collections wait their turn.  Raises the
    first failure after every sync has finished.
    """
    todo = [s for s in specs.ALL_SPECS if s.collection in documents]
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        futures = [
            pool.submit(rep.sync_collection, documents[s.collection], s, tables[s.target]) for s in todo
        ]
        wait(futures)
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
    return [f.result() for f in futures]


def _mark_literal(mark: dt.datetime | None):
    return ntz_literal(mark) if mark else F.lit(None).cast("timestamp_ntz")


def _row_count(table: VersionedTable) -> int:
    head = table.head()
    return head.row_count if head else 0


def replicate_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sync all seven collections, then refresh both marts only if every
    sync succeeded.  Returns one row per target with the sync's counts and
    the published row count."""
    root = work_dir(spark, "replicate_all")
    tables = {s.target: VersionedTable(spark, f"{root}/{s.target}") for s in specs.ALL_SPECS}
    documents = {s.collection: read_source(spark, source_dir, s) for s in specs.ALL_SPECS}
    results = sync_all(spark, documents, tables)
    mart_table = VersionedTable(spark, f"{root}/marts")
    marts.refresh_marts(
        rep.read_target(tables["user_sessions"], specs.USER_SESSIONS),
        rep.read_target(tables["support_tickets"], specs.SUPPORT_TICKETS),
        mart_table,
    )
    rows = [
        F.struct(
            F.lit(r.table).alias("table_name"),
            F.lit(r.version).cast("long").alias("version"),
            _mark_literal(r.high_water_mark).alias("high_water_mark"),
            F.lit(r.candidates).cast("long").alias("candidates"),
            F.lit(r.accepted).cast("long").alias("accepted"),
            F.lit(r.rejected).cast("long").alias("rejected"),
            F.lit(_row_count(tables[r.table])).cast("long").alias("row_count"),
        )
        for r in results
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


# -- reports ------------------------------------------------------------------


def session_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of session start: exact session count and approximate quartiles and 95th
    percentile of session length."""
    return reports.session_duration_quantiles(synced(spark, source_dir, specs.USER_SESSIONS))


def daily_active_users_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day of session start: exact sessions and an approximate count of distinct users."""
    return reports.daily_active_users(synced(spark, source_dir, specs.USER_SESSIONS))


def top_visited_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most visited page paths over all sessions, repeats within a session
    counted."""
    return reports.top_visited_pages(synced(spark, source_dir, specs.USER_SESSIONS))


def action_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per session action word: every occurrence, and the number of sessions using it."""
    return reports.action_counts(synced(spark, source_dir, specs.USER_SESSIONS))


def daily_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events per day and raw event type."""
    return reports.daily_event_counts(synced(spark, source_dir, specs.EVENT_LOGS))


def events_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw country code: events and distinct client addresses."""
    return reports.events_by_location(synced(spark, source_dir, specs.EVENT_LOGS))


def heavy_hitter_ips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client addresses holding at least 1% of the events that have an address, with exact
    counts."""
    return reports.heavy_hitter_ips(synced(spark, source_dir, specs.EVENT_LOGS))


def price_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per recorded price change, position 1 first in stored (not date) order."""
    return reports.price_change_history(synced(spark, source_dir, specs.PRODUCT_PRICES))


def price_stats_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per currency as stored: products, min, max and mean current price, and recorded
    changes."""
    return reports.price_stats_by_currency(synced(spark, source_dir, specs.PRODUCT_PRICES))


def ticket_volume_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets per ISO week of creation and raw issue type, with closed tickets and mean
    messages."""
    return reports.ticket_volume_by_week(synced(spark, source_dir, specs.SUPPORT_TICKETS))


def moderation_flag_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per moderation status and flag: every occurrence, and the reviews raising it."""
    return reports.moderation_flag_counts(synced(spark, source_dir, specs.MODERATION_QUEUE))


def rating_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews per rating and moderation status, with how many carry a flag."""
    return reports.rating_distribution(synced(spark, source_dir, specs.MODERATION_QUEUE))


def moderation_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pending reviews per product with the oldest submission, for the moderation team."""
    return reports.moderation_backlog(synced(spark, source_dir, specs.MODERATION_QUEUE))


def product_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating and review count per product over approved reviews."""
    return reports.product_rating_summary(synced(spark, source_dir, specs.MODERATION_QUEUE))


def search_category_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per filter category: searches, zero-result searches, mean results and inverted price
    ranges."""
    return reports.search_category_stats(synced(spark, source_dir, specs.SEARCH_QUERIES))


def top_search_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 most frequent search texts (trimmed, lower-cased) with their zero-result
    searches."""
    return reports.top_search_queries(synced(spark, source_dir, specs.SEARCH_QUERIES))


def searches_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: searches, distinct query texts and the last search time."""
    return reports.searches_per_user(synced(spark, source_dir, specs.SEARCH_QUERIES))


def product_recommendation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users recommended each product string, with its current price and currency where
    known."""
    return reports.product_recommendation_counts(
        synced(spark, source_dir, specs.USER_RECOMMENDATIONS),
        synced(spark, source_dir, specs.PRODUCT_PRICES),
    )


def recommendation_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day of last update: users and mean recommendation list size."""
    return reports.recommendation_freshness(synced(spark, source_dir, specs.USER_RECOMMENDATIONS))


# -- journeys -------------------------------------------------------------------


def visits_from_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events grouped into visits per client address, 30 idle minutes apart."""
    return journeys.visits(synced(spark, source_dir, specs.EVENT_LOGS))


def search_session_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each search with the session during which it was made, to analyse
    searches per visit."""
    return journeys.search_sessions(synced(spark, source_dir, specs.SEARCH_QUERIES), synced(spark, source_dir, specs.USER_SESSIONS))


def user_retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users of each starting month who come back in later months."""
    return journeys.retention(synced(spark, source_dir, specs.USER_SESSIONS))


def frequent_page_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paths of up to four pages that at least 0.02% of all sessions share."""
    return page_paths.frequent_paths(synced(spark, source_dir, specs.USER_SESSIONS))


def ticket_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every status of each support ticket with the time it held, which the
    replicated table overwrites."""
    docs = read_source(spark, source_dir, specs.SUPPORT_TICKETS)
    return journeys.status_periods(rep.accepted(rep.checked(docs, specs.SUPPORT_TICKETS)))


def user_overview(spark: SparkSession, source_dir: str, database: str = "tidemark_targets") -> DataFrame:
    """One row per user over five targets, which are synced, published under
    their names in ``database`` and read by name."""
    root = work_dir(spark, "user_overview")
    names = [target for target, _, _ in journeys.ACTIVITIES] + ["user_recommendations"]
    used = [s for s in specs.ALL_SPECS if s.target in names]
    tables = {s.target: VersionedTable(spark, f"{root}/{s.target}") for s in used}
    sync_all(spark, {s.collection: read_source(spark, source_dir, s) for s in used}, tables)
    catalog.publish_targets(spark, database, tables)
    return journeys.user_overview({name: spark.table(f"{database}.{name}") for name in names})


# -- upkeep ---------------------------------------------------------------------

#: The reviews' changes after their first export.
REVIEW_CHANGES = "review_change_docs"


def reject_backlog_age(spark: SparkSession, source_dir: str, as_of: dt.datetime = dt.datetime(2027, 1, 1)) -> DataFrame:
    """Rejected document versions that are newer than their target's mark, so
    that every sync reads them again, with their age in seconds at ``as_of``."""
    parts = []
    for spec in specs.ALL_SPECS:
        sources = [spec.collection] + [REVIEW_CHANGES] * (spec is specs.MODERATION_QUEUE)
        checked = [rep.checked(rep.read_collection(spark, table_path(source_dir, s), spec), spec) for s in sources]
        valid = reduce(DataFrame.unionByName, [rep.accepted(c).select(spec.cursor) for c in checked])
        mark = valid.agg(F.coalesce(F.max(spec.cursor), ntz_literal(EMPTY_MARK))).scalar()
        for source, rows in zip(sources, checked):
            parts.append(rep.rejected(rows, spec).withColumn("collection", F.lit(source)).where(F.col("last_modified") > mark))
    age = duration_seconds(F.col("last_modified"), ntz_literal(as_of))
    return reduce(DataFrame.unionByName, parts).select("collection", "_id", "last_modified", age.alias("age_seconds"))


def prune_old_versions(spark: SparkSession, source_dir: str, kept_runs: int = 3) -> DataFrame:
    """Daily review syncs, after which all storage is removed that the states
    after the last ``kept_runs`` runs don't need; returns what those hold."""
    spec = specs.MODERATION_QUEUE
    table = VersionedTable(spark, work_dir(spark, "pruned_reviews"))
    rep.sync_collection(read_source(spark, source_dir, spec), spec, table)
    first_run = dt.datetime(2026, 12, 28)
    states = [(first_run, table.head())]
    changes = rep.read_collection(spark, table_path(source_dir, REVIEW_CHANGES), spec)
    for run_at in [first_run + dt.timedelta(days=d) for d in range(1, 5)]:
        replay_syncs(changes, spec, table, [run_at])
        states.append((run_at, table.head()))
    states = states[-kept_runs:]
    table.prune([version for _, version in states if version])
    held = []
    for run_at, version in states:
        rows = table.read("target", spec.target_ddl, at=version) if version else spark.createDataFrame([], spec.target_ddl)
        mark = F.coalesce(F.max(spec.cursor), ntz_literal(EMPTY_MARK))
        held.append(rows.agg(F.count("*").alias("row_count"), mark.alias("high_water_mark")).select(ntz_literal(run_at).alias("run_at"), "*"))
    return reduce(DataFrame.unionByName, held)


def document_field_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fields and types that raw documents of each collection really hold,
    to notice a changed shape before a sync rejects it."""
    return field_profile(spark.read.parquet(table_path(source_dir, "raw_documents")))


#: Targets that hold data of users.
USER_TARGETS = [specs.USER_SESSIONS, specs.SUPPORT_TICKETS, specs.USER_RECOMMENDATIONS, specs.MODERATION_QUEUE, specs.SEARCH_QUERIES]


def erase_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase the users who asked for it from five targets and the rejected
    documents, and count per table what went."""
    root = work_dir(spark, "erasure")
    tables = {s.target: VersionedTable(spark, f"{root}/{s.target}") for s in USER_TARGETS}
    documents = {s.collection: read_source(spark, source_dir, s) for s in USER_TARGETS}
    sync_all(spark, documents, tables)
    rejected = reduce(DataFrame.unionByName, [rep.read_rejects(t) for t in tables.values()]).count()
    latest = erasure.latest_requests(spark.read.parquet(table_path(source_dir, "erasure_requests")))

    counts, removed = [], []
    for spec in USER_TARGETS:
        figures, rejects = erasure.erase(documents[spec.collection], spec, tables[spec.target], latest)
        counts.append({"table_name": spec.target} | figures)
        removed.append(rejects)
    quarantine = reduce(DataFrame.unionByName, removed).agg(F.count("*").alias("erased"), F.count_distinct("user").alias("users")).first()
    counts.append({"table_name": "quarantine", "rows_before": rejected} | quarantine.asDict())
    rows = [tuple(c[name] for name in ("table_name", "rows_before", "erased", "users")) for c in counts]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, erased bigint, users bigint")


#: The whole review collection as it is now.
REVIEW_EXPORT = "review_export_docs"


def reconcile_reviews_with_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews that the target misses, holds in another state or still has after
    their deletion, found in a full export; the target is put right."""
    spec = specs.MODERATION_QUEUE
    reviews, changes, export = (rep.read_collection(spark, table_path(source_dir, t), spec) for t in (spec.collection, REVIEW_CHANGES, REVIEW_EXPORT))
    root = work_dir(spark, "reconciled_reviews")
    table = VersionedTable(spark, f"{root}/target")
    rep.sync_collection(reviews.unionByName(changes), spec, table)
    write_part(reconciliation.differences(rep.read_target(table, spec), export, spec), f"{root}/differences")
    found = spark.read.parquet(f"{root}/differences")
    reconciliation.apply_differences(found, spec, table)
    modified = [F.col(f"{side}.{spec.cursor}").alias(name) for side, name in (("held", "target_modified"), ("exported", "export_modified"))]
    return found.select(spec.key, "difference", *modified)


# -- sample data ----------------------------------------------------------------


def generate_sample_documents(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """Generate as many sample documents per collection as ``source_dir``
    holds, stamped at its newest document time, append them to collection
    folders, and report per collection how many were generated, how many
    distinct keys they have, and how a first sync takes them (all valid)."""
    docs = {s.collection: read_source(spark, source_dir, s) for s in specs.ALL_SPECS}
    sizes = {name: df.count() for name, df in docs.items()}
    as_of = docs["user_session_docs"].agg(F.max("last_modified")).first()[0]
    folder = work_dir(spark, "sample_documents")
    paths = generate.generate_all(spark, sizes, folder, seed=seed, as_of=as_of)
    parts = []
    for spec in specs.ALL_SPECS:
        made = rep.read_collection(spark, paths[spec.collection], spec)
        synced_rows = rep.first_sync_rows(made, spec).agg(F.count(F.lit(1))).scalar()
        parts.append(
            made.agg(
                F.lit(spec.collection).alias("collection"),
                F.count(F.lit(1)).alias("documents"),
                F.count_distinct(spec.key).alias("keys"),
            ).select("collection", "documents", "keys", synced_rows.alias("synced_rows"))
        )
    return reduce(DataFrame.unionByName, parts)


def load_targets_over_jdbc(
    spark: SparkSession, source_dir: str, url: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Sync all seven collections, then load each target into the database
    at ``url`` in statement batches (2,000 rows for sessions, 1,000 for the
    rest), merging on the key.  Returns the rows loaded per table."""
    rows = []
    for spec in specs.ALL_SPECS:
        target = synced(spark, source_dir, spec)
        jdbc.load_over_jdbc(target, url, spec.target, [spec.key], spec.jdbc_batch_size, properties)
        rows.append(target.agg(F.lit(spec.target).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    return reduce(DataFrame.unionByName, rows)
