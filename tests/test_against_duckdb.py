"""Every exactly-defined job against its reference SQL in DuckDB, on the
regular tables and on the copy with nulls, repeats and duplicate keys."""

import pytest

from compare import assert_same, duck
from tidemark.plans import characters, jobs, messaging
from tidemark.plans import duckdb_sql as sql

CASES = {
    "sync_user_sessions": (jobs.sync_user_sessions, sql.SYNC_USER_SESSIONS_SQL),
    "sync_product_prices": (jobs.sync_product_prices, sql.SYNC_PRODUCT_PRICES_SQL),
    "sync_event_logs": (jobs.sync_event_logs, sql.SYNC_EVENT_LOGS_SQL),
    "sync_support_tickets": (jobs.sync_support_tickets, sql.SYNC_SUPPORT_TICKETS_SQL),
    "sync_recommendations": (jobs.sync_recommendations, sql.SYNC_RECOMMENDATIONS_SQL),
    "sync_moderation_queue": (jobs.sync_moderation_queue, sql.SYNC_MODERATION_QUEUE_SQL),
    "sync_search_queries": (jobs.sync_search_queries, sql.SYNC_SEARCH_QUERIES_SQL),
    "user_activity": (jobs.user_activity, sql.USER_ACTIVITY_SQL),
    "support_efficiency": (jobs.support_efficiency, sql.SUPPORT_EFFICIENCY_SQL),
    "top_visited_pages": (jobs.top_visited_pages, sql.TOP_VISITED_PAGES_SQL),
    "action_counts": (jobs.action_counts, sql.ACTION_COUNTS_SQL),
    "daily_event_counts": (jobs.daily_event_counts, sql.DAILY_EVENT_COUNTS_SQL),
    "events_by_location": (jobs.events_by_location, sql.EVENTS_BY_LOCATION_SQL),
    "heavy_hitter_ips": (jobs.heavy_hitter_ips, sql.HEAVY_HITTER_IPS_SQL),
    "price_change_history": (jobs.price_change_history, sql.PRICE_CHANGE_HISTORY_SQL),
    "price_stats_by_currency": (jobs.price_stats_by_currency, sql.PRICE_STATS_BY_CURRENCY_SQL),
    "ticket_volume_by_week": (jobs.ticket_volume_by_week, sql.TICKET_VOLUME_BY_WEEK_SQL),
    "moderation_flag_counts": (jobs.moderation_flag_counts, sql.MODERATION_FLAG_COUNTS_SQL),
    "rating_distribution": (jobs.rating_distribution, sql.RATING_DISTRIBUTION_SQL),
    "moderation_backlog": (jobs.moderation_backlog, sql.MODERATION_BACKLOG_SQL),
    "product_rating_summary": (jobs.product_rating_summary, sql.PRODUCT_RATING_SUMMARY_SQL),
    "search_category_stats": (jobs.search_category_stats, sql.SEARCH_CATEGORY_STATS_SQL),
    "searches_per_user": (jobs.searches_per_user, sql.SEARCHES_PER_USER_SQL),
    "product_recommendation_counts": (
        jobs.product_recommendation_counts,
        sql.PRODUCT_RECOMMENDATION_COUNTS_SQL,
    ),
    "recommendation_freshness": (jobs.recommendation_freshness, sql.RECOMMENDATION_FRESHNESS_SQL),
    "collection_counts": (jobs.collection_counts, sql.COLLECTION_COUNTS_SQL),
    "high_water_marks": (jobs.high_water_marks, sql.HIGH_WATER_MARKS_SQL),
    "moderation_constraint_violations": (
        jobs.moderation_constraint_violations,
        sql.MODERATION_CONSTRAINT_VIOLATIONS_SQL,
    ),
    "sessions_after_monthly_syncs": (
        jobs.sessions_after_monthly_syncs,
        sql.SESSIONS_AFTER_MONTHLY_SYNCS_SQL,
    ),
    "sync_with_lookback": (jobs.sync_with_lookback, sql.SYNC_WITH_LOOKBACK_SQL),
    "sync_resume_after_stop": (jobs.sync_resume_after_stop, sql.SYNC_USER_SESSIONS_SQL),
    "gender_distribution": (characters.gender_distribution, sql.GENDER_DISTRIBUTION_SQL),
    "marital_distribution": (characters.marital_distribution, sql.MARITAL_DISTRIBUTION_SQL),
    "universe_distribution": (characters.universe_distribution, sql.UNIVERSE_DISTRIBUTION_SQL),
    "team_counts_csv_export": (characters.team_counts_csv_export, sql.TEAM_COUNTS_SQL),
    "character_table_snapshot": (characters.character_table_snapshot, sql.CHARACTER_ROWS_SQL),
    "topic_distinct_messages": (messaging.topic_distinct_messages, sql.TOPIC_DISTINCT_MESSAGES_SQL),
    "topic_to_character_table": (messaging.topic_to_character_table, sql.TOPIC_TO_CHARACTER_TABLE_SQL),
    "live_daily_visits": (messaging.live_daily_visits, sql.LIVE_DAILY_VISITS_SQL),
    "stream_sync_event_logs": (messaging.stream_sync_event_logs, sql.SYNC_EVENT_LOGS_SQL),
    "visits_from_events": (jobs.visits_from_events, sql.VISITS_FROM_EVENTS_SQL),
    "search_session_attribution": (jobs.search_session_attribution, sql.SEARCH_SESSION_ATTRIBUTION_SQL),
    "user_retention_by_cohort": (jobs.user_retention_by_cohort, sql.USER_RETENTION_BY_COHORT_SQL),
    "ticket_status_history": (jobs.ticket_status_history, sql.TICKET_STATUS_HISTORY_SQL),
    "user_overview": (jobs.user_overview, sql.USER_OVERVIEW_SQL),
    "reconcile_reviews_with_export": (jobs.reconcile_reviews_with_export, sql.RECONCILE_REVIEWS_WITH_EXPORT_SQL),
    "erase_users": (jobs.erase_users, sql.ERASE_USERS_SQL),
    "reject_backlog_age": (jobs.reject_backlog_age, sql.REJECT_BACKLOG_AGE_SQL),
    "late_arrivals_missed": (jobs.late_arrivals_missed, sql.LATE_ARRIVALS_MISSED_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    job, query = CASES[name]
    source = f"{data_root}/{folder}"
    assert_same(job(spark, source), duck(source), query)
