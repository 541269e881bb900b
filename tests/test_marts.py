"""Hand-made cases for the marts and report semantics."""

import datetime as dt

from pyspark.sql import Row

from tidemark.plans import marts, reports

T = dt.datetime


def test_user_activity_example(spark):
    rows = [
        Row(session_id="s1", user_id="u1", start_time=T(2026, 1, 1, 10), end_time=T(2026, 1, 1, 10, 30),
            pages_visited='["/a","/b"]'),
        Row(session_id="s2", user_id="u1", start_time=T(2026, 1, 1, 10), end_time=T(2026, 1, 2, 11),
            pages_visited='["/a"]'),
        Row(session_id="s3", user_id="u2", start_time=T(2026, 1, 1, 10), end_time=T(2026, 1, 1, 10, 0, 1, 500000),
            pages_visited="[]"),
    ]
    got = {r.user_id: tuple(r)[1:] for r in marts.user_activity(spark.createDataFrame(rows)).collect()}
    assert got == {"u1": (2, 45900.0, 3), "u2": (1, 1.5, 0)}


def test_support_efficiency_example(spark):
    rows = [
        Row(status="open", issue_type="billing", created_at=T(2026, 1, 1), updated_at=T(2026, 1, 1, 1)),
        Row(status="open", issue_type="billing", created_at=T(2026, 1, 1), updated_at=T(2026, 1, 1, 3)),
        Row(status="Open", issue_type="billing", created_at=T(2026, 1, 1, 5), updated_at=T(2026, 1, 1, 4)),
    ]
    got = sorted(tuple(r) for r in marts.support_efficiency(spark.createDataFrame(rows)).collect())
    assert got == [("Open", "billing", 1, -3600.0), ("open", "billing", 2, 7200.0)]


def test_average_price_rounds_halves_away_from_zero(spark):
    from decimal import Decimal

    df = spark.createDataFrame(
        [("USD", Decimal("1.00"), "[]"), ("USD", Decimal("1.01"), "[]"), ("EUR", Decimal("2.00"), "[1]")],
        "currency string, current_price decimal(10,2), price_changes string",
    )
    got = {r.currency: r.avg_price for r in reports.price_stats_by_currency(df).collect()}
    assert got == {"USD": Decimal("1.01"), "EUR": Decimal("2.00")}


def test_top_queries_fold_case_and_outer_space(spark):
    df = spark.createDataFrame(
        [("Red Shoes ", 0), ("red shoes", 3), (" RED SHOES", 0), ("   ", 1), ("blue", 2)],
        "query_text string, results_count int",
    )
    got = [tuple(r) for r in reports.top_search_queries(df).collect()]
    assert got == [(1, "red shoes", 3, 2), (2, "blue", 1, 0)]


def test_heavy_hitters_are_exact_and_above_share(spark):
    rows = [('{"ip":"10.0.0.1"}',)] * 50 + [('{"ip":"10.0.0.%d"}' % i,) for i in range(2, 52)] + [('{"ip":null}',)]
    df = spark.createDataFrame(rows, "details string")
    got = {r.ip: r.events for r in reports.heavy_hitter_ips(df, share=0.02).collect()}
    assert got == {"10.0.0.1": 50}
