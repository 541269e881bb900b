"""Jobs without an exact SQL restatement, checked against brute force:
approximate answers within their stated error, and bookkeeping jobs against
independent counts."""

import bisect
import json
from collections import Counter, defaultdict

import pytest

from compare import duck
from tidemark.plans import duckdb_sql as sql
from tidemark.plans import jobs


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_quantiles_are_within_one_percent_of_rank(spark, folder):
    con = duck(folder)
    rows = con.sql(
        f"""SELECT CAST(date_trunc('month', start_time) AS DATE) AS month,
                   (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS d
            FROM ({sql.SYNC_USER_SESSIONS_SQL})"""
    ).fetchall()
    by_month = defaultdict(list)
    for month, d in rows:
        by_month[month].append(d)
    got = {r.month: r for r in jobs.session_duration_quantiles(spark, folder).collect()}
    assert set(got) == set(by_month)
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[month].sessions == n
        for frac, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.95, "q95")):
            v = getattr(got[month], name)
            lo, hi = bisect.bisect_left(values, v - 1e-9), bisect.bisect_right(values, v + 1e-9)
            assert lo < hi, f"{month} {name}={v} is not one of the durations"
            target = frac * n
            assert min(abs(r - target) for r in range(lo, hi + 1)) <= 0.01 * n + 1


def test_active_users_within_five_percent(spark, folder):
    con = duck(folder)
    exact = dict(
        con.sql(
            f"SELECT CAST(start_time AS DATE), count(DISTINCT user_id) FROM ({sql.SYNC_USER_SESSIONS_SQL}) GROUP BY 1"
        ).fetchall()
    )
    sessions = dict(
        con.sql(f"SELECT CAST(start_time AS DATE), count(*) FROM ({sql.SYNC_USER_SESSIONS_SQL}) GROUP BY 1").fetchall()
    )
    got = jobs.daily_active_users_approx(spark, folder).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        assert r.sessions == sessions[r.day]
        assert abs(r.active_users - exact[r.day]) <= 0.05 * exact[r.day]


def test_top_search_queries_match_python(spark, folder):
    con = duck(folder)
    rows = con.sql(f"SELECT query_text, results_count FROM ({sql.SYNC_SEARCH_QUERIES_SQL})").fetchall()
    counts, zeros = Counter(), Counter()
    for text, results in rows:
        q = text.strip().lower()
        if q:
            counts[q] += 1
            zeros[q] += results == 0
    want = sorted(counts, key=lambda q: (-counts[q], q.encode("utf-8")))[:100]
    got = jobs.top_search_queries(spark, folder).orderBy("rank").collect()
    assert [(r.rank, r.query, r.searches, r.zero_results) for r in got] == [
        (i + 1, q, counts[q], zeros[q]) for i, q in enumerate(want)
    ]


def test_quarantine_lists_exactly_the_rejected_versions(spark, folder):
    con = duck(folder)
    want = set()
    for target, (collection, _key, _proj, accept) in sql._TABLES.items():
        rows = con.sql(
            f"SELECT _id FROM {collection} WHERE last_modified IS NOT NULL AND NOT coalesce(({accept}), false)"
        ).fetchall()
        want |= {(collection, r[0]) for r in rows}
    got = jobs.quarantine_bad_documents(spark, folder).collect()
    assert {(r.collection, r._id) for r in got} == want
    assert len(got) == len(want) and all(r.reasons for r in got)
    summary = jobs.reject_reasons_summary(spark, folder).collect()
    assert sum(r.versions for r in summary) == sum(len(r.reasons) for r in got)


def test_refresh_marts_publishes_both_marts(spark, folder):
    con = duck(folder)
    got = defaultdict(list)
    for r in jobs.refresh_marts(spark, folder).collect():
        got[r.mart].append(json.loads(r.row))
    users = {u: (n, pages) for u, n, _avg, pages in con.sql(sql.USER_ACTIVITY_SQL).fetchall()}
    assert {r["user_id"]: (r["total_sessions"], r["total_pages_viewed"]) for r in got["user_activity"]} == users
    tickets = {(s, i): n for s, i, n, _avg in con.sql(sql.SUPPORT_EFFICIENCY_SQL).fetchall()}
    assert {(r["status"], r["issue_type"]): r["ticket_count"] for r in got["support_efficiency"]} == tickets


def test_replicate_all_reports_every_target(spark, folder):
    con = duck(folder)
    want = {t: (m, n) for t, m, n in con.sql(sql.HIGH_WATER_MARKS_SQL).fetchall()}
    got = {r.table_name: (r.high_water_mark, r.row_count) for r in jobs.replicate_all(spark, folder).collect()}
    assert got == want


def test_arrival_lag_counts(spark, folder):
    con = duck(folder)
    got = {r.collection: r for r in jobs.arrival_lag_by_collection(spark, folder).collect()}
    for _target, (collection, *_rest) in sql._TABLES.items():
        n, late, worst = con.sql(
            f"""SELECT count(*), count(*) FILTER (WHERE lag > 86400), max(lag) FROM (
                    SELECT CAST(('0x' || substr(_id, 1, 8)) AS BIGINT) - CAST(floor(epoch(last_modified)) AS BIGINT) AS lag
                    FROM {collection} WHERE last_modified IS NOT NULL)"""
        ).fetchall()[0]
        r = got[collection]
        assert (r.documents, r.late_over_a_day, r.max_lag_seconds) == (n, late, worst)
