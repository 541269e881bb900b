"""Incremental activity figures against full recomputation."""

import datetime as dt

from pyspark.sql import functions as F

from compare import duck, rows_of_spark
from tidemark.plans import activity, jobs, marts, specs
from tidemark.plans import duckdb_sql as sql
from tidemark.plans import replication as rep
from tidemark.session import work_dir
from tidemark.sinks.keyed import create_database, read_keyed_table
from tidemark.sinks.versioned import VersionedTable


def by_user(df):
    return {r.user_id: (r.total_sessions, r.avg_session_duration, r.total_pages_viewed) for r in df.collect()}


def test_every_run_publishes_exactly_what_changed(spark, data_root):
    root = work_dir(spark, "activity-test")
    table = VersionedTable(spark, f"{root}/sessions")
    mart = activity.MartChanges(spark, f"{create_database(spark, f'activity_test_{root[-12:]}', root + '/tables')}.m")
    docs = jobs.read_source(spark, f"{data_root}/sf0.001", specs.USER_SESSIONS)
    before = {}
    for run_at in jobs.monthly_run_times()[:12:4]:
        jobs.replay_syncs(docs, specs.USER_SESSIONS, table, [run_at], lookback=dt.timedelta(days=30))
        for _ in range(2):  # a repeated run publishes nothing more
            mart.update(table, run_at)
        after = by_user(marts.user_activity(rep.read_target(table, specs.USER_SESSIONS)))
        assert by_user(mart.mart()) == after
        changed = [r for r in mart.changes().collect() if r.run_at == run_at]
        expected = {u: ("added" if u not in before else "changed" if u in after else "removed", *after.get(u, (None,) * 3)) for u in before.keys() | after.keys() if before.get(u) != after.get(u)}
        assert {r.user_id: tuple(r)[2:] for r in changed} == expected and len(changed) == len(expected)
        before = after


def test_a_user_who_loses_all_sessions_is_removed(spark):
    root = work_dir(spark, "activity-removed")
    table = VersionedTable(spark, f"{root}/sessions")
    mart = activity.MartChanges(spark, f"{create_database(spark, f'activity_gone_{root[-12:]}', root + '/tables')}.m")
    at = dt.datetime(2026, 1, 1)
    ids = [f"{k:032x}" for k in range(3)]
    for run, owner in enumerate((ids[1], ids[2])):  # the session passes to another user
        later = at + dt.timedelta(hours=run)
        row = (f"{run:024x}", ids[0], owner, at, later, ["/a"], "x", ["go"], later)
        docs = spark.createDataFrame([row], "_id string, session_id string, user_id string, start_time timestamp_ntz, end_time timestamp_ntz, pages_visited array<string>, device string, actions array<string>, last_modified timestamp_ntz")
        rep.sync_collection(docs, specs.USER_SESSIONS, table)
        mart.update(table, later)
    found = [(r.change, r.user_id[-1], r.total_sessions) for r in mart.changes().orderBy("run_at", "user_id").collect()]
    assert found == [("added", "1", 1), ("removed", "1", None), ("added", "2", 1)]
    assert list(by_user(mart.mart())) == [r for r in by_user(mart.mart()) if r.endswith("2")]


def test_rolling_users_are_within_five_percent(spark, data_root):
    source = f"{data_root}/sf0.01"
    exact = f"""WITH s AS (SELECT DISTINCT user_id, start_time::DATE AS day FROM ({sql.SYNC_USER_SESSIONS_SQL})),
        d AS (SELECT DISTINCT (day + n::INT)::DATE AS day FROM s, range(28) r(n) WHERE day + n::INT <= (SELECT max(day) FROM s))
        SELECT d.day, count(DISTINCT user_id) FILTER (s.day > d.day - 7), count(DISTINCT user_id)
        FROM d JOIN s ON s.day BETWEEN d.day - 27 AND d.day GROUP BY d.day"""
    wanted = {day: counts for day, *counts in duck(source).sql(exact).fetchall()}
    _, found = rows_of_spark(jobs.rolling_active_users(spark, source).withColumn("day", F.col("day").cast("string")))
    assert {str(day) for day in wanted} == {day for day, *_ in found}
    wanted = {str(day): counts for day, counts in wanted.items()}
    for day, *estimates in found:
        for (_, estimate), count in zip(estimates, wanted[day]):
            assert abs(estimate - count) <= 0.05 * count


def test_a_later_run_replaces_the_days_it_has(spark):
    root = work_dir(spark, "days-test")
    name = f"{create_database(spark, f'days_test_{root[-12:]}', root)}.d"
    activity.create_day_summaries(spark, name)
    rows = [("a", dt.datetime(2026, 1, 1)), ("b", dt.datetime(2026, 1, 1, 5)), ("a", dt.datetime(2026, 1, 9))]
    sessions = spark.createDataFrame(rows, "user_id string, start_time timestamp_ntz")
    activity.summarise_days(sessions, name, run=1)
    activity.summarise_days(sessions.where("user_id = 'b'"), name, run=2)
    found = activity.active_users(read_keyed_table(spark, name)).orderBy("day").collect()
    assert [(r.active_7d, r.active_28d) for r in found] == [(1, 1)] * 7 + [(0, 1), (1, 2)]
