"""Physical plans: the mark reaches the Parquet scan, the newest-version
pick is a partial top-1 before the shuffle, columns are pruned, and no job
evaluates Python per row."""

import datetime as dt
import io
import contextlib

import pytest
from pyspark.sql import functions as F

from tidemark.functions import arrived_before, ntz_literal
from tidemark.functions.timestamps import epoch_seconds
from tidemark.operators import latest_per_key, newer_than, upsert
from tidemark.operators.merge import BROADCAST_KEY_LIMIT
from tidemark.plans import characters, jobs, specs
from tidemark.plans import replication as rep
from tidemark.plans.generate import generate
from tidemark.session import work_dir
from tidemark.sinks.versioned import VersionedTable, write_part


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_mark_is_pushed_into_the_scan(spark, sf001):
    docs = jobs.read_source(spark, sf001, specs.USER_SESSIONS)
    delta = newer_than(docs, dt.datetime(2026, 6, 1))
    text = plan_text(rep.checked(delta, specs.USER_SESSIONS))
    assert "PushedFilters: [IsNotNull(last_modified), GreaterThan(last_modified,2026-06-01T00:00)]" in text


def test_arrival_is_pushed_into_the_scan(spark, tmp_path):
    """Ids of documents that arrived a second before, at and after the moment, in both cases of letters."""
    moment = dt.datetime(2026, 4, 14, 13, 20, 26)
    seconds = epoch_seconds(moment)
    ids = [f"{seconds + d:08x}" + "0" * 16 for d in (-1, 0, 1)]
    spark.createDataFrame([(i,) for i in [*ids, *map(str.upper, ids), None]], "_id string").write.parquet(f"{tmp_path}/ids")
    seen = spark.read.parquet(f"{tmp_path}/ids").where(arrived_before(F.col("_id"), moment))
    assert sorted(r["_id"] for r in seen.collect()) == sorted([ids[0], ids[0].upper()])
    assert f"LessThan(_id,{seconds:08x})" in plan_text(seen)


def test_newest_version_is_a_partial_top_one_before_the_shuffle(spark, sf001):
    docs = jobs.read_source(spark, sf001, specs.USER_SESSIONS)
    text = plan_text(rep.first_sync_rows(docs, specs.USER_SESSIONS), mode="simple")
    exchange = text.index("Exchange hashpartitioning(session_id")
    assert text.count("Exchange hashpartitioning(session_id") == 1
    assert text.index("Final") < exchange < text.index("Partial")


def test_reports_prune_columns(spark, sf001):
    text = plan_text(characters.gender_distribution(spark, sf001))
    assert "ReadSchema: struct<Gender:string>" in text


@pytest.mark.parametrize(
    "job",
    [
        jobs.user_activity,
        jobs.support_efficiency,
        jobs.top_visited_pages,
        jobs.heavy_hitter_ips,
        jobs.product_recommendation_counts,
        jobs.price_stats_by_currency,
        jobs.searches_per_user,
        jobs.collection_counts,
        jobs.moderation_constraint_violations,
    ],
)
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_validation_stays_in_whole_stage_codegen(spark, sf001):
    docs = jobs.read_source(spark, sf001, specs.USER_SESSIONS)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(rep.checked(docs, specs.USER_SESSIONS))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "* Project" in text


def test_hot_user_is_aggregated_partially(spark, sf001):
    text = plan_text(jobs.user_activity(spark, sf001))
    assert "partial_count" in text and "partial_sum" in text


def test_newest_merge_never_windows_the_target(spark, sf001):
    from tidemark.operators import merge_newest

    target = spark.read.parquet(f"{sf001}/user_session_docs.parquet").select("session_id", "last_modified", "device")
    delta = target.limit(10)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(merge_newest(target, delta, ["session_id"], "last_modified", delta_rows=10), mode="simple")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in text and "LeftSemi" in text and "LeftAnti" in text
    assert "Window" not in text


def test_keys_of_a_large_delta_do_not_pass_through_the_driver(spark):
    from tidemark.operators import upsert

    target = spark.range(0, 60_000).selectExpr("id", "'old' AS state")
    delta = spark.range(30_000, 90_000).selectExpr("id", "'new' AS state")
    merged = upsert(target, delta, ["id"], delta_rows=60_000)
    counts = {r.state: r["count"] for r in merged.groupBy("state").count().collect()}
    assert counts == {"old": 30_000, "new": 60_000}
    assert "Broadcast" not in plan_text(merged, mode="simple")


def test_large_delta_is_ordered_once(spark):
    """Only the rows that go into the target are ordered by version; its keys are taken as they are."""
    valid = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "k string, t int")
    target = spark.createDataFrame([("a", 0), ("c", 0)], "k string, t int")
    delta = latest_per_key(valid, ["k"], [F.desc("t")])
    merged = upsert(target, delta, ["k"], delta_rows=BROADCAST_KEY_LIMIT + 1, keys_from=valid)
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1
    assert sorted(map(tuple, merged.collect())) == [("a", 2), ("b", 1), ("c", 0)]


def test_large_sync_broadcasts_nothing(spark, monkeypatch):
    """Neither the keys of a large run's documents nor those of its few rejects pass through the driver."""
    spec = specs.USER_SESSIONS
    docs = generate(spark, spec.collection, BROADCAST_KEY_LIMIT + 5_000)
    number = F.abs(F.xxhash64("_id")) % 100
    docs = docs.withColumn("user_id", F.when(number > 0, F.col("user_id"))).cache()  # made-up faults
    table = VersionedTable(spark, work_dir(spark, "large_sync"))
    later = docs.withColumn(spec.cursor, (F.col(spec.cursor) + F.expr("INTERVAL 400 DAYS")).cast("timestamp_ntz"))
    rep.sync_collection(docs, spec, table)
    plans = {}

    def recorded(df, path, **options):
        plans[path.rsplit("/", 1)[1]] = plan_text(df, mode="simple")
        write_part(df, path, **options)

    monkeypatch.setattr(rep, "write_part", recorded)
    result = rep.sync_collection(later, spec, table)
    assert result.accepted > BROADCAST_KEY_LIMIT and 0 < result.rejected < 5_000
    assert rep.read_rejects(table).count() == result.rejected
    assert set(plans) == {"delta", "target", "rejects"}
    assert not [part for part, plan in plans.items() if "Broadcast" in plan]


def test_interval_read_again_is_compared_with_that_interval_alone(spark, monkeypatch):
    spec = specs.USER_SESSIONS
    day = F.make_dt_interval(F.abs(F.xxhash64("_id") % 300).cast("int"))
    docs = generate(spark, spec.collection, 500).withColumn(spec.cursor, ntz_literal("2026-01-01") + day).cache()
    table = VersionedTable(spark, work_dir(spark, "interval"))
    rep.sync_collection(docs.where(F.col(spec.cursor) < ntz_literal("2026-06-01")), spec, table)
    bound = table.head().high_water_mark - dt.timedelta(days=30)
    plans = {}

    def recorded(df, path, **options):
        plans[path.rsplit("/", 1)[1]] = plan_text(df)
        write_part(df, path, **options)

    monkeypatch.setattr(rep, "write_part", recorded)
    rep.sync_collection(docs, spec, table, lookback=dt.timedelta(days=30))
    assert f"GreaterThan(last_modified,{bound.isoformat(timespec='minutes')})" in plans["changed"]
    whole = rep.first_sync_rows(docs, spec)
    assert sorted(map(str, rep.read_target(table, spec).collect())) == sorted(map(str, whole.collect()))


def test_targets_are_compared_without_a_broadcast(spark, data_root):
    missed = jobs.late_arrivals_missed(spark, f"{data_root}/sf0.001")
    missed.collect()
    final = plan_text(missed, mode="simple").split("Initial Plan")[0]
    assert final.count("SortMergeJoin") == 2 and "Broadcast" not in final
