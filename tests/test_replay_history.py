"""The month-end replay history: twelve runs per mode, marks never move
back, and the last strict run's target matches the replay job."""

from pyspark.sql import functions as F

from compare import assert_same, duck
from tidemark.plans import duckdb_sql as sql
from tidemark.plans import jobs, replication


def test_history_shape_and_marks(spark, data_root):
    source = f"{data_root}/odd"
    history = jobs.sync_run_history(spark, source).orderBy("mode", "run_at").collect()
    assert len(history) == 24
    for mode in ("strict", "lookback_30d"):
        runs = [r for r in history if r.mode == mode]
        assert len(runs) == 12
        marks = [r.high_water_mark for r in runs if r.high_water_mark is not None]
        assert marks == sorted(marks)
        assert all(r.accepted + r.rejected == r.documents_read for r in runs)
    strict_last = [r for r in history if r.mode == "strict"][-1]
    replayed = jobs.sessions_after_monthly_syncs(spark, source)
    assert replayed.agg(F.max("last_modified")).first()[0] == strict_last.high_water_mark


def test_lookback_is_the_same_for_large_intervals(spark, data_root, monkeypatch):
    source = f"{data_root}/sf0.001"
    monkeypatch.setattr(replication, "BROADCAST_KEY_LIMIT", 0)
    assert_same(jobs.sync_with_lookback(spark, source), duck(source), sql.SYNC_WITH_LOOKBACK_SQL)
