"""Erased rows must not come back, nor stay in older states."""

import datetime as dt

import pyarrow.dataset as ds

from tidemark.plans import erasure, jobs, specs
from tidemark.plans import replication as rep
from tidemark.session import work_dir
from tidemark.sinks.versioned import VersionedTable


def test_a_later_sync_restores_nothing_and_no_file_keeps_erased_rows(spark, data_root):
    source, spec = f"{data_root}/sf0.001", specs.USER_SESSIONS
    table = VersionedTable(spark, work_dir(spark, "erasure-test"))
    docs = jobs.read_source(spark, source, spec)
    rep.sync_collection(docs, spec, table)
    latest = erasure.latest_requests(spark.read.parquet(f"{source}/erasure_requests.parquet"))
    figures, _ = erasure.erase(docs, spec, table, latest)
    assert figures["erased"] > 0
    left = rep.read_target(table, spec)
    assert left.count() == figures["rows_before"] - figures["erased"] == table.head().row_count
    held = {r.session_id for r in left.collect()}

    rep.sync_collection(erasure.without_erased(docs, latest), spec, table, lookback=dt.timedelta(days=400))
    assert {r.session_id for r in rep.read_target(table, spec).collect()} == held
    until = {r.erased_user: r.erased_at for r in latest.collect()}
    table.prune([])
    for row in ds.dataset([f for f in ds.dataset(table.root.removeprefix("file:"), format="parquet").files if "_log" not in f], format="parquet").to_table(columns=["user_id", "last_modified"]).to_pylist():
        assert row["user_id"] is None or row["user_id"] not in until or row["last_modified"] > until[row["user_id"]]
