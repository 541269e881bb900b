"""Properties of the sync over the real tables: split runs equal one run,
keys stay unique, rows read equal accepted plus rejected, and a failed
publish leaves the previous version readable."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import jobs, marts, specs
from tidemark.plans import replication as rep
from tidemark.session import work_dir
from tidemark.sinks.versioned import VersionedTable


@pytest.mark.parametrize("spec", [specs.USER_SESSIONS, specs.PRODUCT_PRICES, specs.SUPPORT_TICKETS],
                         ids=lambda s: s.target)
def test_syncs_split_by_time_equal_one_full_sync(spark, data_root, spec):
    docs = jobs.read_source(spark, f"{data_root}/odd", spec)
    table = VersionedTable(spark, work_dir(spark, "split"))
    for cut in (dt.datetime(2026, 4, 1), dt.datetime(2026, 9, 1), None):
        part = docs if cut is None else docs.where(F.col(spec.cursor) <= F.lit(cut).cast("timestamp_ntz"))
        rep.sync_collection(part, spec, table)
    got = rep.read_target(table, spec)
    want = rep.first_sync_rows(docs, spec)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.groupBy(spec.key).count().where("count > 1").count() == 0
    assert table.head().row_count == got.count()
    total = docs.where(F.col(spec.cursor).isNotNull()).count()
    rejects = rep.read_rejects(table).count()
    accepted = rep.accepted(rep.checked(docs, spec)).count()
    assert accepted + rejects == total


def test_failed_mart_refresh_keeps_previous_version(spark, data_root):
    source = f"{data_root}/sf0.01"
    table = VersionedTable(spark, work_dir(spark, "marts"))
    sessions = jobs.synced(spark, source, specs.USER_SESSIONS)
    tickets = jobs.synced(spark, source, specs.SUPPORT_TICKETS)
    marts.refresh_marts(sessions, tickets, table)
    before = marts.read_mart(table, "user_activity").count()
    broken = tickets.withColumn("created_at", F.raise_error(F.lit("stopped")).cast("timestamp_ntz"))
    with pytest.raises(Exception):
        marts.refresh_marts(sessions.limit(3), broken, table)
    assert table.head().version == 1
    assert marts.read_mart(table, "user_activity").count() == before
