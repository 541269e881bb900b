"""Typed catalog tables and publishing a version under a table name."""

import datetime as dt

from tidemark.plans import catalog, specs
from tidemark.plans import replication as rep
from tidemark.session import work_dir
from tidemark.sinks.versioned import VersionedTable
from tidemark.sources.documents import USER_SESSION_DOCS


def test_create_typed_tables(spark):
    root = work_dir(spark, "warehouse")
    names = catalog.create_typed_tables(spark, "replica_test", root)
    assert len(names) == 7
    for spec, name in zip(specs.ALL_SPECS, names):
        table = spark.table(name)
        assert table.count() == 0
        assert table.columns == spec.target_columns
    assert dict(spark.table("replica_test.product_price_history").dtypes)["current_price"] == "decimal(10,2)"


def test_register_version_switches_readers(spark):
    sid = "aaaaaaaa-aaaa-4aaa-8aaa-{:012x}"
    uid = "bbbbbbbb-bbbb-4bbb-8bbb-bbbbbbbbbbbb"

    def doc(i, lm):
        start = dt.datetime(2026, 1, 1, 9)
        return (f"{i:024x}", sid.format(i), uid, start, start + dt.timedelta(minutes=5), ["/a"], "d", ["x"], lm)

    table = VersionedTable(spark, work_dir(spark, "registered"))
    first = spark.createDataFrame([doc(1, dt.datetime(2026, 1, 1, 10))], USER_SESSION_DOCS)
    rep.sync_collection(first, specs.USER_SESSIONS, table)
    assert catalog.register_version(spark, "sessions_current", table, specs.USER_SESSIONS).count() == 1
    second = spark.createDataFrame([doc(2, dt.datetime(2026, 1, 1, 11))], USER_SESSION_DOCS)
    rep.sync_collection(second, specs.USER_SESSIONS, table)
    assert spark.table("sessions_current").count() == 1
    assert catalog.register_version(spark, "sessions_current", table, specs.USER_SESSIONS).count() == 2
