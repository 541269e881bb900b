"""Targets without an event month lie in buckets of their keys: a sync rewrites
only the buckets that its keys fall into."""

import datetime as dt

from tidemark.plans import replication as rep
from tidemark.plans import specs
from tidemark.session import work_dir
from tidemark.sinks.versioned import VersionedTable
from tidemark.sources.documents import PRICE_HISTORY_DOCS
from tidemark.streaming.sync import merge_batch

DAY = dt.datetime(2026, 3, 1)


def price(n, amount, days=0, store=None):
    return (store or f"{n:024x}", f"aaaaaaaa-aaaa-4aaa-8aaa-{n:012x}", [], amount, "USD", DAY + dt.timedelta(days))


def test_only_touched_buckets_are_rewritten(spark):
    spec, table = specs.PRODUCT_PRICES, VersionedTable(spark, work_dir(spark, "buckets"))
    first = [price(n, float(n)) for n in range(200)]
    rep.sync_collection(spark.createDataFrame(first, PRICE_HISTORY_DOCS), spec, table)
    before = table.head().partitions("target")
    assert len(before) == spec.key_buckets

    second = [price(7, 70.5, 1, "f" * 24), price(500, 5.0, 1)]
    rep.sync_collection(spark.createDataFrame(first + second, PRICE_HISTORY_DOCS), spec, table)
    after = table.head().partitions("target")
    assert 1 <= sum(before[b] != after[b] for b in before) <= 2
    rows = {int(r.product_id[-12:], 16): float(r.current_price) for r in rep.read_target(table, spec).collect()}
    assert rows == {n: float(n) for n in range(200)} | {7: 70.5, 500: 5.0}
    assert table.head().row_count == 201


def test_a_batch_without_rejects_keeps_their_folder(spark):
    spec, table = specs.PRODUCT_PRICES, VersionedTable(spark, work_dir(spark, "buckets"))
    merge_batch(spark.createDataFrame([price(1, 1.0), price(2, None)], PRICE_HISTORY_DOCS), 0, spec, table)
    rejects = table.head().part_path("rejects")
    merge_batch(spark.createDataFrame([price(3, 3.0)], PRICE_HISTORY_DOCS), 1, spec, table)
    assert table.head().part_path("rejects") == rejects
    assert rep.read_rejects(table).count() == 1 and rep.read_target(table, spec).count() == 2
