"""Sample-document generator: reproducible, partition independent, in range
and accepted by the syncs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import generate, specs
from tidemark.plans import replication as rep

AS_OF = dt.datetime(2026, 6, 15, 12)


@pytest.mark.parametrize("spec", specs.ALL_SPECS, ids=lambda s: s.collection)
def test_output_does_not_depend_on_partitioning(spark, spec):
    one = generate.generate(spark, spec.collection, 300, seed=7, as_of=AS_OF, partitions=1)
    many = generate.generate(spark, spec.collection, 300, seed=7, as_of=AS_OF, partitions=7)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    assert one.schema.simpleString() == spec.source_schema.simpleString()


@pytest.mark.parametrize("spec", specs.ALL_SPECS, ids=lambda s: s.collection)
def test_every_generated_document_is_accepted(spark, spec):
    docs = generate.generate(spark, spec.collection, 500, seed=3, as_of=AS_OF)
    assert rep.first_sync_rejects(docs, spec).count() == 0
    assert rep.first_sync_rows(docs, spec).count() == 500


def test_value_ranges(spark):
    s = generate.generate(spark, "user_session_docs", 2000, as_of=AS_OF)
    minutes = F.timestamp_diff("MINUTE", "start_time", "end_time")
    row = s.agg(
        F.min(minutes), F.max(minutes), F.min(F.size("pages_visited")), F.max(F.size("pages_visited")),
        F.min(F.size("actions")), F.max(F.size("actions")), F.min("start_time"), F.max("start_time"),
    ).first()
    assert (row[0], row[1]) == (1, 120) and (row[2], row[3]) == (1, 10) and (row[4], row[5]) == (1, 5)
    assert dt.datetime(2026, 1, 1) <= row[6] and row[7] < AS_OF
    p = generate.generate(spark, "price_history_docs", 2000, as_of=AS_OF)
    last = F.element_at("price_changes", -1)["price"]
    assert p.where(F.col("current_price") != last).count() == 0
    assert p.where((F.size("price_changes") < 1) | (F.size("price_changes") > 5)).count() == 0
    r = generate.generate(spark, "review_docs", 2000, as_of=AS_OF)
    assert {x[0] for x in r.select(F.size("flags")).distinct().collect()} == {0, 1, 2}
    assert r.where(F.length("review_text") > 200).count() == 0
    q = generate.generate(spark, "search_docs", 2000, as_of=AS_OF)
    assert q.where(F.col("query_text").endswith(".")).count() == 0
    assert q.where(F.col("timestamp") < F.lit("2026-06-01").cast("timestamp_ntz")).count() == 0
