"""Targets stay whole over any sequence of syncs, streams and readers."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tidemark.functions.ids import canonical_uuid
from tidemark.plans import catalog, characters, jobs, specs
from tidemark.plans import replication as rep
from tidemark.plans.generate import generate
from tidemark.session import build_session, work_dir
from tidemark.sinks.versioned import VersionedTable, write_part
from tidemark.streaming import sync as stream_sync
from tidemark.streaming.topics import is_json_object

SPECS = [s for s in specs.ALL_SPECS if s.partition_month]


def as_rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("spec", SPECS, ids=lambda s: s.target)
def test_syncs_in_any_mix_equal_one_full_sync(spark, spec):
    docs = generate(spark, spec.collection, 60)
    # Three parts in time; the one between holds only documents without a key.
    part = F.abs(F.xxhash64("_id")) % 3
    at = F.make_dt_interval(part.cast("int"))
    docs = docs.withColumn(spec.cursor, (F.col(spec.cursor) + at).cast("timestamp_ntz")).withColumn("part", part).cache()
    docs = docs.withColumn(spec.key, F.when(F.col("part") != 1, F.col(spec.key)))
    table = VersionedTable(spark, work_dir(spark, "mixed"))
    for k in range(3):
        rep.sync_collection(docs.where(f"part <= {k}").drop("part"), spec, table)
        assert rep.read_target(table, spec).count() == table.head().row_count
    once = VersionedTable(spark, work_dir(spark, "once"))
    rep.sync_collection(docs.drop("part"), spec, once)
    assert as_rows(rep.read_target(table, spec)) == as_rows(rep.read_target(once, spec))
    assert rep.read_rejects(table).count() == rep.read_rejects(once).count() > 0
    shown = catalog.register_version(spark, f"whole_{spec.target}", table, spec)
    assert shown.columns == spec.target_columns and as_rows(shown) == as_rows(rep.read_target(table, spec))
    # Reading a trailing interval again finds nothing new and publishes nothing.
    assert not rep.sync_collection(docs.drop("part"), spec, table, lookback=dt.timedelta(days=30)).published


def test_new_checkpoint_adds_documents_and_replays_change_nothing(spark):
    spec = specs.EVENT_LOGS
    docs = generate(spark, spec.collection, 20).cache()
    table = VersionedTable(spark, work_dir(spark, "streams"))
    half = F.abs(F.xxhash64("_id")) % 2 == 0
    stream_sync.merge_batch(docs.where(half), 0, spec, table, stream="one")
    stream_sync.merge_batch(docs.where(~half), 0, spec, table, stream="two")
    assert table.read("target", spec.target_ddl).count() == 20
    version = table.head().version
    for stream in ("one", "two"):
        stream_sync.merge_batch(docs, 0, spec, table, stream=stream)
    assert table.head().version == version


def test_session_keeps_the_submitted_settings(spark):
    before = (spark.sparkContext.master, spark.conf.get("spark.sql.shuffle.partitions"))
    same = build_session()
    assert (same.sparkContext.master, same.conf.get("spark.sql.shuffle.partitions")) == before


def test_ids_end_where_their_digits_end(spark):
    text = "aaaaaaaa-aaaa-4aaa-8aaa-aaaaaaaaaaaa"
    rows = spark.createDataFrame([(text,), (text + "\n",)], "id string").select(canonical_uuid(F.col("id")))
    assert [r[0] for r in rows.collect()] == [text, None]


def test_json_objects_are_whole(spark):
    good = ['{"a": 1}', ' {"Teams": "x, [y] {z}"} ', "{}"]
    bad = ["{'a': 1}", '{"a": 1} junk', '{"a": 1}] x', '{"a": 1}} x', '{"a": 1}, {"b": 2}', '{"a": 1} {"b": 2}', "[1]", "1", "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", is_json_object(F.col("t")).alias("ok"))
    assert [r.t for r in rows.collect() if r.ok] == good


def test_csv_text_stays_text(spark):
    path = work_dir(spark, "csv")
    lines = ["007,1,true,5,u,i,g,m,52,1.5,c", "8,2,false,6,u,i,g,m,0052,2,c"]
    spark.createDataFrame([(line,) for line in lines], "v string").coalesce(1).write.text(path)
    rows = characters.scan_inferred(spark, path).collect()
    assert [(r.id, r.Name, r.Teams) for r in rows] == [(7, "true", "52"), (8, "false", "0052")]


@pytest.mark.parametrize("collection", [s.collection for s in specs.ALL_SPECS])
def test_documents_of_a_year_s_first_instant(spark, collection):
    assert generate(spark, collection, 3, as_of=dt.datetime(2026, 1, 1)).count() == 3


def test_replicate_all_with_empty_collections(spark):
    folder = work_dir(spark, "empty")
    for spec in specs.ALL_SPECS:
        rows = 0 if spec.target == "user_recommendations" else 5
        generate(spark, spec.collection, 5).limit(rows).write.parquet(f"{folder}/{spec.collection}.parquet")
    found = {r.table_name: r.row_count for r in jobs.replicate_all(spark, folder).collect()}
    assert found.pop("user_recommendations") == 0 and set(found.values()) == {5}


def test_parts_are_compressed_with_zstd(spark):
    """Ids in hexadecimal text take well under one byte for each character."""
    folder = work_dir(spark, "compressed")
    write_part(spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("id")).coalesce(1), folder)
    assert sum(os.path.getsize(f) for f in glob.glob(f"{folder.removeprefix('file:')}/*.parquet")) < 0.7 * 20_000 * 32
