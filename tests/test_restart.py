"""Restarts: a stream resumes from its checkpoint without losing or
repeating a batch, and a replayed batch id is not applied twice."""

from pyspark.sql import functions as F

from tidemark.plans import specs
from tidemark.plans import replication as rep
from tidemark.session import work_dir
from tidemark.sinks.versioned import VersionedTable
from tidemark.streaming import sync as stream_sync


def test_stream_resumes_after_stop_and_new_files(spark, data_root):
    spec = specs.EVENT_LOGS
    docs = spark.read.schema(spec.source_schema).parquet(f"{data_root}/odd/{spec.collection}.parquet")
    folder = work_dir(spark, "arriving")
    first, second = docs.randomSplit([0.5, 0.5], seed=11)
    first.repartition(2, "_id").write.parquet(folder)
    root = work_dir(spark, "resume")
    table = VersionedTable(spark, f"{root}/table")

    def run():
        stream = spark.readStream.schema(spec.source_schema).option("maxFilesPerTrigger", "1").parquet(folder)
        return stream_sync.stream_sync(spark, stream, spec, VersionedTable(spark, table.root), f"{root}/cp")

    partial = run()
    assert partial.exceptAll(rep.first_sync_rows(first, spec)).count() == 0
    second.repartition(3, "_id").write.mode("append").parquet(folder)
    final = run()
    want = rep.first_sync_rows(docs, spec)
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0
    assert rep.read_rejects(VersionedTable(spark, table.root)).count() == rep.first_sync_rejects(docs, spec).count()


def test_replayed_batch_is_skipped(spark, data_root):
    spec = specs.EVENT_LOGS
    docs = spark.read.schema(spec.source_schema).parquet(f"{data_root}/sf0.01/{spec.collection}.parquet")
    table = VersionedTable(spark, work_dir(spark, "replay"))
    batch = docs.where(F.col("last_modified") < F.lit("2026-07-01").cast("timestamp_ntz"))
    stream_sync.merge_batch(batch, 0, spec, table)
    stream_sync.merge_batch(batch, 0, spec, VersionedTable(spark, table.root))
    assert VersionedTable(spark, table.root).history().count() == 1
