"""A corrected target must equal the export, without a rewrite of all of it."""

from pyspark.sql import functions as F

from tidemark.plans import jobs, reconciliation, specs
from tidemark.plans import replication as rep
from tidemark.session import table_path, work_dir
from tidemark.sinks.versioned import VersionedTable, write_part


def test_a_second_comparison_finds_nothing(spark, data_root):
    source, spec = f"{data_root}/sf0.01", specs.MODERATION_QUEUE
    export = rep.read_collection(spark, table_path(source, jobs.REVIEW_EXPORT), spec)
    table = VersionedTable(spark, work_dir(spark, "reconcile-test"))
    rep.sync_collection(jobs.read_source(spark, source, spec), spec, table)
    target = lambda: rep.read_target(table, spec)
    for again in (False, True):
        path = work_dir(spark, "differences")
        write_part(reconciliation.differences(target(), export, spec), path)
        found = spark.read.parquet(path)
        kinds = {r.difference for r in found.select("difference").distinct().collect()}
        assert kinds == (set() if again else {"deleted", "missing", "changed"})
        reconciliation.apply_differences(found, spec, table)
    assert table.head().row_count == target().count()
    assert rep.first_sync_rows(export, spec).exceptAll(target()).isEmpty()


def test_only_ranges_with_differences_are_compared(spark):
    rows = spark.range(2000).select(F.md5(F.col("id").cast("string")).alias("k"), "id")
    other = rows.withColumn("id", F.when(F.col("id") == 7, -1).otherwise(F.col("id"))).where("id <> 9")
    expected = {r.k[:3] for r in rows.where("id in (7, 9)").collect()}
    assert set(reconciliation.differing_ranges(rows, other, "k")) == expected
    assert reconciliation.differing_ranges(rows, rows, "k") == []
