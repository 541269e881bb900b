"""Pruning removes what no kept version uses, and nothing else."""

import glob

from pyspark.sql import functions as F

from tidemark.plans import jobs, specs
from tidemark.plans import replication as rep
from tidemark.plans.generate import generate
from tidemark.session import work_dir
from tidemark.sinks.versioned import VersionedTable


def test_kept_versions_stay_whole_and_the_rest_goes(spark):
    spec = specs.MODERATION_QUEUE
    docs = generate(spark, spec.collection, 40).cache()
    table = VersionedTable(spark, work_dir(spark, "pruned"))
    states = []
    for k in range(4):
        later = docs.withColumn(spec.cursor, (F.col(spec.cursor) + F.make_dt_interval(F.lit(k))).cast("timestamp_ntz"))
        rep.sync_collection(later.where(F.abs(F.xxhash64("_id")) % 4 <= k), spec, table)
        states.append(table.head())
    before = [sorted(map(str, table.read("target", spec.target_ddl, at=s).collect())) for s in states[-2:]]
    table.prune(states[-2:])
    assert [sorted(map(str, table.read("target", spec.target_ddl, at=s).collect())) for s in states[-2:]] == before
    root = table.root.removeprefix("file:")
    used = {f.removeprefix("file:") for s in states[-2:] for part in ("target", "rejects") for f in s.part_paths(part)}
    left = glob.glob(f"{root}/v*/**/*.parquet", recursive=True)
    assert left and all(any(file.startswith(f"{folder}/") for folder in used) for file in left)


def test_states_after_daily_review_syncs(spark, sf001):
    rows = sorted(jobs.prune_old_versions(spark, sf001).collect())
    assert [r.run_at.isoformat() for r in rows] == ["2026-12-30T00:00:00", "2026-12-31T00:00:00", "2027-01-01T00:00:00"]
    assert 0 < rows[0].row_count <= rows[1].row_count <= rows[2].row_count
    assert rows[0].high_water_mark <= rows[1].high_water_mark <= rows[2].high_water_mark
