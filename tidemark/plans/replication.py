"""Incremental replication of document collections into typed tables.

One sync brings one target up to date with one collection:

1. read the target's high-water mark from its commit log (no table scan);
2. scan the collection for documents strictly newer than the mark (the
   predicate reaches the Parquet scan);
3. project to target columns and evaluate every rule in the same pass;
4. stage the checked delta once, so the target and the rejects are written
   from one computation;
5. keep the newest valid version per key (partial top-1 before the shuffle);
6. upsert into the previous version and publish target and rejects together.

A rerun with no new documents writes nothing.  Validation runs before the
newest-version pick, so a rejected newer version never hides a valid older
one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import latest_per_key, newer_than, reasons, upsert, violations
from tidemark.operators.layout import spread
from tidemark.plans.specs import TableSpec
from tidemark.operators.merge import BROADCAST_KEY_LIMIT, sized_for_join
from tidemark.sinks.versioned import Version, VersionedTable, write_part
from tidemark.sources.documents import read_documents

REJECT_SCHEMA = "collection string, _id string, last_modified timestamp_ntz, reasons array<string>"
REJECT_KEYS = ["collection", "_id"]


class ConstraintViolation(Exception):
    """Raised by a strict sync when the delta holds rows that break rules."""


def read_collection(
    spark: SparkSession, path: str, spec: TableSpec, fmt: str = "parquet", options=None
) -> DataFrame:
    return read_documents(spark, path, spec.source_schema, fmt, options)


def checked(docs: DataFrame, spec: TableSpec) -> DataFrame:
    """Candidates (non-null cursor) as target columns plus ``_id`` and a
    ``_reasons`` array naming every broken rule."""
    return judged(spread(docs, "_id"), spec)


def judged(docs: DataFrame, spec: TableSpec) -> DataFrame:
    """As :func:`checked`, where the rows lie; also for a stream."""
    candidates = docs.where(F.col(spec.cursor).isNotNull())
    return candidates.select(
        candidates["_id"],
        *spec.project(candidates),
        reasons(candidates, spec.rules).alias("_reasons"),
    )


def accepted(checked_df: DataFrame) -> DataFrame:
    return checked_df.where(F.size("_reasons") == 0).drop("_reasons")


def rejected(checked_df: DataFrame, spec: TableSpec) -> DataFrame:
    return checked_df.where(F.size("_reasons") > 0).select(
        F.lit(spec.collection).alias("collection"),
        "_id",
        F.col(spec.cursor).alias("last_modified"),
        F.col("_reasons").alias("reasons"),
    )


def newest(accepted_df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key: greatest cursor, ties to the greatest ``_id``."""
    return latest_per_key(accepted_df, [spec.key], [F.desc(spec.cursor), F.desc("_id")])


def first_sync_rows(docs: DataFrame, spec: TableSpec) -> DataFrame:
    """What a first full sync of ``docs`` into an empty target yields, as a
    lazy plan: nothing is written.  Reports over a target use it directly."""
    return newest(accepted(checked(docs, spec)), spec).select(*spec.target_columns)


def first_sync_rejects(docs: DataFrame, spec: TableSpec) -> DataFrame:
    """Every candidate row of ``docs`` that breaks a rule, with its reasons."""
    return rejected(checked(docs, spec), spec)


def rejected_keys(docs: DataFrame, spec: TableSpec) -> DataFrame:
    """``collection``, stored ``key`` and ``reasons`` of every candidate row of
    ``docs`` that breaks a rule."""
    candidates = docs.where(F.col(spec.cursor).isNotNull())
    broken = candidates.select(
        F.lit(spec.collection).alias("collection"), F.col(spec.key).alias("key"), reasons(candidates, spec.rules).alias("reasons")
    )
    return broken.where(F.size("reasons") > 0)


def constraint_violations(docs: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (candidate row, broken rule): ``_id, column, rule``."""
    candidates = docs.where(F.col(spec.cursor).isNotNull())
    return violations(candidates, spec.rules)


@dataclass(frozen=True)
class SyncResult:
    table: str
    version: int | None
    high_water_mark: dt.datetime | None
    candidates: int
    #: Valid documents; with ``rejected`` they add up to ``candidates``.
    accepted: int
    rejected: int
    published: bool
    #: Valid documents that could change the target: all of them, but for a
    #: trailing interval read again, which mostly holds what the target has.
    changed: int = 0


def sync_collection(
    docs: DataFrame,
    spec: TableSpec,
    table: VersionedTable,
    lookback: dt.timedelta | None = None,
    strict: bool = False,
) -> SyncResult:
    """Bring ``table`` up to date with ``docs``.

    Without ``lookback`` the sync takes documents strictly newer than the
    mark and their rows replace existing keys unconditionally.  With it,
    documents up to ``lookback`` before the mark are read again and each key
    keeps the newest row over target and delta, ties going to the delta.
    ``strict`` raises :class:`ConstraintViolation` before anything is
    published if any candidate breaks a rule.

    Counts and the new mark are gathered with observed metrics while the
    delta and the target are written, so they cost no extra pass.
    """
    spark = docs.sparkSession
    head = table.head()
    mark = head.high_water_mark if head else None

    version, path = table.begin(head)
    staged_path = f"{path}/delta"
    seen = Observation()
    delta = checked(newer_than(docs, mark, spec.cursor, lookback), spec)
    ok = F.size("_reasons") == 0
    observed = delta.observe(
        seen,
        F.count(F.lit(1)).alias("n"),
        F.count_if(ok).alias("ok"),
        F.max(F.when(ok, F.col(spec.cursor))).alias("mark"),
    )
    write_part(observed, staged_path)
    counts = seen.get
    n_rows, n_valid = counts["n"], counts["ok"]
    n_ok, n_bad = n_valid, n_rows - n_valid
    if strict and n_bad:
        raise ConstraintViolation(f"{spec.collection}: {n_bad} rows break table constraints")

    staged = spark.read.schema(delta.schema).parquet(staged_path)
    read_again = lookback is not None and head is not None and n_ok > 0
    if read_again:
        staged, n_ok = _without_known_rows(staged, spec, table, head, lookback, path, n_ok)
    previous_rejects = table.read("rejects", REJECT_SCHEMA, at=head)
    new_rejects = rejected(staged, spec)
    if n_ok == 0:
        unseen = n_bad and new_rejects.join(previous_rejects, REJECT_KEYS, "left_anti").limit(1).count()
        if not unseen:
            return SyncResult(spec.target, head.version if head else None, mark, n_rows, n_valid, n_bad, False)

    kept: dict[str, str] = {}
    new_mark = max([m for m in (mark, counts["mark"]) if m is not None], default=None)
    if n_ok or head is None:
        # Of a trailing interval only rows that replace what the target has are left.
        def merge(previous: DataFrame, best: DataFrame, valid: DataFrame) -> DataFrame:
            return upsert(previous, best, [spec.key], delta_rows=n_ok, keys_from=valid)

        target_parts, row_count = rewrite_touched_partitions(table, head, spec, staged, n_ok, path, merge, one_per_key=read_again)
        kept.update(target_parts)
    else:
        kept.update(head.part_entries("target"))
        row_count = head.row_count

    if n_bad:
        # The whole run's size decides, so that a large one broadcasts nothing, not even its few rejects.
        rejects = upsert(previous_rejects, new_rejects, REJECT_KEYS, delta_rows=n_rows)
        write_part(rejects, f"{path}/rejects")
    elif head is not None:
        kept["rejects"] = head.part_path("rejects")
    else:
        write_part(new_rejects, f"{path}/rejects")

    table.commit(version, path, new_mark, row_count, parts=kept)
    return SyncResult(spec.target, version, new_mark, n_rows, n_valid, n_bad, True, n_ok)


def _without_known_rows(
    staged: DataFrame, spec: TableSpec, table: VersionedTable, head: Version, lookback: dt.timedelta, path: str, n_ok: int
) -> tuple[DataFrame, int]:
    """The delta without valid rows that change nothing, and how many valid
    rows are left: a trailing interval read again mostly holds rows that the
    target has already, or that newer versions have replaced there."""
    columns = spec.target_columns
    candidates = newest(staged.where(F.size("_reasons") == 0), spec)
    # Rows older than the interval can't replace or equal any that was read again.
    held = newer_than(table.read("target", spec.target_ddl, at=head), head.high_water_mark, spec.cursor, lookback)
    few = n_ok <= BROADCAST_KEY_LIMIT
    if few:
        held = held.join(F.broadcast(candidates.select(spec.key)), spec.key, "left_semi")
    held = held.select(F.col(spec.key).alias("_key"), F.col(spec.cursor).alias("_cursor"), F.xxhash64(*columns).alias("_row"))
    known = (F.col(spec.key) == F.col("_key")) & (
        (F.col("_cursor") > F.col(spec.cursor)) | (F.col("_row") == F.xxhash64(*columns))
    )
    changed = Observation()
    fresh = candidates.join(held if few else held.hint("merge"), known, "left_anti").observe(changed, F.count(F.lit(1)).alias("rows"))
    write_part(fresh, f"{path}/changed")
    fresh = staged.sparkSession.read.schema(staged.schema).parquet(f"{path}/changed")
    return fresh.unionByName(staged.where(F.size("_reasons") > 0)), changed.get["rows"]


PARTITION_COLUMN = "part"


def rewrite_touched_partitions(
    table: VersionedTable,
    head: Version | None,
    spec: TableSpec,
    staged: DataFrame,
    n_ok: int,
    path: str,
    merge: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
    extra_columns: tuple[str, ...] = (),
    one_per_key: bool = False,
) -> tuple[dict[str, str], int]:
    """Merge a checked delta into a target, rewriting only the partitions it
    touches: those of its rows, and the months where earlier rows of its keys
    live (a later version may move month, but never to another key bucket).
    Every other folder is carried into the new version unchanged.

    ``merge(previous, best, valid)`` combines the touched partitions' rows
    with the delta's newest rows; ``extra_columns`` (strings) are kept in the
    target beside its columns.  ``one_per_key`` tells that the delta's valid
    rows are the newest of their keys already.  Returns the version's target
    folders by partition and the target's row count."""
    spark = staged.sparkSession
    partition = spec.partition_value()
    ddl = spec.target_ddl + "".join(f", {c} string" for c in extra_columns)
    valid = accepted(staged)
    best = (valid if one_per_key else newest(valid, spec)).select(*spec.target_columns, *extra_columns)
    held_in = head.partitions("target") if head else {}
    previous_all = table.read("target", ddl, at=head)

    changing = valid.select(partition.alias("p"))
    if spec.partition_month is not None:
        # Hashes are shorter than keys; two keys that share one cost a rewritten month at most.
        key = F.xxhash64(spec.key).alias("key")
        keys = sized_for_join(valid.select(key).distinct(), n_ok)
        changing = changing.union(previous_all.select(key, partition.alias("p")).join(keys, "key", "left_semi").select("p"))
    touched = sorted(r["p"] for r in changing.distinct().collect())

    folders = [held_in[p] for p in touched if p in held_in]
    unpartitioned = head is not None and not held_in
    if folders:
        previous = spark.read.schema(ddl).parquet(*folders)
    elif unpartitioned:
        # All of it moves into partitions, or untouched ones would be lost.
        previous = previous_all
    else:
        previous = spark.createDataFrame([], ddl)
    replaced = Observation()
    previous = previous.observe(replaced, F.count(F.lit(1)).alias("rows"))

    written = Observation()
    out = merge(previous, best, valid).withColumn(PARTITION_COLUMN, partition)
    if spec.partition_month is None:
        # Every task has keys of every bucket; a large bucket is still split over tasks.
        out = out.hint("rebalance", PARTITION_COLUMN)
    out = out.observe(written, F.count(F.lit(1)).alias("rows"), F.collect_set(PARTITION_COLUMN).alias("partitions"))
    write_part(out, f"{path}/target", partition_by=PARTITION_COLUMN)

    folder_of = {p: f for p, f in held_in.items() if p not in touched}
    folder_of.update({p: f"{path}/target/{PARTITION_COLUMN}={p}" for p in written.get["partitions"] or []})
    parts = {f"target/{p}": f for p, f in folder_of.items()} or {"target": f"{path}/target"}
    before = (head.row_count or 0) if head else 0
    replaced_rows = replaced.get["rows"] if folders or unpartitioned else 0
    return parts, before - replaced_rows + written.get["rows"]


def read_target(table: VersionedTable, spec: TableSpec) -> DataFrame:
    return table.read("target", spec.target_ddl)


def read_rejects(table: VersionedTable) -> DataFrame:
    return table.read("rejects", REJECT_SCHEMA)
