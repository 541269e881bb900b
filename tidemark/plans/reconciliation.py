"""Compare a replicated table with a full export of its collection.

Syncs only see new and changed documents, so a target keeps what was deleted at
the source, and lacks what a sync missed.  Both sides are first summed up over
ranges of their keys.  Ranges with equal sums hold equal rows and are not
looked at again; only the rest is compared row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ids import canonical_uuid
from tidemark.operators.merge import upsert
from tidemark.plans import replication as rep
from tidemark.plans.specs import TableSpec
from tidemark.sinks.versioned import VersionedTable, write_part

#: Hex digits of a key that name its range: 4,096 ranges.
RANGE_DIGITS = 3


def differing_ranges(one: DataFrame, other: DataFrame, key: str, digits: int = RANGE_DIGITS) -> list[str]:
    """The first digits of the keys of all rows that only one side has, and of
    a few others.  Both sides have the same columns, without nulls."""
    sums = []
    for side in (one, other):
        row = F.xxhash64(*one.columns)
        sums.append(side.groupBy(F.substring(key, 1, digits).alias("range")).agg(F.count("*").alias("rows"), F.sum(row.cast("decimal(38,0)")).alias("sum")))
    differing = sums[0].exceptAll(sums[1]).union(sums[1].exceptAll(sums[0]))
    return sorted(r.range for r in differing.select("range").distinct().collect())


def differences(target: DataFrame, export: DataFrame, spec: TableSpec, digits: int = RANGE_DIGITS) -> DataFrame:
    """Each key that must change for ``target`` to equal the collection: the
    ``difference`` (``deleted``, ``missing`` or ``changed``), the target's row
    as ``held`` and the export's valid row as ``exported``.

    A row of the target whose documents in the export are all invalid or undated
    is neither deleted nor changed.
    """
    current = rep.first_sync_rows(export, spec)
    ranges = differing_ranges(target, current, spec.key, digits)
    within = F.substring(spec.key, 1, digits).isin(ranges)
    sides = [df.where(within).select(spec.key, F.struct(*target.columns).alias(name)) for df, name in ((target, "held"), (current, "exported"))]
    joined = sides[0].join(sides[1], spec.key, "full")
    known = export.select(canonical_uuid(F.col(spec.key)).alias(spec.key), F.lit(True).alias("known")).where(within).distinct()
    difference = (
        F.when(F.col("held").isNull(), "missing")
        .when(F.col("exported").isNotNull() & (F.col("held") != F.col("exported")), "changed")
        .when(F.col("exported").isNull() & F.col("known").isNull(), "deleted")
    )
    return joined.join(known, spec.key, "left").select(spec.key, difference.alias("difference"), "held", "exported").where("difference is not null")


def apply_differences(found: DataFrame, spec: TableSpec, table: VersionedTable, rejects: DataFrame | None = None) -> None:
    """Put the target right, and rewrite only the partitions that this touches.
    ``found`` must be stored, as it was worked out from the target.  ``rejects``
    replace the rejected versions that are kept beside it."""
    count = found.count()
    if not count and rejects is None:
        return
    head = table.head()
    version, path = table.begin(head)
    # Deleted rows come with their old values, so that their partition is found.
    rows = found.select(F.lit("").alias("_id"), F.coalesce("exported", "held").alias("row"), F.array().cast("array<string>").alias("_reasons"))
    deleted = found.where("difference = 'deleted'").select(spec.key)

    def merge(previous: DataFrame, best: DataFrame, _: DataFrame) -> DataFrame:
        return upsert(previous, best, [spec.key], delta_rows=count).join(deleted, spec.key, "left_anti").select(*previous.columns)

    parts, rows_left = rep.rewrite_touched_partitions(table, head, spec, rows.select("_id", "row.*", "_reasons"), count, path, merge)
    if rejects is None:
        parts |= head.part_entries("rejects")
    else:
        write_part(rejects, f"{path}/rejects")
    table.commit(version, path, head.high_water_mark, rows_left, parts=parts)
