"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Hash-distribute ``df`` on ``key`` over ``partitions`` tasks (default:
    the cluster's default parallelism) when it arrives in fewer.

    A small input stored as one unsplittable file would otherwise be
    validated by a single task.  Inputs that already have enough partitions
    are returned unchanged, so large scans keep their natural splits and pay
    no shuffle.  Hashing a unique key keeps the layout deterministic when a
    task is retried.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key)


def preview(df: DataFrame, n: int = 20, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, for a look at a table or result.  Without
    ``order`` the rows are whichever come first (no sort, no shuffle); give
    ``order`` when the preview must be stable, e.g. to compare it."""
    return (df.orderBy(*order) if order else df).limit(n)
