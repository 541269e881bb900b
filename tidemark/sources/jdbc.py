"""Relational tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: str | int | None = None,
    upper_bound: str | int | None = None,
    partitions: int = 1,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` from ``url``.  With a numeric, date or timestamp
    ``partition_column`` and its bounds, the read is split into
    ``partitions`` range queries that run in parallel; otherwise one task
    reads the table."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetch_size)).options(**(properties or {}))
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(partitions))
        )
    return reader.load()


def uuid_ranges(column: str, partitions: int) -> list[str]:
    """Conditions that split the values of a UUID column into even ranges; nulls
    belong to the first."""
    digits = [f"{(k << 32) // partitions:08x}-0000-0000-0000-000000000000" for k in range(1, partitions)]
    lower = [f"{column} >= '{d}'" for d in digits]
    upper = [f"{column} < '{d}'" for d in digits]
    if not digits:
        return ["1 = 1"]
    between = [f"{a} AND {b}" for a, b in zip(lower, upper[1:])]
    return [f"({upper[0]} OR {column} IS NULL)", *between, lower[-1]]


def read_keyed_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    properties: dict[str, str] | None = None,
    partitions: int = 16,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` by ranges of its UUID column ``key``, all at once."""
    options = {"fetchsize": str(fetch_size), **(properties or {})}
    return spark.read.jdbc(url, table, predicates=uuid_ranges(key, partitions), properties=options)
