"""Catalog tables with one row per key, of which the newest stays.

The rows lie in buckets by a hash of their key, and a merge rewrites only the
buckets that its rows fall into.  A merge that is repeated, or that an older one
follows, leaves the same table, so a stream may replay a batch at any time: the
table needs no log of what was applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.latest import latest_per_key
from tidemark.session import checkpoint_root

BUCKETS = 64


def create_keyed_table(spark: SparkSession, name: str, columns: str) -> None:
    """Create the empty table ``name`` with these columns if it doesn't exist."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}, bucket int) USING parquet "
        "OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (bucket)"
    )


def read_keyed_table(spark: SparkSession, name: str) -> DataFrame:
    """The table as it is now: a merge in another session may have replaced
    files that this one still has on its list."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def merge_newest_rows(rows: DataFrame, name: str, key: str, version: str, buckets: int = BUCKETS) -> None:
    """Merge ``rows`` into the table ``name``.  Of all rows with one ``key``, in
    the table or not, the one with the greatest ``version`` stays; equal
    versions of a key must be equal rows.  Rows without a key are left out.
    ``buckets`` must be the same for every merge into a table."""
    spark = rows.sparkSession
    checkpoint_root(spark)  # where the rows are kept between the two steps
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    newest = latest_per_key(rows.where(F.col(key).isNotNull()), [key], [F.desc(version)]).withColumn("bucket", bucket).checkpoint()
    touched = [r.bucket for r in newest.select("bucket").distinct().collect()]
    if not touched:
        return
    held = read_keyed_table(spark, name)
    both = held.where(F.col("bucket").isin(touched)).unionByName(newest.select(*held.columns))
    merged = latest_per_key(both, [key], [F.desc(version)]).repartition("bucket").checkpoint()
    merged.write.mode("overwrite").insertInto(name)  # replaces these buckets alone, as the table's options say


def create_database(spark: SparkSession, name: str, folder: str) -> str:
    """Create the database ``name`` with its tables in ``folder`` if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{folder}'")
    return name
