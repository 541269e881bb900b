"""Results written once and read often, on storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read
    it back.  This cuts the lineage: the rows survive the loss of executors
    and are not computed again by later jobs."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
