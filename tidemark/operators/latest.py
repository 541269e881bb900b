"""Keep the newest version of each key.

``row_number() == 1`` over a key window is planned by Spark as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so a key
with millions of versions sends one row per input partition across the
network, not all of its versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (give descending columns
    for newest-first).  ``order`` must be total within a key for the result to
    be deterministic; end it with a unique column."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
