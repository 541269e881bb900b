"""High-water marks: the sync cursor over ``last_modified``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timestamps import ntz_literal

#: Mark of an empty target: the earliest representable timestamp.
EMPTY_MARK = dt.datetime(1, 1, 1)


def high_water_mark(df: DataFrame, column: str = "last_modified") -> dt.datetime | None:
    """Greatest ``column`` in ``df``, or None when it has no rows.  Reads one
    column, and the aggregate is partial per task, so only one value per task
    reaches the driver."""
    return df.agg(F.max(column).alias("m")).first()["m"]


def newer_than(
    df: DataFrame,
    mark: dt.datetime | None,
    column: str = "last_modified",
    lookback: dt.timedelta | None = None,
) -> DataFrame:
    """Rows strictly newer than ``mark`` (minus ``lookback``).  Rows with a null
    cursor are never taken.  The predicate is a plain comparison with a
    ``timestamp_ntz`` literal, so it reaches the Parquet scan."""
    out = df.where(F.col(column).isNotNull())
    if mark is None:
        return out
    bound = mark - lookback if lookback else mark
    if bound < EMPTY_MARK + dt.timedelta(days=1):
        return out
    return out.where(F.col(column) > ntz_literal(bound))
