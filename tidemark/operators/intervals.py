"""Match moments with the interval that was open then.

Joining moments and intervals on their key alone would pair everything a key
has, and one key may hold a large part of all rows.  Time is therefore cut into
slices.  An interval comes once for each slice that it touches, so a slice knows
what is still open from before, and one pass over a slice in order of time
finds the answer for each of its moments.  A long interval goes to wider slices,
so that none comes more than a few times.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timestamps import duration_micros, ntz_literal

#: Slices of the first level last an hour, and those of each next one are 16
#: times as wide, up to 30,000 years; in microseconds.
WIDER = 16
WIDTHS = [3600 * 1_000_000 * WIDER**level for level in range(8)]


def latest_open(moments: DataFrame, intervals: DataFrame) -> DataFrame:
    """``moment_id`` and ``interval_id`` for every moment within an interval of
    its key, bounds included.

    ``moments`` has ``key``, ``moment_id`` and ``at``; ``intervals`` has
    ``key``, ``interval_id``, ``start`` and ``end``.  Of several open intervals
    the one that started last counts, then the one with the greatest id.  An
    interval that ends before it starts, or lacks a bound or a key, is never
    open.  Moments that no interval holds, or without a key or time, give no row.
    """
    usable = intervals.where("key is not null and start <= end").select("key", "interval_id", _micros("start"), _micros("end"))
    # The first level at which the interval touches few slices.
    length = F.col("end") - F.col("start")
    level = reduce(Column.__add__, [(length > WIDER * width).cast("int") for width in WIDTHS[:-1]])
    leveled = usable.withColumn("level", level)
    used = [r.level for r in leveled.select("level").distinct().collect()]
    width = F.element_at(F.array(*map(F.lit, WIDTHS)), F.col("level") + 1)
    covered = F.sequence(F.floor(F.col("start") / width), F.floor(F.col("end") / width))
    opened = leveled.select("key", "level", F.explode(covered).alias("slice"), F.col("start").alias("at"), "end", F.col("interval_id").alias("id"))

    asked = moments.where("key is not null and at is not null").select("key", "moment_id", _micros("at"))
    asked = asked.withColumn("level", F.explode(F.array(*map(F.lit, used)).cast("array<int>")))
    asked = asked.select("key", "level", F.floor(F.col("at") / width).alias("slice"), "at", F.lit(None).cast("bigint").alias("end"), F.col("moment_id").alias("id"))

    # At equal times intervals come first, as they hold their own start.
    place = ["key", "level", "slice"]
    ordered = opened.unionByName(asked).repartition(*place).sortWithinPartitions(*place, "at", F.col("end").isNull(), "id")
    found = ordered.mapInPandas(_sweep, "moment_id string, start bigint, interval_id string")
    best = found.groupBy("moment_id").agg(F.max(F.struct("start", "interval_id")).alias("best"))
    return best.select("moment_id", "best.interval_id")


def _micros(time: str) -> Column:
    return duration_micros(ntz_literal("1970-01-01 00:00:00"), F.col(time)).alias(time)


def _sweep(frames: Iterator) -> Iterator:
    """The open interval of each moment, from rows in order of time.

    Intervals are kept in the order they started.  Whatever has ended is taken
    off the top, so the top is the answer, and each interval goes once.
    """
    import pandas as pd

    slice_of, open_intervals = None, []
    for frame in frames:
        found = []
        ends = frame["end"].astype("Int64")
        for key, level, part, at, end, held, row_id in zip(frame["key"], frame["level"], frame["slice"], frame["at"], ends, ends.notna(), frame["id"], strict=True):
            if (key, level, part) != slice_of:
                slice_of, open_intervals = (key, level, part), []
            if held:
                open_intervals.append((end, at, row_id))
                continue
            while open_intervals and open_intervals[-1][0] < at:
                open_intervals.pop()
            if open_intervals:
                _, start, interval_id = open_intervals[-1]
                found.append((row_id, start, interval_id))
        yield pd.DataFrame(found, columns=["moment_id", "start", "interval_id"])
