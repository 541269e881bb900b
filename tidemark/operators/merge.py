"""Key-based merges of a delta into a target table.

When the delta's key count has been measured and is under
``broadcast_rows``, its keys are broadcast so the target is streamed
through a hash lookup instead of being shuffled; otherwise the joins
shuffle on the key.  Either way the target is only read and rewritten,
never sorted or windowed as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest delta (in measured rows) whose key set is broadcast during a
#: merge.  A broadcast passes through the driver, and a history of syncs makes
#: several for each run; at 36 characters per UUID key each stays near 1 MB.
BROADCAST_KEY_LIMIT = 20_000


def sized_for_join(side: DataFrame, rows: int | None, limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """``side`` of a join, broadcast if its measured ``rows`` are few and never
    if they are many; without a measure it is left to Spark."""
    if rows is None:
        return side
    return F.broadcast(side) if rows <= limit else side.hint("merge")


def upsert(
    target: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    delta_rows: int | None = None,
    broadcast_rows: int = BROADCAST_KEY_LIMIT,
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Insert new keys and replace every non-key column of existing keys.

    ``delta`` must hold one row per key.  Its rows win unconditionally, as an
    ``INSERT ... ON CONFLICT DO UPDATE`` would.  With ``null_safe`` a null
    key matches a null key, for grouping keys where null is a group.
    ``keys_from`` may supply the delta's keys from a cheaper frame with the
    same key set (repeats allowed), e.g. the delta before deduplication;
    repeats are removed before a shuffle join, which they would skew.
    """
    small = delta_rows is not None and delta_rows <= broadcast_rows
    source = delta if keys_from is None else keys_from
    delta_keys = source.select(*[F.col(k).alias(f"_key_{k}") for k in keys])
    if keys_from is not None and not small:
        delta_keys = delta_keys.distinct()
    delta_keys = sized_for_join(delta_keys, delta_rows, broadcast_rows)
    pairs = [(target[k], delta_keys[f"_key_{k}"]) for k in keys]
    condition = reduce(
        lambda a, b: a & b, [t.eqNullSafe(d) if null_safe else t == d for t, d in pairs]
    )
    kept = target.join(delta_keys, condition, "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def merge_newest(
    target: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    cursor: str,
    tie_break: str | None = None,
    delta_rows: int | None = None,
    broadcast_rows: int = BROADCAST_KEY_LIMIT,
) -> DataFrame:
    """Keep, per key, the newer of the target row and the delta row.

    ``delta`` holds one row per key.  A delta row replaces the target row
    when its ``cursor`` is greater, or equal and (with ``tie_break``) its
    ``tie_break`` column is greater; without ``tie_break`` the delta wins
    ties.  Only the target rows whose keys are in the delta take part in the
    comparison: the target is filtered against the delta's keys (broadcast
    when the measured delta is small) and never shuffled as a whole.
    """
    delta_keys = delta.select(*[F.col(k).alias(f"_key_{k}") for k in keys])
    delta_keys = sized_for_join(delta_keys, delta_rows, broadcast_rows)
    on = reduce(lambda a, b: a & b, [target[k] == delta_keys[f"_key_{k}"] for k in keys])
    current_cols = [F.col(cursor).alias("_t_cursor")]
    if tie_break is not None:
        current_cols.append(F.col(tie_break).alias("_t_tie"))
    current = target.join(delta_keys, on, "left_semi").select(*keys, *current_cols)

    d = delta.alias("d")
    joined = d.join(current, list(keys), "left")
    newer = F.col(f"d.{cursor}") > F.col("_t_cursor")
    tied = F.col(f"d.{cursor}") == F.col("_t_cursor")
    wins_tie = F.lit(True) if tie_break is None else F.col(f"d.{tie_break}") > F.col("_t_tie")
    winners = joined.where(F.col("_t_cursor").isNull() | newer | (tied & wins_tie)).select(
        *[F.col(f"d.{c}").alias(c) for c in delta.columns]
    )
    return upsert(target, winners, keys, delta_rows=delta_rows, broadcast_rows=broadcast_rows)
