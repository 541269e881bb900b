"""Rows that share a bucket, compared with each other in blocks.

A bucket may hold a large part of all rows.  Beyond one block it is cut into
parts, and each two parts meet in a block of their own, so every two rows of a
bucket meet while no task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, key: str, row_id: str, blocks: str) -> DataFrame:
    """``rows`` dealt to blocks and sorted by them, for one pass in each task.

    ``blocks`` names a column with the number of blocks that the rows of a
    ``key`` fill, equal for all rows of the key.  Adds ``block`` and ``part``;
    a row comes once for each part of its key.
    """
    parts = F.when(F.col(blocks) <= 1, 1).otherwise(2 * F.ceil(blocks)).cast("int")
    rows = rows.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64(row_id), "parts").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    block = F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other"))
    return rows.withColumn("block", block).drop("parts", "other", blocks).repartition("block").sortWithinPartitions("block")


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Each block of two rows or more, from the batches of a sorted partition."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch["block"].to_numpy()
        if not len(keys):
            continue
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        if held and held[-1]["block"][0].as_py() != keys[0]:
            yield from _if_shared(held)
            held = []
        for first, last in zip(cuts[:-1], cuts[1:], strict=True):
            if first:
                yield from _if_shared(held)
                held = []
            held.append(batch.slice(first, last - first))
    yield from _if_shared(held)


def _if_shared(held: list[pa.RecordBatch]) -> Iterator[pa.Table]:
    if sum(len(piece) for piece in held) > 1:
        yield pa.Table.from_batches(held).combine_chunks()


def smallest_reachable(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row, the place of the smallest id that it can reach."""
    order = np.argsort(ids, kind="stable")
    linked = linked[np.ix_(order, order)] | np.eye(len(ids), dtype=bool)
    rank = np.arange(len(ids))
    while True:
        least = np.where(linked, rank, len(ids)).min(1)
        least = np.minimum(least, least[least])
        if (least == rank).all():
            break
        rank = least
    places = np.empty(len(ids), np.int64)
    places[order] = order[rank]
    return places
