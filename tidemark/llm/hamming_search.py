"""Exact nearest neighbours of binary codes.

A code is cut into segments, and each segment is a key of its own table.  Two
codes that differ in few bits differ in even fewer bits of some segment, so
the search looks up all segments at distance 0 from the query's, then at
distance 1, and so on.  Each step proves up to which full distance every code
has been seen; the search ends once the k-th best lies within it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.session import table_path

#: Codes that a table holds, and queries that search it in one task.  A table
#: is copied and indexed once per task, so there are no more of those than it
#: takes to keep all cores busy, with at least ``FEWEST_QUERIES`` each.
TABLE_ROWS = 1_000_000
QUERY_ROWS = 50_000
FEWEST_QUERIES = 100
_SEGMENTS = 4
#: Segment values by how many of their 16 bits are set.
_MASKS = [np.flatnonzero(np.bitwise_count(np.arange(1 << 16, dtype=np.uint16)) == n) for n in range(17)]


def sign_codes(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, code)``: bit ``k`` of the 64-bit code is set if number ``k`` of
    the vector is above 0.  Rows without an id or without exactly 64 numbers
    have no code and are left out; a null in a vector counts as 0."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch["vector"].flatten().fill_null(0).to_numpy(zero_copy_only=False).reshape(-1, 64)
            codes = np.packbits(numbers > 0, axis=1, bitorder="little").view("<i8").ravel()
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(codes)], ["id", "code"])

    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<float>").alias("vector"))
    return rows.where("id is not null and size(vector) = 64").mapInArrow(encode, "id long, code long")


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, id, distance)``: the ``k`` codes nearest to each query.

    Both inputs have ``id`` and ``code``.  Ties go to the smaller id; a code
    isn't its own neighbour.  Fewer than ``k`` other codes are all returned.
    Queries and codes meet in blocks: the work grows with their product, as
    far as segments don't tell codes apart, but no task holds more than a block.
    """
    tables = -(-codes.count() // TABLE_ROWS) or 1
    asked = queries.count()
    busy = -(-2 * codes.sparkSession.sparkContext.defaultParallelism // tables)
    groups = max(-(-asked // QUERY_ROWS), min(-(-asked // FEWEST_QUERIES), busy), 1)
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("id", "code", part(groups).alias("queries")).withColumn("table", every(tables))
    right = codes.select("id", "code", part(tables).alias("table")).withColumn("queries", every(groups))

    def search(asked: pa.Table, known: pa.Table) -> pa.Table:
        table = SegmentTable(known["id"].to_numpy(), known["code"].to_numpy().view(np.uint64))
        found = [table.nearest(*query, k) for query in zip(asked["id"].to_numpy(), asked["code"].to_numpy().view(np.uint64), strict=True)]
        counts = [len(ids) for ids, _ in found]
        none = [np.zeros(0, np.int64)]
        return pa.table(
            {
                "query_id": np.repeat(asked["id"].to_numpy(), counts),
                "id": np.concatenate(none + [ids for ids, _ in found]),
                "distance": np.concatenate(none + [far for _, far in found]).astype(np.int32),
            }
        )

    keys = ["queries", "table"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, id long, distance int")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")


class SegmentTable:
    """Codes, and for each segment their places in order of its value."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.codes = ids[order], codes[order]
        segments = self._segments(self.codes)
        self.places = [np.argsort(segment, kind="stable") for segment in segments]
        self.starts = [np.searchsorted(segment[places], np.arange((1 << 16) + 1)) for segment, places in zip(segments, self.places, strict=True)]

    @staticmethod
    def _segments(codes: np.ndarray) -> list[np.ndarray]:
        return [((codes >> np.uint64(16 * s)) & np.uint64(0xFFFF)).astype(np.int64) for s in range(_SEGMENTS)]

    def nearest(self, query_id: int, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest codes, nearest first."""
        query = self._segments(np.array([code]))
        seen = self.ids == query_id
        best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(17):
            for s in range(_SEGMENTS):
                values = query[s][0] ^ _MASKS[radius]
                first, counts = self.starts[s][values], self.starts[s][values + 1] - self.starts[s][values]
                first, counts = first[counts > 0], counts[counts > 0]
                places = self.places[s][np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
                places = places[~seen[places]]
                seen[places] = True
                places = np.concatenate([best[0], places])
                far = np.concatenate([best[1], np.bitwise_count(self.codes[places[len(best[0]) :]] ^ code)])
                nearest = np.lexsort((places, far))[:k]
                best = places[nearest], far[nearest]
                # Whatever is unseen differs by more than the radius in the
                # segments looked up so far, and by at least it in the others.
                covered = _SEGMENTS * radius + s
                if len(nearest) == k and best[1][-1] <= covered:
                    return self.ids[best[0]], best[1]
        return self.ids[best[0]], best[1]


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest codes in ``embeddings`` of every 20th vector."""
    codes = sign_codes(spark.read.parquet(table_path(source_dir, "embeddings")), "vec_id", "embedding")
    return nearest_codes(codes.where("id % 20 = 0"), codes)
