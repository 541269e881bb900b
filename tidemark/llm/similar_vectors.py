"""Groups of near-identical embeddings.

Vectors of one label are linked when the angle between them is small enough.
A random hyperplane through the origin seldom separates such a pair, so the
sides on which a vector lies of a few hyperplanes make a bucket key, and
several tables of such keys catch nearly every pair.  Vectors that share a
bucket are compared exactly, so no link is wrong; of the pairs with a cosine
of just 0.93 about one in a hundred is missed, of closer ones far fewer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.buckets import in_blocks, smallest_reachable, whole_blocks
from tidemark.llm.components import connected_components
from tidemark.llm.store import stored
from tidemark.session import table_path

TABLES = 20
BITS = 12
#: Vectors that one task compares with each other at a time.
BLOCK_ROWS = 2048


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """Per row of ``vectors(vec_id, embedding, label)``: ``vec_id``,
    ``n_links`` (other vectors linked with it), ``component_id`` (the smallest
    id that can be reached over links) and ``kept`` (whether that is its own).

    Only vectors of equal labels and lengths are compared.  Vectors that are
    null, all zero or empty, or that hold nulls, infinities or NaN, have no
    links, nor have rows without a label.  Rows without an id are kept with a
    null ``component_id`` and link with nothing.  Equal vectors count as links
    of each other, rows that repeat an id too.  Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    usable = rows.where("vec_id is not null and label is not null").where(_is_direction("embedding"))
    same = ["label", "embedding"]
    distinct = stored(usable.groupBy(*same).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "distinct-vectors")
    found = stored(_compared(_bucketed(distinct), least_cosine), "vector-links")
    groups = connected_components(found.select(F.col("first_id").alias("a"), F.col("root").alias("b")))

    neighbours = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    classes = (
        distinct.join(neighbours, "first_id", "left")
        .join(groups, F.col("first_id") == F.col("node"), "left")
        .select(
            *[F.col(c).alias(f"same_{c}") for c in same],
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
            F.coalesce("component", "first_id").alias("component"),
        )
    )
    linked = F.col("vec_id").isNotNull() & (F.col("label") == F.col("same_label")) & (F.col("embedding") == F.col("same_embedding"))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return rows.join(classes, linked, "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of the whole table ``embeddings``."""
    return near_duplicate_vectors(spark.read.parquet(table_path(source_dir, "embeddings")))


def _is_direction(vector: str):
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


@cache
def _hyperplanes(size: int) -> np.ndarray:
    return np.random.default_rng(93).standard_normal((size, TABLES * BITS))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of vectors of one length, each scaled to length 1."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _bucketed(distinct: DataFrame) -> DataFrame:
    """Every vector once for each bucket that it shares with others."""

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros((len(batch), TABLES), np.uint16)
            lengths = batch["embedding"].value_lengths().to_numpy()
            for size in np.unique(lengths):
                own = np.flatnonzero(lengths == size)
                above = _matrix(batch["embedding"].take(pa.array(own))) @ _hyperplanes(int(size)) > 0
                codes[own] = above.reshape(len(own), TABLES, BITS) @ (1 << np.arange(BITS))
            packed = pa.array([row.tobytes() for row in codes], pa.binary())
            lists = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * TABLES, codes.astype(np.int32).ravel())
            yield pa.RecordBatch.from_arrays([batch["first_id"], batch["label"], batch["size"], packed, lists], ["first_id", "label", "size", "codes", "code"])

    keyed = distinct.select("first_id", "label", F.size("embedding").alias("size"), "embedding")
    label = distinct.schema["label"].dataType.simpleString()
    coded = stored(keyed.mapInArrow(sides, f"first_id long, label {label}, size int, codes binary, code array<int>"), "vector-codes")
    buckets = coded.select("first_id", "label", "size", F.posexplode("code").alias("at", "code"))
    bucket = ["label", "size", "at", "code"]
    shared = buckets.groupBy(*bucket).agg(F.count("*").alias("members")).where("members > 1")
    places = buckets.join(shared, bucket).select("first_id", "at", F.xxhash64(*bucket).alias("bucket"), (F.col("members") / BLOCK_ROWS).alias("blocks"))
    return places.join(coded.select("first_id", "codes"), "first_id").join(distinct.select("first_id", "copies", "embedding"), "first_id")


def _compared(rows: DataFrame, least_cosine: float) -> DataFrame:
    """``first_id``, ``links`` and ``root`` for each row that is linked within a
    block.  A pair that shares several buckets counts in the first of them."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_blocks(batches):
            ids, copies, part, at = (block[c].to_numpy() for c in ("first_id", "copies", "part", "at"))
            codes = np.frombuffer(b"".join(block["codes"].to_pylist()), np.uint16).reshape(-1, TABLES)
            vectors = _matrix(block["embedding"].chunk(0))
            linked = vectors @ vectors.T >= least_cosine
            np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            roots = ids[smallest_reachable(linked, ids)]
            for earlier in range(at[0]):
                linked &= codes[:, earlier, None] != codes[:, earlier]
            if (part != part[0]).any():  # pairs within a part count in a block of that part alone
                linked &= part[:, None] != part
            links = linked @ copies
            some = (links > 0) | (roots != ids)
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(roots[some])], ["first_id", "links", "root"])

    return in_blocks(rows, "bucket", "first_id", "blocks").mapInArrow(compare, "first_id long, links long, root long")
