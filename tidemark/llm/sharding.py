"""A uniform shuffle of documents into shards of exact sizes.

Rows lie in blocks by a hash.  How many rows of each block go to each shard
is drawn from the hypergeometric distribution, as in drawing cards without
replacement: the counts are what a uniform shuffle would give, and they fill
every shard exactly.  Each block then orders its rows at random and deals
them out by these counts, and each part of a shard orders what it got at
random again.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.session import table_path

#: Rows that one task orders at a time, on average, for large inputs.
PART_ROWS = 100_000
#: Blocks, and parts of all shards together, for small inputs.
LEAST_PARTS = 1024
_URN = 400_000_000


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (from 0, without gaps).

    Shard sizes differ by one row at most.  The place of a row depends on the
    seed and on all rows' ids and texts, not on their order or partitions.
    Null ids and texts and repeated rows are rows like any other.  Existing
    columns ``shard`` and ``slot`` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"))
    blocks = max(LEAST_PARTS, -(-docs.count() // PART_ROWS))
    block = F.pmod("key", F.lit(blocks)).cast("int")
    sizes = dict(rows.groupBy(block.alias("block")).count().collect())
    deals = _deals(np.array([sizes.get(k, 0) for k in range(blocks)]), shards, np.random.default_rng(seed))
    lines = F.from_json(F.lit(json.dumps(deals)), "array<struct<block int, upto array<long>, base array<long>>>")
    deals = F.broadcast(spark.range(1).select(F.inline(lines)))

    # Where a row lies in its block decides its shard and a first slot there.
    order = F.xxhash64(F.lit(seed + 1), "key")
    dealt = (
        rows.withColumn("block", block)
        .withColumn("rank", F.row_number().over(Window.partitionBy("block").orderBy(order)) - 1)
        .join(deals, "block")
        .withColumn("shard", F.size(F.filter("upto", lambda end: end <= F.col("rank"))))
        .withColumn("first_slot", F.col("rank") + F.get("base", F.col("shard")))
    )
    # A shard's slots are dealt over its parts in turn, so that the sizes of
    # the parts, and the slots that each may fill, are known.
    parts = -(-blocks // shards)
    part = F.pmod("first_slot", F.lit(parts))
    again = F.xxhash64(F.lit(seed + 2), "key", "first_slot")
    turn = F.row_number().over(Window.partitionBy("shard", "part").orderBy(again)) - 1
    return dealt.withColumn("part", part).withColumn("slot", F.col("part") + parts * turn.cast("long")).select("row.*", "shard", "slot")


def _deals(sizes: np.ndarray, shards: int, random: np.random.Generator) -> list[dict]:
    """For each block: the rank up to which its rows go to each shard, and what
    to add to a rank for the slot there."""
    filled, deals, done = np.zeros(shards, np.int64), [], 0
    # numpy draws from fewer than a billion rows; more are dealt in groups of
    # blocks that each fill their part of every shard.
    for group in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes) // _URN)) + 1):
        total = int(sizes[group].sum())
        room = np.full(shards, total // shards)
        room[(done + np.arange(total % shards)) % shards] += 1
        done += total
        for block in group.tolist():
            counts = random.multivariate_hypergeometric(room, int(sizes[block]), method="marginals")
            upto = np.cumsum(counts)
            deals.append({"block": block, "upto": upto.tolist(), "base": (filled - (upto - counts)).tolist()})
            filled, room = filled + counts, room - counts
    return deals


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each of ``documents`` lies in 16 shards with equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return shard_documents(spark.read.parquet(table_path(source_dir, "documents"))).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
