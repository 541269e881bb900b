"""Groups of near-identical documents.

A document is the set of its distinct word shingles.  Two documents are
linked when the Jaccard similarity of their sets reaches a threshold, and a
group is a connected component of those links.

1. Equal sets collapse into one representative.
2. Each set gets the minima of many hash functions.  Bands of those minima
   are bucket keys; documents that share a bucket are candidates.
3. Inside each bucket, whole signatures are compared.  What agrees well
   enough is joined into families, which hold every pair that may be linked.
4. Inside each family, the similarity of the full sets decides the links.

Steps 3 and 4 compare rows as matrices, in blocks of bounded size, and emit
at most one link per row, never all pairs.  A bucket or family beyond one
block is dealt out over several tasks, so that each two rows still meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.buckets import in_blocks, smallest_reachable
from tidemark.llm.components import connected_components
from tidemark.llm.store import stored
from tidemark.llm.words import NOT_SPACE, SpanHashes, blocks, find_words, mix
from tidemark.session import table_path

#: 30 bands of 5 minima: of the pairs with similarity 0.8, fewer than one in
#: 100,000 share no bucket; of those with 0.85, fewer than one in 10 million.
BANDS = 30
ROWS = 5
#: Signatures may understate a similarity by this much (five standard errors).
SIGNATURE_MARGIN = 0.15
#: Rows that one task compares with each other at a time, and bytes of their sets.
BLOCK_ROWS = 1024
BLOCK_BYTES = 32 << 20

_HASHES = BANDS * ROWS
_random = np.random.default_rng(7)
_FLIP = _random.integers(0, 1 << 32, _HASHES, dtype=np.uint32)
_FACTOR = _random.integers(0, 1 << 31, _HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_SALT = _random.integers(0, 1 << 63, BANDS, dtype=np.uint64)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id``, ``n_shingles``,
    ``component_id`` and ``kept``.

    Words are runs of characters other than space and control characters 9 to
    13, with A to Z in lower case.  A text shorter than one shingle is a
    single shingle.  Two documents are linked when ``100 * |A and B| >=
    percent * |A or B|``.  ``component_id`` is the smallest id that can be
    reached over links; ``kept`` marks the document with that id.

    Null and empty texts have no shingles and stay alone.  Rows without an id
    can't be linked: they are kept, with a null ``component_id``.  Rows that
    repeat an id are all returned.  Columns other than the two are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stored(docs.mapInArrow(lambda batches: _sketch(batches, shingle_words), _SKETCH), "sketches")

    same = ["n_shingles", "set_a", "set_b"]
    distinct = (
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same)
        .agg(F.min(F.struct("doc_id", "signature", "buckets")).alias("first"))
        .select(*same, "first.*")
    )
    distinct = stored(distinct, "distinct-sets")
    families = connected_components(_candidates(distinct, percent))
    links = _verified(docs, distinct, families, shingle_words, percent)
    merged = connected_components(links)

    groups = distinct.select(*same, "doc_id").join(merged, F.col("doc_id") == F.col("node"), "left")
    groups = groups.select(*same, F.coalesce("component", "doc_id").alias("group_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id"))
    return (
        sketches.select("doc_id", *same)
        .join(groups, same, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id.

    Documents without text and rows without an id stay.  Rows that repeat an
    id with another text are documents of their own, which come after all
    others of their group.  Of rows that repeat both, one stays.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    keyed = _with_row_keys(rows)
    groups = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"), shingle_words, percent)
    kept = groups.where("kept and doc_id is not null").select(F.col("doc_id").alias("kept_key")).distinct()
    turn = F.row_number().over(Window.partitionBy("kept_key").orderBy("kept_key"))
    single = keyed.join(kept, F.col("row_key") == F.col("kept_key")).withColumn("turn", turn).where("turn = 1")
    return single.select("row.*").union(docs.where("doc_id is null"))


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``: the id, or where an id has several texts, a
    hash of both beyond any usual id."""
    doc_id, text = F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.where("doc_id is not null").select(doc_id.alias("repeated_id"), F.xxhash64(text).alias("text_hash"))
    repeated = texts.groupBy("repeated_id").agg(F.min("text_hash").alias("least"), F.max("text_hash").alias("greatest")).where("least < greatest").select("repeated_id")
    if repeated.isEmpty():
        return docs.withColumn("row_key", doc_id)
    hashed = F.shiftrightunsigned(F.xxhash64(doc_id, text), 2) + F.lit(1 << 62)
    keyed = docs.join(repeated, doc_id == F.col("repeated_id"), "left")
    return keyed.withColumn("row_key", F.when(F.col("repeated_id").isNotNull(), hashed).otherwise(doc_id)).drop("repeated_id")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, on three-word
    shingles and a similarity of at least 0.85."""
    return near_duplicates(spark.read.parquet(table_path(source_dir, "documents")), shingle_words=3, percent=85)


# Sets and signatures

_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, signature binary, buckets array<long>"


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles."""
    for block in blocks(texts):
        words = find_words(block, NOT_SPACE)
        hashes = SpanHashes(block.data).of(words.start, words.end)
        shingles = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
        for k in range(width):
            shingles = mix(shingles + hashes[k : k + len(shingles)])
        for first, last in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            if last - first >= width:
                yield np.unique(shingles[first : last - width + 1])
            elif last > first:
                whole = np.full(1, last - first, np.uint64)
                for word in hashes[first:last]:
                    whole = mix(whole + word)
                yield whole
            else:
                yield hashes[:0]


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(_HASHES, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(values), 2048):
        np.minimum(least, ((values[k : k + 2048, None] ^ _FLIP) * _FACTOR).min(0), out=least)
    return least


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, minima = [], [], []
        for shingles in shingle_sets(batch["text"], width):
            sizes.append(len(shingles))
            sums.append((mix(shingles).sum(), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum()))
            minima.append(_minima(shingles))
        sums = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
        minima = np.array(minima, np.uint32).reshape(-1, _HASHES)
        keys = np.broadcast_to(_BAND_SALT, (len(minima), BANDS))
        for k in range(ROWS):
            keys = mix(keys + minima[:, k::ROWS])
        # Minima of large sets are small numbers, so their last bits tell them apart.
        signatures = minima.astype(np.uint8).tobytes()
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array(sizes, pa.int64()),
                pa.array(sums[:, 0]),
                pa.array(sums[:, 1]),
                pa.array([signatures[k : k + _HASHES] for k in range(0, len(signatures), _HASHES)], pa.binary()),
                pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * BANDS, keys.view(np.int64).ravel()),
            ],
            ["doc_id", "n_shingles", "set_a", "set_b", "signature", "buckets"],
        )


# Links

Compare = Callable[[list[bytes]], np.ndarray]


def _candidates(distinct: DataFrame, percent: int) -> DataFrame:
    """Links that join all sets which share a bucket and whose signatures agree."""
    buckets = distinct.select("doc_id", F.explode("buckets").alias("key"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    rows = buckets.join(shared, "key").join(distinct.select("doc_id", F.col("signature").alias("value")), "doc_id")
    least = (percent / 100 - SIGNATURE_MARGIN) * _HASHES

    def agree(values: list[bytes]) -> np.ndarray:
        signatures = np.frombuffer(b"".join(values), np.uint8).reshape(-1, _HASHES)
        return np.stack([(signatures == one).sum(1) >= least for one in signatures])

    return _links_within(rows.withColumn("blocks", F.col("members") / BLOCK_ROWS).drop("members"), agree)


def _verified(docs: DataFrame, distinct: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that join all sets of a family whose full sets are similar enough."""
    families = families.select(F.col("node").alias("doc_id"), F.col("component").alias("key"))
    blocks = F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") * 8 / BLOCK_BYTES)
    families = families.join(families.join(distinct.select("doc_id", "n_shingles"), "doc_id").groupBy("key").agg(blocks.alias("blocks")), "key")
    # The same plan at every size: many families are too large to broadcast.
    texts = docs.join(families.hint("merge"), "doc_id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([s.tobytes() for s in shingle_sets(batch["text"], width)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["key"], batch["blocks"], values], ["doc_id", "key", "blocks", "value"])

    def similar(values: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(v, np.uint64) for v in values]
        sizes = np.array([len(s) for s in sets])
        common = common_elements(sets)
        return 100 * common >= percent * (sizes[:, None] + sizes - common)

    rows = texts.select("doc_id", "text", "key", "blocks").mapInArrow(sets, "doc_id long, key long, blocks double, value binary")
    return _links_within(rows, similar)


def common_elements(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many elements each two of the sets have in common."""
    values, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    column = np.cumsum(shared) - 1
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[shared[places]]
    column = column[places[shared[places]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, int(shared.sum()), columns):
        low, high = np.searchsorted(column, [first, first + columns])
        holds = np.zeros((len(sets), columns), np.float32)
        holds[owner[low:high], column[low:high] - first] = 1
        common += (holds @ holds.T).astype(np.int64)
    return common


def _links_within(rows: DataFrame, compare: Compare) -> DataFrame:
    """Links ``(a, b)`` that connect the rows of each ``key`` that ``compare``
    holds for, directly or over others.

    ``rows`` has ``doc_id``, ``key``, ``blocks`` (how many the key fills) and
    ``value``.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in _runs(batches):
            roots = ids[smallest_reachable(compare(values), ids)]
            moved = roots != ids
            if moved.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(roots[moved])], ["a", "b"])

    return in_blocks(rows, "key", "doc_id", "blocks").mapInArrow(link, "a long, b long")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """The ids and values of each block of two rows or more, from rows sorted by block."""
    block, ids, values = None, [], []
    for batch in batches:
        keys = batch["block"].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        own_ids, own_values = batch["doc_id"].to_pylist(), batch["value"].to_pylist()
        for first, last in zip(cuts[:-1], cuts[1:], strict=True):
            if first == last:
                continue
            if keys[first] != block:
                if len(ids) > 1:
                    yield np.array(ids), values
                block, ids, values = keys[first], [], []
            ids += own_ids[first:last]
            values += own_values[first:last]
    if len(ids) > 1:
        yield np.array(ids), values
