"""Ranked lexical search of many documents for a set of query texts.

A term counts more the fewer documents hold it, and each further occurrence in
a document adds less, the less so the longer the document is.  All weights are
whole numbers, so equal documents have equal scores on any machine.

Only a document's counts of the queries' terms and its length decide its
scores.  Documents that agree in both, such as copies and short texts with the
same few terms, form a class that is scored once and stands for its members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.store import stored
from tidemark.llm.words import ALPHANUMERIC, SpanHashes, blocks, find_words
from tidemark.session import table_path

#: Bytes of query texts that one pass over the documents searches for.  What
#: is sent to every task grows with it: its terms, and who asks for them.
QUERY_BYTES = 16 << 20
#: Scores that a task computes at a time.
BLOCK_SCORES = 1 << 21


def rank_documents(queries: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents per query.

    ``queries`` has ``item_id`` and ``text``, ``docs`` has ``doc_id`` and
    ``text``.  Terms are runs of letters, digits and characters beyond ASCII,
    with A to Z in lower case; a term that a query repeats counts as often.
    Documents without any term of a query, or with a score of 0, are not
    ranked; equal scores go by ascending ``doc_id``.  Null and empty texts have
    no terms.  Rows that repeat a ``doc_id`` are documents of their own.  Rows
    that repeat a query's id and text count once; rows without an id are left
    out on both sides.  Other columns are ignored.
    """
    queries = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null and text is not null").distinct()
    passes = -(-(queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = [_ranked(queries.where(part == n), docs, k) for n in range(passes)]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


def ranked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that rank highest for each item of ``benchmark``."""
    items, docs = (spark.read.parquet(table_path(source_dir, t)) for t in ("benchmark", "documents"))
    return rank_documents(items, docs)


def _ranked(queries: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    asked = queries.orderBy("item_id", "text").toArrow()
    terms = [own for _, counts, hashes in _hashed_terms(asked["text"].combine_chunks()) for own in np.split(hashes, np.cumsum(counts)[:-1])]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms]))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    bags = stored(rows.mapInArrow(lambda batches: _bags(batches, vocabulary), "doc_id long, n_terms long, terms array<int>, counts array<int>"), "term-counts")

    totals = bags.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    # One row for each term of the vocabulary.
    held = bags.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    documents_with = np.zeros(len(vocabulary), np.int64)
    documents_with[held["term"].to_numpy()] = held["count"].to_numpy()
    index = QueryIndex(asked["item_id"].to_numpy(), [np.searchsorted(vocabulary, t) for t in terms], documents_with, totals.documents)

    length = F.expr(f"25 + (75 * n_terms * {totals.documents}) div {max(totals.terms, 1)}")
    members = bags.where("size(terms) > 0").select("doc_id", length.alias("length"), "terms", "counts")
    # Classes are told apart by their hashes first, and then by all they hold.
    same = ["class", "length", "terms", "counts"]
    place = F.row_number().over(Window.partitionBy(*same).orderBy("doc_id"))
    members = members.withColumn("class", F.xxhash64(*same[1:])).withColumn("place", place).where(F.col("place") <= k)
    classes = members.groupBy(*same).agg(F.array_sort(F.collect_list("doc_id")).alias("doc_ids"))
    best = classes.select("length", "terms", "counts", "doc_ids").mapInArrow(lambda batches: index.best_classes(batches, k), "query int, item_id long, score long, doc_ids array<long>")
    ranked = best.select("query", "item_id", "score", F.explode("doc_ids").alias("doc_id"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return ranked.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _hashed_terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For some texts at a time: the place of the first, the number of terms of
    each, and all their terms' hashes."""
    for block in blocks(texts):
        words = find_words(block, ALPHANUMERIC)
        yield block.first, np.diff(words.bounds), SpanHashes(block.data).of(words.start, words.end)


def _bags(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and its counts of those in ``vocabulary``."""
    last = max(len(vocabulary) - 1, 0)
    for batch in batches:
        for first, counts, hashes in _hashed_terms(batch["text"]):
            owner = np.repeat(np.arange(len(counts)), counts)
            term = np.minimum(np.searchsorted(vocabulary, hashes), last)
            known = vocabulary[term] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
            pairs, repeats = np.unique(owner[known] * (last + 1) + term[known], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(len(counts) + 1) * (last + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, x.astype(np.int32)) for x in (pairs % (last + 1), repeats)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(counts)), pa.array(counts.astype(np.int64)), *lists], ["doc_id", "n_terms", "terms", "counts"])


class QueryIndex:
    """For each term, the queries that ask for it and what it is worth to them."""

    def __init__(self, item_ids: np.ndarray, terms: list[np.ndarray], documents_with: np.ndarray, documents: int):
        self.item_ids = item_ids
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in documents_with.tolist()], np.int64)
        query = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        term, self.query = np.concatenate([np.zeros(0, np.int64), *terms]).astype(np.int64), query
        order = np.argsort(term, kind="stable")
        self.query, self.worth = query[order], weights[term[order]]
        self.starts = np.searchsorted(term[order], np.arange(len(weights) + 1))

    def best_classes(self, batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
        """The ``k`` best classes of a task for each query, equal scores by the
        smallest id: no document of another class can be among the ``k`` best."""
        query, score, first_id = (np.zeros(0, np.int64) for _ in range(3))
        doc_ids = pa.array([], pa.list_(pa.int64()))
        least = np.ones(len(self.item_ids), np.int64)
        for batch in batches:
            for row, scores in self._scores(batch):
                place, asked = np.nonzero(scores >= least)
                own = batch["doc_ids"].slice(row, len(scores))
                smallest = own.flatten().to_numpy()[own.offsets.to_numpy()[:-1] - own.offsets[0].as_py()]
                source = np.concatenate([np.arange(len(query)), len(query) + place])
                query, score = np.concatenate([query, asked]), np.concatenate([score, scores[place, asked]])
                first_id = np.concatenate([first_id, smallest[place]])
                order = np.lexsort((first_id, -score, query))
                turn = np.arange(len(order)) - np.searchsorted(query[order], query[order])
                order, turn = order[turn < k], turn[turn < k]
                query, score, first_id = query[order], score[order], first_id[order]
                doc_ids = pa.concat_arrays([doc_ids, own.cast(doc_ids.type)]).take(pa.array(source[order]))
                least[query[turn == k - 1]] = score[turn == k - 1]
        yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), pa.array(self.item_ids[query]), pa.array(score), doc_ids], ["query", "item_id", "score", "doc_ids"])

    def _scores(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        """Scores of some rows at a time for all queries, and the first row's place."""
        sizes = batch["terms"].value_lengths().to_numpy()
        term, count = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        length = np.repeat(batch["length"].to_numpy(), sizes)
        value = 1_000_000_000 * count // (1000 * count + 8 * length)
        asking = self.starts[term + 1] - self.starts[term]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        work = np.concatenate([[0], np.cumsum(asking)])[ends] + np.arange(len(ends)) * len(self.item_ids)
        row = 0
        while row < len(sizes):
            last = max(row + 1, int(np.searchsorted(work, work[row] + BLOCK_SCORES, "right")) - 1)
            part = slice(ends[row], ends[last])
            times = asking[part]
            entry = np.repeat(self.starts[term[part]] - np.cumsum(times) + times, times) + np.arange(times.sum())
            place = np.repeat(np.repeat(np.arange(last - row), sizes[row:last]), times)
            scores = np.zeros((last - row, len(self.item_ids)), np.int64)
            np.add.at(scores, (place, self.query[entry]), self.worth[entry] * np.repeat(value[part], times))
            yield row, scores
            row = last


#: The same ranking for all items of ``benchmark`` as a query in DuckDB.
RANKED_ITEMS_SQL = r"""
WITH folded AS (
    SELECT 'd' AS side, doc_id AS id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
    UNION ALL
    SELECT 'q', item_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FROM benchmark
),
terms AS (
    SELECT side, id, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM folded
),
counts AS (SELECT id, term, count(*) AS tf FROM terms WHERE side = 'd' GROUP BY ALL),
lengths AS (SELECT id, sum(tf)::BIGINT AS n FROM counts GROUP BY id),
totals AS (SELECT count(*) AS documents, sum(n)::BIGINT AS terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, totals GROUP BY term, documents
),
scores AS (
    SELECT q.id AS item_id, c.id AS doc_id,
        sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * documents) // totals.terms))))::BIGINT AS score
    FROM terms q JOIN counts c USING (term) JOIN weights USING (term) JOIN lengths l ON l.id = c.id, totals
    WHERE side = 'q' GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
