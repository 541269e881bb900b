"""Training sequences that never cross documents.

A document's token ids are split into pieces whose lengths are the powers of
two that its length is made of, with the greatest length used as often as it
fits.  Each piece is a sequence of its own, and sequences of equal length
form a bucket from which batches are drawn: nothing is padded, and no
sequence holds text of two documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tokens import block_tokenizer, default_ranks
from tidemark.llm.words import blocks
from tidemark.session import table_path

#: The longest sequence; a power of two.
SEQUENCE_TOKENS = 1024
#: Follows the last id of every document.
END_OF_DOCUMENT = 0

_PIECES = "doc_id long, sequence_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(docs: DataFrame, ranks: str | None = None, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per sequence: ``doc_id``, ``sequence_id``, ``start`` (ids of the
    document before it), ``length``, ``doc_tokens`` and ``ids`` (32-bit
    little-endian).

    ``ranks`` is the path of a byte-level BPE rank file that every worker can
    read.  ``length`` is the bucket: a power of two up to ``longest``.  A null
    or empty text is one sequence of one id.  Rows with equal or null ids are
    packed each on their own.  Nothing is shuffled.
    """
    ranks = ranks or default_ranks()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                ids, bounds = block_tokenizer(ranks).encode(block)
                ids = np.insert(ids, bounds[1:], END_OF_DOCUMENT)
                bounds = bounds + np.arange(len(bounds))
                doc, start, length = power_of_two_pieces(np.diff(bounds), longest)
                order = np.argsort(-length, kind="stable")
                doc, start, length = doc[order], start[order], length[order]
                first = bounds[doc] + start
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(doc + block.first)),
                        pa.array(np.zeros(len(doc), np.int64)),
                        pa.array(start),
                        pa.array(length),
                        pa.array(np.diff(bounds)[doc]),
                        pa.array([raw[a:b] for a, b in zip(4 * first, 4 * (first + length), strict=True)], pa.binary()),
                    ],
                    ["doc_id", "sequence_id", "start", "length", "doc_tokens", "ids"],
                )

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(pack, _PIECES).withColumn("sequence_id", F.monotonically_increasing_id())


def power_of_two_pieces(sizes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and length of each piece: as many of ``longest`` as fit
    and then the binary digits of the rest, greatest first."""
    powers = longest >> np.arange(longest.bit_length())
    counts = np.column_stack([sizes // longest, (sizes[:, None] & powers[1:]) > 0]).astype(np.int64)
    length = np.repeat(np.tile(powers, len(sizes)), counts.ravel())
    doc = np.repeat(np.arange(len(sizes)), counts.sum(1))
    before = np.cumsum(length) - length
    return doc, before - (np.cumsum(sizes) - sizes)[doc], length


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every token of ``documents`` lies in sequences of at most 1024 ids."""
    packed = pack_documents(spark.read.parquet(table_path(source_dir, "documents")))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))
