"""Labelled rows to train a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``(text, label)`` of at most ``rows / 2`` documents with label 1 and as
    many with label 0, drawn by a hash of their ids.

    The bound makes it safe to broadcast the drawn ids and to train on the
    driver.  Null labels, null ids and labels without a document are left out.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
    drawn = [known.where(f"label = {k}").orderBy(F.xxhash64("doc_id")).limit(rows // 2) for k in (0, 1)]
    drawn = drawn[0].union(drawn[1]).where("doc_id is not null")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(drawn), "doc_id").select("text", "label")
