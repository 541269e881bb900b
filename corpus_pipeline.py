"""From raw documents to training sequences, in stages.

Each stage is a function of ``(spark, docs, source_dir)``.  It works on all
documents that the stage before it kept, and its result is written before the
next one reads it, so a failed run can go on from the last whole stage.
Classifiers learn from the table ``labels`` in ``source_dir``.

Every stage takes null and empty texts, null ids, repeated rows and an empty
table.  A text that is null or empty is neither bad nor toxic and has no near
copies, so it reaches the end as a sequence of one closing token.  Of rows that
repeat both id and text, the near-duplicate stage keeps one.  Other columns pass
through; only ``score``, ``rate`` and ``copy`` are replaced by those of the stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_duplicates import drop_near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import ACCEPTED, fit_quality, score_quality
from tidemark.llm.store import stored
from tidemark.llm.toxicity import TOXIC, fit_toxicity, score_toxicity
from tidemark.session import table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = fit_quality(docs, spark.read.parquet(table_path(source_dir, "labels")))
    return score_quality(docs, model).where(f"score >= {ACCEPTED}").select(*docs.columns)


def drop_toxic_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without toxic language."""
    model = fit_toxicity(docs, spark.read.parquet(table_path(source_dir, "labels")))
    return score_toxicity(docs, model).where(f"score < {TOXIC}").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated so that every source has an equal part, in random order."""
    return mix_sources(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token sequences that don't cross documents."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("toxicity", drop_toxic_text),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the sequences."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"corpus-{name}")
    return docs
