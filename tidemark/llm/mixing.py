"""Mixing sources to target shares of the training text.

Every document is repeated at random, with a mean chosen so that its source
gets its share.  The number of copies is the inverse of the Poisson
distribution at a hash of the document: it needs no state, and a rerun or a
lost executor gives the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import table_path

#: Up to so many sources are joined by broadcast; beyond, by a shuffle.
BROADCAST_SOURCES = 100_000
#: The largest mean of one draw; a larger one is the sum of several draws.
DRAWN = 500


def mix_sources(docs: DataFrame, shares: dict[str, float] | None = None, seed: int = 0) -> DataFrame:
    """``docs`` repeated so that sources approach their shares, in random order.

    ``shares`` maps a source to its part of the text's bytes; sources that it
    lacks get none.  Without it, all sources get equal parts.  The result has
    about as many bytes as ``docs``.  Columns added: ``rate`` (mean copies per
    document of the source) and ``copy`` (from 1; a document drawn 0 times is
    missing).  Existing columns of these names are replaced, all others stay.

    A null ``source`` is a source of its own, named ``""`` in ``shares``.  Null
    and empty texts weigh one byte, like a line end.  Rows that are equal in
    id and text are repeated equally often.
    """
    docs = docs.drop("rate", "copy")
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row"), source.alias("source_name"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"))
    sizes = docs.groupBy(source.alias("source_name")).agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1)).cast("double").alias("bytes"))
    if shares is None:
        share = F.lit(1.0)
    else:
        given = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]) if shares else F.lit(None).cast("map<string,double>")
        share = F.coalesce(given[F.col("source_name")], F.lit(0.0)).cast("double")
    sizes = sizes.withColumn("share", share)
    total = sizes.agg(F.sum("bytes").alias("bytes"), F.sum("share").alias("share"), F.count("*").alias("sources")).first()
    rate = F.lit(total.bytes or 0.0) * F.col("share") / F.lit(total.share or 1.0) / F.col("bytes")
    rates = sizes.select("source_name", rate.alias("rate")).withColumn("draws", F.greatest(F.ceil(F.col("rate") / DRAWN), F.lit(1)).cast("int"))
    rates = rates.withColumn("levels", _poisson_levels(F.col("rate") / F.col("draws")))
    if total.sources <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)

    def drawn(number: Column) -> Column:
        draw = F.pmod(F.xxhash64("key", number), F.lit(1 << 53)) / F.lit(float(1 << 53))
        return F.size(F.filter("levels", lambda level: level <= draw))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda copies, number: copies + drawn(number))
    mixed = (
        rows.join(rates, "source_name")
        .withColumn("copies", copies)
        .where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), "key", "copy"))
    )
    return mixed.repartition("place").sortWithinPartitions("place").select("row.*", "rate", "copy")


def _poisson_levels(mean: Column) -> Column:
    """The distribution function at 0, 1, ... until it is 1 but for rounding.
    As many of them as lie at or below a uniform draw are the copies."""
    last = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")
    first = F.struct(F.exp(-mean).alias("chance"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("levels"))

    def add(levels: Column, k: Column) -> Column:
        chance = levels["chance"] * mean / k
        return F.struct(chance.alias("chance"), (levels["sum"] + chance).alias("sum"), F.concat(levels["levels"], F.array(levels["sum"] + chance)).alias("levels"))

    return F.aggregate(F.sequence(F.lit(1), last), first, add, lambda levels: levels["levels"])


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """``documents`` repeated and shuffled so that every source has an equal
    part of the text."""
    return mix_sources(spark.read.parquet(table_path(source_dir, "documents")))
