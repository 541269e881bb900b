"""Cleaning by lines first, then by documents.

Each line must look like prose: it may not be a menu, a notice or a run of
symbols.  Lines that fail are removed, and a document that loses too much of
its text that way is rejected as a whole, as is one that is very short or
mostly repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import table_path

#: Documents with fewer words, or with a larger percentage of words in
#: repeated three-word windows, are rejected.
LEAST_WORDS = 50
MOST_REPEATED = 50
#: Documents that lose a larger part of their words with failed lines are rejected.
MOST_LOST = 0.3

_SPACE = " \t\n\x0b\f\r"
_SPACES = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]"
#: Runs of symbols or exclamation marks; one for every five words fails a line.
_SHOUTING = r"[#*$%&<>~^=_@!?]{2,}"
#: Separators between entries of a menu or breadcrumb; three in a line fail it.
_SEPARATORS = r"[|»›•·]|\s[<>/]\s"
#: Phrases of notices and page furniture; one in a line of up to 30 words fails it.
_NOTICES = (
    r"(?i)\b(cookies?|javascript|privacy policy|terms of (use|service)|all rights reserved|log ?in|sign (up|in)"
    r"|subscribe|newsletter|read more|click here|share this|powered by|back to top|skip to content)\b"
)
#: A line of fewer than five words must end a sentence.
_ENDS_SENTENCE = r"[.!?:;…。！？][\"'”’»)\]]*\s*$"


def clean_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``clean_text`` (lines that pass, joined by line ends),
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` and ``kept``.

    Words are runs of characters other than space and control characters 9 to
    13; lines end at a line feed.  ``n_dup_lines`` counts lines with a word
    that equal an earlier line, ``n_repeat_words`` the words in three-word
    windows that occur twice or more.  A null or empty text has no words and
    is rejected.  Every row is judged on its own; existing columns of the
    names above are replaced, all others stay.
    """
    text = F.col("text")
    trimmed = F.btrim(text, F.lit(_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACES))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    added = ["clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    docs = docs.drop(*added)

    measured = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    measured = measured.withColumns({"words": words, "lines": lines})
    measured = measured.withColumns({"n_words": F.size("words").cast("long"), "clean_lines": F.filter("lines", _passes)})
    measured = measured.withColumn("windows", _sorted_windows(F.col("words"), F.col("n_words")))
    measured = measured.withColumn("repeats", _repeated_positions(F.col("windows"), F.col("words")))
    measured = measured.withColumns(
        {
            "clean_text": F.array_join("clean_lines", "\n"),
            "word_chars": F.char_length(F.array_join("words", "")).cast("long"),
            "n_symbols": (F.char_length(text) - F.char_length(F.regexp_replace(text, _SYMBOLS, ""))).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "n_repeat_words": _covered_words(F.col("repeats")),
        }
    )
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    kept_chars = F.char_length(F.col("clean_text")) >= (1 - MOST_LOST) * F.char_length(F.array_join("lines", "\n"))
    return measured.withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & kept_chars).select("row.*", *added)


def _passes(line: Column) -> Column:
    """Whether a line is prose: neither shouting, menu, notice nor fragment."""
    n_words = F.regexp_count(line, F.lit(r"\S+"))
    shouting = 5 * F.regexp_count(line, F.lit(_SHOUTING)) >= n_words
    menu = F.regexp_count(line, F.lit(_SEPARATORS)) >= 3
    notice = (n_words <= 30) & F.rlike(line, F.lit(_NOTICES))
    fragment = (n_words < 5) & ~F.rlike(line, F.lit(_ENDS_SENTENCE))
    return ~(shouting | menu | notice | fragment)


def _sorted_windows(words: Column, n_words: Column) -> Column:
    """Hash and position of each three-word window.  Sorted, equal windows are
    neighbours."""

    def window(k: Column) -> Column:
        hashed = F.xxhash64(F.get(words, k), F.get(words, k + 1), F.get(words, k + 2))
        return F.struct(hashed.alias("hash"), k.alias("at"))

    none = F.array().cast("array<struct<hash: bigint, at: int>>")
    return F.when(n_words < 3, none).otherwise(F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)))


def _repeated_positions(windows: Column, words: Column) -> Column:
    """Sorted positions of the windows that occur twice or more.  Windows with
    equal hashes are compared word by word."""
    def equal(one: Column, other: Column) -> Column:
        same = one["hash"] == other["hash"]
        for k in range(3):
            same = same & (F.get(words, one["at"] + k) == F.get(words, other["at"] + k))
        return F.coalesce(same, F.lit(False))

    repeated = F.filter(windows, lambda one, k: equal(one, F.get(windows, k - 1)) | equal(one, F.get(windows, k + 1)))
    return F.sort_array(F.transform(repeated, lambda one: one["at"].cast("long")))


def _covered_words(repeats: Column) -> Column:
    """How many words lie in windows of three at these positions."""
    first = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).cast("long").alias("last"))
    add = lambda seen, at: F.struct((seen["words"] + F.least(F.lit(3), at - seen["last"])).alias("words"), at.alias("last"))
    return F.aggregate(repeats, first, add, lambda seen: seen["words"])


def cleaned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the line and document rules find in every text of ``documents``."""
    cleaned = clean_lines(spark.read.parquet(table_path(source_dir, "documents")))
    return cleaned.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
