"""UUID text: validation and the canonical lower-case hyphenated form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: 32 hex digits, either bare or hyphenated 8-4-4-4-12, any case.
UUID_PATTERN = (
    r"^([0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}"
    r"-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})\z"
)


def is_uuid_text(c: Column) -> Column:
    """True when ``c`` is a UUID in either accepted spelling; null for null."""
    return c.rlike(UUID_PATTERN)


def canonical_uuid(c: Column) -> Column:
    """Lower-case hyphenated form of a valid UUID string, else null.

    Keys are compared in this form, so the same ID written in upper case or
    without hyphens matches its canonical spelling.
    """
    digits = F.lower(F.regexp_replace(c, "-", ""))
    hyphenated = F.regexp_replace(
        digits, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"
    )
    return F.when(is_uuid_text(c), hyphenated)


def md5_uuid(tag: str, c: Column) -> Column:
    """A UUID derived from ``md5('<tag>:<value>')``: stable and reproducible."""
    digest = F.md5(F.concat(F.lit(f"{tag}:"), c.cast("string")))
    return F.regexp_replace(digest, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
