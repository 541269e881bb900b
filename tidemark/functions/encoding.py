"""JSON encodings of nested document fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.timestamps import iso_text

_KEEP_NULLS = {"ignoreNullFields": "false"}


def json_text(c: Column) -> Column:
    """JSON text of an array or object in source order; null elements and
    null fields are written as JSON null.  A null input stays null."""
    return F.to_json(c, _KEEP_NULLS)


def price_changes_json(c: Column) -> Column:
    """JSON array of ``{date, price}`` in stored order, dates as ISO text.

    Formatting the date first keeps all six fraction digits; ``to_json`` on
    a timestamp would cut them to milliseconds.
    """
    return F.to_json(
        F.transform(
            c,
            lambda x: F.struct(
                iso_text(x["date"]).alias("date"),
                x["price"].cast("double").alias("price"),
            ),
        ),
        _KEEP_NULLS,
    )


def row_json(columns: list[str]) -> Column:
    """One JSON object holding ``columns`` as members; null members are
    omitted, which is what a topic consumer of these messages expects."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))
