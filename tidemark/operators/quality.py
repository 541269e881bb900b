"""Row validation: named rules, reasons per row, and accept/reject splits.

A rule names the column it guards and a predicate that is true when the row
breaks it.  All rules of a table are evaluated in one projection, so
validation adds no pass over the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ids import is_uuid_text

#: Rule names used in reasons and violation reports.
NULL_VALUE = "null_value"
ID_INVALID = "id_invalid"
TOO_LONG = "too_long"
RATING_RANGE = "rating_range"
NULL_PRICE_CHANGE = "null_price_change"
PRICE_OVERFLOW = "price_overflow"


@dataclass(frozen=True)
class Rule:
    """``broken`` maps the source row (a DataFrame) to a boolean Column."""

    rule: str
    column: str
    broken: Callable[[DataFrame], Column]

    @property
    def label(self) -> str:
        return f"{self.rule}:{self.column}"


def not_null(column: str) -> Rule:
    return Rule(NULL_VALUE, column, lambda d: d[column].isNull())


def valid_id(column: str) -> Rule:
    """Non-null text that is not a UUID (nulls are reported by ``not_null``)."""
    return Rule(ID_INVALID, column, lambda d: d[column].isNotNull() & ~is_uuid_text(d[column]))


def max_length(column: str, limit: int) -> Rule:
    return Rule(TOO_LONG, column, lambda d: d[column].isNotNull() & (F.length(d[column]) > limit))


def between(column: str, low: int, high: int, rule: str = RATING_RANGE) -> Rule:
    return Rule(rule, column, lambda d: d[column].isNotNull() & ~d[column].between(low, high))


def reasons(d: DataFrame, rules: Sequence[Rule]) -> Column:
    """Array of ``rule:column`` labels of every rule the row breaks (empty when
    the row is valid).  Predicates are written null-safe; one that still
    evaluates to null counts as broken rather than letting the row through.

    The array is a concatenation of one- or zero-element arrays rather than
    a filtered array: filtering takes a lambda, and lambdas keep the whole
    projection out of whole-stage code generation."""
    none = F.array().cast("array<string>")
    return F.concat(
        *[
            F.when(F.coalesce(r.broken(d), F.lit(True)), F.array(F.lit(r.label))).otherwise(none)
            for r in rules
        ]
    )


def violations(d: DataFrame, rules: Sequence[Rule], id_column: str = "_id") -> DataFrame:
    """One row per (row, broken rule): ``id_column, column, rule``."""
    hits = F.array_compact(
        F.array(
            *[
                F.when(
                    F.coalesce(r.broken(d), F.lit(True)),
                    F.struct(F.lit(r.column).alias("column"), F.lit(r.rule).alias("rule")),
                )
                for r in rules
            ]
        )
    )
    return d.select(d[id_column], F.explode(hits).alias("v")).select(
        id_column, "v.column", "v.rule"
    )
