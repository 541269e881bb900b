"""Which fields and types the documents of schemaless collections hold."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timestamps import arrival_seconds, ntz_literal

TYPES = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}
UNREADABLE = ("", "unreadable")


def fields_of(document: str | None) -> set[tuple[str, str]]:
    """``(field, type)`` of every value in a JSON object, at any depth.

    A field is the way to a value: member names joined by dots, and ``[]`` for
    the elements of an array.  Text that isn't one whole JSON object is the one
    field without a name, of type ``unreadable``."""
    try:
        root = json.loads(document, parse_constant=_no_json) if document else None
    except (ValueError, RecursionError):
        root = None
    if not isinstance(root, dict):
        return {UNREADABLE}
    found, todo = set(), [(name, value) for name, value in root.items()]
    while todo:
        field, value = todo.pop()
        found.add((field, TYPES[type(value)]))
        if isinstance(value, dict):
            todo += [(f"{field}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            todo += [(f"{field}[]", inner) for inner in value]
    return found


def _no_json(constant: str):
    raise ValueError(f"{constant} isn't JSON")


def _fields(documents: pd.Series) -> pd.Series:
    return documents.map(lambda text: [{"field": field, "type": kind} for field, kind in fields_of(text)])


def field_profile(documents: DataFrame) -> DataFrame:
    """Per collection, field and type of ``documents(_id, collection, document)``:
    how many documents have such a value, and when the first and the last of
    them arrived.

    Type ``missing`` counts the readable documents of a collection without any
    value at a field that others have; ``null`` is a value.  Each document is
    parsed once, where it lies; only the names of each collection's fields are
    sent around, and counts are combined before they are shuffled.
    """
    found = F.pandas_udf(_fields, "array<struct<field: string, type: string>>")("document")
    rows = documents.select("collection", arrival_seconds(F.col("_id")).alias("at"), found.alias("found"))
    present = _counted(rows.select("collection", "at", F.explode("found").alias("value")).select("collection", "at", "value.*"))
    names = present.where("field <> ''").groupBy("collection").agg(F.collect_set("field").alias("fields"))
    absent = F.explode(F.array_except("fields", "found.field")).alias("field")
    readable = rows.where(~F.array_contains("found.type", UNREADABLE[1]))
    missing = readable.join(F.broadcast(names), "collection").select("collection", "at", absent, F.lit("missing").alias("type"))
    time = lambda c: F.timestamp_add("SECOND", F.col(c), ntz_literal("1970-01-01 00:00:00")).alias(c)
    return present.union(_counted(missing)).select("collection", "field", "type", "documents", time("first_seen"), time("last_seen"))


def _counted(values: DataFrame) -> DataFrame:
    return values.groupBy("collection", "field", "type").agg(F.count("*").alias("documents"), F.min("at").alias("first_seen"), F.max("at").alias("last_seen"))
