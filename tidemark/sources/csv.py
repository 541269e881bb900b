"""Character CSV reader.

The file is standard CSV: a field is quoted when it holds a comma, quote or
line break, and quotes inside are doubled.  ``multiLine`` keeps a quoted
line break inside its field; it also means one task reads each file from
the start, so large inputs should arrive as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The eleven character columns in file order.
CHARACTER_COLUMNS = [
    "id",
    "PageID",
    "Name",
    "Universe",
    "URL",
    "Identity",
    "Gender",
    "Marital",
    "Teams",
    "Weight",
    "Creators",
]

#: Column types of a typed load; every other column is a string.
TYPED_COLUMNS = {"id": "bigint", "PageID": "bigint", "Weight": "double"}

STANDARD_CSV = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}


def character_schema(types: dict[str, str] | None = None) -> str:
    types = TYPED_COLUMNS if types is None else types
    return ", ".join(f"`{c}` {types.get(c, 'string')}" for c in CHARACTER_COLUMNS)


#: Null marker that no text field holds, so that only an unquoted empty field
#: reads as null and a quoted empty field (``""``) stays the empty string.
_NO_NULL_TEXT = "\u0000"


def read_csv(
    spark: SparkSession,
    path: str,
    header: bool = False,
    infer_schema: bool = False,
    schema: str | None = None,
    empty_is_null: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read standard CSV.  An unquoted empty field is null; ``""`` is the
    empty string unless ``empty_is_null``, which makes every empty field null
    (the rule of a bulk load)."""
    reader = spark.read.options(**STANDARD_CSV).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    null_value = "" if empty_is_null else _NO_NULL_TEXT
    return reader.csv(path, header=header, inferSchema=infer_schema and schema is None, nullValue=null_value)


def name_by_position(df: DataFrame, names: list[str] = CHARACTER_COLUMNS) -> DataFrame:
    """Name the columns by position; a wrong column count raises."""
    return df.toDF(*names)


def conform(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns to ``types``; values that do not fit become null."""
    return df.select(
        *[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns]
    )
