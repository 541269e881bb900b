"""Upsert into a catalog table whose format supports ``MERGE INTO``.

Table formats with row-level merge (Delta Lake, Apache Iceberg, and others
plugged into the session's catalog) rewrite only the files that hold
matched keys, which is what an hourly sync of a very large target needs.
This sink hands the newest-per-key delta to such a table; it requires the
format's package on the session's class path.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame


def merge_into_sql(table: str, source_view: str, keys: Sequence[str], columns: Sequence[str]) -> str:
    on = " AND ".join(f"t.`{k}` = s.`{k}`" for k in keys)
    updates = ", ".join(f"t.`{c}` = s.`{c}`" for c in columns if c not in keys)
    names = ", ".join(f"`{c}`" for c in columns)
    values = ", ".join(f"s.`{c}`" for c in columns)
    return (
        f"MERGE INTO {table} t USING {source_view} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})"
    )


def merge_into(delta: DataFrame, table: str, keys: Sequence[str]) -> None:
    """Insert new keys of ``delta`` into ``table`` and overwrite every
    non-key column of existing ones; ``delta`` holds one row per key."""
    view = f"tidemark_delta_{uuid.uuid4().hex[:12]}"
    delta.createOrReplaceTempView(view)
    try:
        delta.sparkSession.sql(merge_into_sql(table, view, keys, delta.columns))
    finally:
        delta.sparkSession.catalog.dropTempView(view)
