"""Load a synced table into an external relational database.

Rows go through Spark's JDBC writer into a staging table, sent in statement
batches of ``batch_size`` rows from every partition in parallel; one merge
statement then applies the staging table to the target inside the
database, so the target changes all at once and a failed load leaves it as
it was.  A rerun repeats the same merge and gives the same target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def merge_statement(
    target: str,
    staging: str,
    columns: Sequence[str],
    keys: Sequence[str],
    dialect: str = "standard",
    types: dict[str, str] | None = None,
) -> str:
    """SQL that inserts new keys from ``staging`` and overwrites every
    non-key column of existing ones.  ``types`` names the columns whose staged
    text must be cast, as PostgreSQL asks for ``uuid`` and ``jsonb`` columns."""
    types = types or {}
    others = [c for c in columns if c not in keys]
    cols = ", ".join(columns)
    if dialect == "postgresql":
        updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in others)
        staged = ", ".join(f"CAST({c} AS {types[c]}) AS {c}" if c in types else c for c in columns)
        return (
            f"INSERT INTO {target} ({cols}) SELECT {staged} FROM {staging} "
            f"ON CONFLICT ({', '.join(keys)}) DO UPDATE SET {updates}"
        )
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in others)
    values = ", ".join(f"s.{c}" for c in columns)
    return (
        f"MERGE INTO {target} t USING {staging} s ON ({on}) "
        f"WHEN MATCHED THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})"
    )


def dialect_of(url: str) -> str:
    return "postgresql" if url.startswith("jdbc:postgresql:") else "standard"


def load_over_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    batch_size: int = 1000,
    properties: dict[str, str] | None = None,
    staging: str | None = None,
    types: dict[str, str] | None = None,
) -> None:
    """Upsert ``df`` into ``table`` at ``url`` through a staging table;
    ``types`` as in :func:`merge_statement`."""
    props = dict(properties or {})
    staging = staging or f"{table}_staging"
    writer_props = {**props, "batchsize": str(batch_size), "isolationLevel": "READ_COMMITTED"}
    df.write.jdbc(url, staging, mode="overwrite", properties=writer_props)
    _execute(df, url, props, merge_statement(table, staging, df.columns, keys, dialect_of(url), types))


def _execute(df: DataFrame, url: str, props: dict[str, str], sql: str) -> None:
    """Run one statement on the database from the driver."""
    jvm = df.sparkSession.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    connection = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        statement.executeUpdate(sql)
        connection.commit()
    finally:
        connection.close()
