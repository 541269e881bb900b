"""The typed target tables in the session catalog.

``create_typed_tables`` declares the seven targets as Parquet tables;
``register_version`` points a view at a committed version of a versioned
table, so SQL users read the current state by name while the
sync keeps publishing new versions.  Column constraints are enforced by
the sync's rules, not by the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.plans.specs import ALL_SPECS, TableSpec
from tidemark.sinks.versioned import VersionedTable


def create_typed_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create ``database`` and, where absent, the seven empty typed tables
    under ``location``.  Returns the qualified table names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    names = []
    for spec in ALL_SPECS:
        name = f"{database}.{spec.target}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({spec.target_ddl}) USING parquet "
            f"LOCATION '{location}/{spec.target}'"
        )
        names.append(name)
    return names


def register_version(
    spark: SparkSession, name: str, table: VersionedTable, spec: TableSpec, part: str = "target"
) -> DataFrame:
    """Make the view ``name`` show ``part`` of the newest committed version of
    ``table``, all of its folders and exactly its declared columns.  It is one
    metastore update, so readers switch from the old files to the new at once."""
    head = table.head()
    if head is None:
        raise ValueError(f"{table.root} has no committed version")
    columns = StructType.fromDDL(spec.target_ddl)
    none = ", ".join(f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`" for c in columns)
    names = ", ".join(f"`{c.name}`" for c in columns)
    folders = head.part_paths(part) if head.row_count or head.row_count is None else []
    parts = [f"SELECT {none} WHERE false", *(f"SELECT {names} FROM parquet.`{folder}`" for folder in folders)]
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {' UNION ALL '.join(parts)}")
    return spark.table(name)


def publish_targets(spark: SparkSession, database: str, tables: dict[str, VersionedTable]) -> None:
    """Show the newest version of each target in ``tables`` under its name in
    ``database``, which is created if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for spec in ALL_SPECS:
        if spec.target in tables:
            register_version(spark, f"{database}.{spec.target}", tables[spec.target], spec)
