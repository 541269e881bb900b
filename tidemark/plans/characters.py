"""Character dataset jobs: scans, team counts, chart data and exports.

Counts group the raw text: values are not split, trimmed or case-folded and
null is its own group.  Each count is one group-by with partial aggregation
per task, so a team holding a large share of the characters costs one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.encoding import row_json
from tidemark.session import table_path, work_dir
from tidemark.sinks.csv import write_csv
from tidemark.sinks.keyed import create_database
from tidemark.sinks.topics import publish
from tidemark.sources.csv import (
    CHARACTER_COLUMNS,
    character_schema,
    conform,
    name_by_position,
    read_csv,
)
from tidemark.sources.topics import Topic

#: Types of an inferred scan: the integer and double columns of the file.
INFERRED_TYPES = {"id": "int", "PageID": "bigint", "Weight": "double"}


# -- scans ------------------------------------------------------------------


def scan_inferred(spark: SparkSession, csv_path: str) -> DataFrame:
    """Headerless CSV with its number columns as numbers ('007' reads as 7) and
    every other column as text, whatever a file's values look like."""
    return conform(scan_strings(spark, csv_path), INFERRED_TYPES)


def scan_strings(spark: SparkSession, csv_path: str) -> DataFrame:
    """Headerless CSV with every column as text, kept exactly."""
    return name_by_position(read_csv(spark, csv_path, header=False))


def import_csv(spark: SparkSession, csv_path: str, table: str, location: str) -> DataFrame:
    """Append a CSV with a header line into the typed table ``table``,
    creating it (empty, Parquet, at ``location``) if it does not exist.
    Empty fields load as null; the header is skipped and columns follow the
    table's column list."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({character_schema()}) USING parquet LOCATION '{location}'"
    )
    rows = read_csv(spark, csv_path, header=True, schema=character_schema(), empty_is_null=True)
    rows.write.insertInto(table)
    return spark.table(table)


# -- counts -------------------------------------------------------------------


def team_counts(characters: DataFrame) -> DataFrame:
    """Characters per raw ``Teams`` text."""
    return characters.groupBy("Teams").agg(F.count(F.lit(1)).alias("count"))


def distribution(characters: DataFrame, column: str) -> DataFrame:
    """Characters per raw value of ``column``: the data behind one chart."""
    return characters.groupBy(column).agg(F.count(F.lit(1)).alias("characters"))


def team_counts_job(
    spark: SparkSession, csv_path: str, table: str = "groupteams", location: str | None = None
) -> DataFrame:
    """Read the headerless CSV with inferred types, name its columns, count
    characters per team and replace table ``table`` stored at ``location``."""
    counts = team_counts(scan_inferred(spark, csv_path))
    writer = counts.write.mode("overwrite")
    if location is not None:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    return spark.table(table)


# -- topic ----------------------------------------------------------------------


def publish_records(spark: SparkSession, csv_path: str, topic: Topic) -> None:
    """Publish every record of the headerless CSV as one keyless message: a
    JSON object of the eleven columns as text, null fields omitted.  The
    scan and the encoding are one narrow stage; no shuffle."""
    records = scan_strings(spark, csv_path)
    publish(records.select(row_json(CHARACTER_COLUMNS).alias("value")), topic)


# -- exports ------------------------------------------------------------------


def export_team_counts(characters: DataFrame, folder: str) -> None:
    """Team counts as CSV with a ``Teams,count`` header, replacing ``folder``."""
    write_csv(team_counts(characters), folder, header=True)


def export_snapshot(characters: DataFrame, folder: str) -> None:
    """The whole table as headerless CSV files that read back exactly."""
    write_csv(characters.select(*CHARACTER_COLUMNS), folder, header=False)


# -- jobs over the character table ---------------------------------------------


def read_characters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The character table with every column as text."""
    return spark.read.schema(character_schema({})).parquet(table_path(source_dir, "comic_characters"))


def gender_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Characters per raw Gender value: the data behind the gender chart."""
    return distribution(read_characters(spark, source_dir), "Gender")


def marital_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Characters per raw Marital value: the data behind the relationship chart."""
    return distribution(read_characters(spark, source_dir), "Marital")


def universe_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Characters per raw Universe value: the data behind the universe chart."""
    return distribution(read_characters(spark, source_dir), "Universe")


def team_counts_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the team counts as CSV, then return them as read back."""
    folder = work_dir(spark, "team_counts_csv")
    export_team_counts(read_characters(spark, source_dir), folder)
    back = read_csv(spark, folder, header=True)
    return back.select("Teams", F.col("count").cast("bigint").alias("count"))


def character_table_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the character table as headerless CSV and return it as read back."""
    folder = work_dir(spark, "character_snapshot")
    export_snapshot(read_characters(spark, source_dir), folder)
    return scan_strings(spark, folder)


# -- releases -------------------------------------------------------------------


def release_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Messages ``(key, value, change)`` that turn one release of the character
    data into the next: each record that only the new one has, ``new`` or
    ``changed`` by whether its id was there before, and each id that is gone as
    ``removed``, without a value.

    Records are compared whole, as text.  Their order, repeated lines and
    records without an id don't matter.
    """
    columns = new.columns
    sides = [df.where("id is not null").select(*columns, F.lit(k).alias("was"), F.lit(1 - k).alias("now")) for k, df in ((1, old), (0, new))]
    records = sides[0].union(sides[1]).groupBy(*columns).agg(F.max("was").alias("was"), F.max("now").alias("now"))
    ids = records.groupBy(F.col("id").alias("key")).agg(F.max("was").alias("known"), F.max("now").alias("left"))
    added = records.where("now = 1 and was = 0").select(F.col("id").alias("key"), row_json(columns).alias("value"))
    change = F.when(F.col("known") == 0, "new").otherwise("changed")
    removed = ids.where("left = 0").select("key", F.lit(None).cast("string").alias("value"), F.lit("removed").alias("change"))
    return added.join(ids, "key").select("key", "value", change.alias("change")).union(removed)


def publish_release(new: DataFrame, published: str, topic: Topic) -> DataFrame:
    """Publish to ``topic`` what ``new`` changes against the table ``published``,
    which holds the release that consumers know and then becomes ``new``.

    A rerun after success finds no change.  One after a stop between the two
    steps sends the same messages again, which consumers can apply again.
    """
    spark = new.sparkSession
    messages = release_changes(spark.table(published), new).checkpoint()
    if not messages.isEmpty():
        header = F.struct(F.lit("change").alias("key"), F.col("change").cast("binary").alias("value"))
        publish(messages.select("key", "value", F.array(header).alias("headers")), topic)
        new.write.mode("overwrite").insertInto(published)
    return messages


def publish_character_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish only what the next release of the character data changes."""
    root = work_dir(spark, "character_changes")
    old, new = (spark.read.parquet(table_path(source_dir, t)) for t in ("comic_characters", "comic_characters_next"))
    published = f"{create_database(spark, f'releases_{root[-12:]}', f'{root}/tables')}.characters"
    old.write.saveAsTable(published)
    return publish_release(new.select(*old.columns), published, Topic("character_changes", "parquet", path=f"{root}/topic"))
