"""Versioned tables: write a new version, then publish it with one log row.

Overwriting a Parquet path that the same plan reads destroys data, and two
catalog updates are not atomic.  A versioned table therefore writes every
change to a fresh folder and only then appends one row to its commit log.
Readers take the newest logged version, so they see the old or the new
state, never a partial one, and a job stopped before its log row leaves
the table as it was.  A version may keep parts of the previous one (its
log row points at their folders), so an unchanged part is never copied.
One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.timestamps import ntz_literal
from tidemark.sinks.paths import path_exists, remove_unused

LOG_SCHEMA = (
    "version long, path string, parts map<string,string>, high_water_mark timestamp_ntz, "
    "row_count long, batch_id long, stream string, committed_at timestamp"
)


@dataclass(frozen=True)
class Version:
    version: int
    path: str
    high_water_mark: dt.datetime | None = None
    row_count: int | None = None
    batch_id: int | None = None
    parts: dict[str, str] = field(default_factory=dict)
    #: The stream that published it; batch ids count within a stream.
    stream: str | None = None

    def part_path(self, part: str) -> str:
        return self.parts.get(part) or f"{self.path}/{part}"

    def partitions(self, part: str) -> dict[str, str]:
        """Folders of a partitioned part, by partition value (empty for an
        unpartitioned part)."""
        prefix = f"{part}/"
        return {k[len(prefix):]: v for k, v in self.parts.items() if k.startswith(prefix)}

    def part_entries(self, part: str) -> dict[str, str]:
        """What a later version puts into its ``parts`` to keep ``part`` whole."""
        partitions = {k: v for k, v in self.parts.items() if k.startswith(f"{part}/")}
        return partitions or {part: self.part_path(part)}

    def part_paths(self, part: str) -> list[str]:
        """Every folder holding ``part``: its partition folders, or the one
        folder of an unpartitioned part."""
        partitions = self.partitions(part)
        return list(partitions.values()) if partitions else [self.part_path(part)]


#: Version folders become visible only through the commit log, so their
#: files need not be published by Hadoop's job-commit rename; committing
#: each task's files in place (algorithm 2) saves a pass of renames.  Most of
#: their bytes are ids in hexadecimal text, which zstd halves and snappy doesn't.
PART_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2", "compression": "zstd"}


def write_part(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write one part of an uncommitted version as Parquet, optionally in
    one folder per value of ``partition_by`` (``<column>=<value>``)."""
    writer = df.write.options(**PART_WRITE_OPTIONS)
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


class VersionedTable:
    """A table under ``root`` made of version folders and a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"
        self._last_commit: Version | None = None
        self._begun: list[str] = []

    def head(self) -> Version | None:
        """The newest committed version, or None before the first commit.

        After this object has committed, that version is the head (one
        writer per table), so the log is not read again."""
        if self._last_commit is not None:
            return self._last_commit
        if not path_exists(self.spark, self.log_path):
            return None
        return self._logged(F.lit(True))

    def version(self, number: int) -> Version | None:
        """The committed version of this number."""
        return self._logged(F.col("version") == number)

    def _logged(self, which: Column) -> Version | None:
        log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        rows = log.where(which).orderBy(F.desc("version")).limit(1).collect()
        if not rows:
            return None
        r = rows[0]
        return Version(r.version, r.path, r.high_water_mark, r.row_count, r.batch_id, dict(r.parts or {}), r.stream)

    def read(self, part: str, schema: StructType | str, at: Version | None = None) -> DataFrame:
        """Part ``part`` of version ``at`` (default: the newest); an empty
        frame when the table has no version yet."""
        head = at if at is not None else self.head()
        if head is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*head.part_paths(part))

    def begin(self, head: Version | None = None) -> tuple[int, str]:
        """Number and folder of the version after ``head`` (default: the
        newest).  The folder name is unique, so a rerun after a stop never
        writes into a half-written folder."""
        head = head if head is not None else self.head()
        version = 1 if head is None else head.version + 1
        path = f"{self.root}/v{version:010d}-{uuid.uuid4().hex[:8]}"
        self._begun.append(path)
        return version, path

    def commit(
        self,
        version: int,
        path: str,
        high_water_mark: dt.datetime | None = None,
        row_count: int | None = None,
        batch_id: int | None = None,
        parts: dict[str, str] | None = None,
        stream: str | None = None,
    ) -> Version:
        """Publish ``path`` as ``version`` by appending its log row.  ``parts``
        maps part names to folders kept from earlier versions."""
        parts = dict(parts or {})
        entries = [F.lit(x) for kv in parts.items() for x in kv]
        row = self.spark.range(1).select(
            F.lit(version).cast("long").alias("version"),
            F.lit(path).alias("path"),
            (F.create_map(*entries) if entries else F.create_map().cast("map<string,string>")).alias("parts"),
            (ntz_literal(high_water_mark) if high_water_mark else F.lit(None).cast("timestamp_ntz")).alias(
                "high_water_mark"
            ),
            F.lit(row_count).cast("long").alias("row_count"),
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.lit(stream).cast("string").alias("stream"),
            F.current_timestamp().alias("committed_at"),
        )
        row.coalesce(1).write.mode("append").parquet(self.log_path)
        self._last_commit = Version(version, path, high_water_mark, row_count, batch_id, parts, stream)
        return self._last_commit

    def has_batch(self, stream: str | None, batch_id: int) -> bool:
        """Whether this batch of ``stream`` was published.  Another stream, such
        as one with a new checkpoint, counts its batches from 0 again."""
        head = self.head()
        if head is None:
            return False
        if head.stream == stream and head.batch_id is not None:
            return head.batch_id >= batch_id
        published = self.history().where(F.col("stream").eqNullSafe(F.lit(stream)) & (F.col("batch_id") >= batch_id))
        return bool(published.limit(1).count())

    def prune(self, keep: list[Version], parts: tuple[str, ...] = ("target", "rejects")) -> None:
        """Remove what the versions in ``keep`` and the newest one don't need:
        older data, staged rows and the leftovers of stopped runs.

        Only folders that this object began are touched.  Versions that are
        not kept stay in the log but can't be read any more."""
        head = self.head()
        kept = [*keep, head] if head else keep
        used = {folder for version in kept for part in parts for folder in version.part_paths(part)}
        for folder in self._begun:
            remove_unused(self.spark, folder, used)

    def history(self) -> DataFrame:
        """All committed versions, oldest first."""
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).orderBy("version")
