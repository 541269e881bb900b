"""Keep a target table current from a document stream.

Each micro-batch is validated like a batch sync and merged so that a key
keeps the version with the greatest cursor seen so far, ties to the greater
store id, whichever batch it came in.  The target keeps the store id of its
rows for that comparison.  Each batch is published as one table version
tagged with its batch id, so a batch replayed after a restart is skipped
rather than applied twice, and progress is kept in the stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import merge_newest
from tidemark.plans import replication as rep
from tidemark.plans.specs import TableSpec
from tidemark.sinks.versioned import VersionedTable, write_part
from tidemark.streaming.topics import stream_identity


def _target_with_id(spec: TableSpec) -> str:
    return f"{spec.target_ddl}, _id string"


def merge_batch(
    batch: DataFrame, batch_id: int, spec: TableSpec, table: VersionedTable, stream: str | None = None
) -> None:
    """Validate one batch of documents and merge it into ``table``; a batch
    that ``stream`` has published before changes nothing."""
    if table.has_batch(stream, batch_id):
        return
    head = table.head()
    version, path = table.begin(head)
    staged_path = f"{path}/delta"
    seen = Observation()
    checked = rep.checked(batch, spec)
    ok = F.size("_reasons") == 0
    write_part(checked.observe(seen, F.count_if(ok).alias("ok"), F.count_if(~ok).alias("bad")), staged_path)
    staged = batch.sparkSession.read.schema(checked.schema).parquet(staged_path)

    n_ok = seen.get["ok"]

    def merge(previous: DataFrame, best: DataFrame, valid: DataFrame) -> DataFrame:
        return merge_newest(previous, best, [spec.key], spec.cursor, tie_break="_id", delta_rows=n_ok)

    parts, row_count = rep.rewrite_touched_partitions(
        table, head, spec, staged, n_ok, path, merge, extra_columns=("_id",)
    )
    if seen.get["bad"] or head is None:
        new_rejects = rep.rejected(staged, spec)
        old_rejects = table.read("rejects", rep.REJECT_SCHEMA, at=head)
        kept = old_rejects.join(new_rejects.select(*rep.REJECT_KEYS), rep.REJECT_KEYS, "left_anti")
        write_part(kept.unionByName(new_rejects), f"{path}/rejects")
    else:
        parts |= head.part_entries("rejects")
    table.commit(version, path, row_count=row_count, batch_id=batch_id, parts=parts, stream=stream)


def stream_sync(
    spark: SparkSession,
    documents: DataFrame,
    spec: TableSpec,
    table: VersionedTable,
    checkpoint: str,
) -> DataFrame:
    """Consume everything available on ``documents`` (a streaming frame),
    merging batch by batch, and return the target without store ids."""
    query = (
        documents.writeStream.foreachBatch(
            lambda b, i: merge_batch(b, i, spec, table, stream_identity(spark, checkpoint))
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read("target", _target_with_id(spec)).drop("_id")
