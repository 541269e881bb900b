"""Erase the data of users who asked for it, for good.

An erasure removes rows from a target and from the rejected versions beside it,
and then every older stored state that still has them.  Later syncs read the
documents through :func:`without_erased`, so none brings a row back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ids import canonical_uuid
from tidemark.operators.merge import BROADCAST_KEY_LIMIT
from tidemark.plans import replication as rep
from tidemark.plans.reconciliation import apply_differences
from tidemark.plans.specs import TableSpec
from tidemark.sinks.versioned import VersionedTable, write_part


def latest_requests(requests: DataFrame) -> DataFrame:
    """``erased_user`` and ``erased_at``, the time up to which their data goes,
    of all valid ``requests(user_id, requested_at)``.  The requests are sent to
    every task if there are few enough."""
    user = canonical_uuid(F.col("user_id"))
    valid = requests.select(user.alias("erased_user"), F.col("requested_at").cast("timestamp_ntz").alias("at")).dropna()
    latest = valid.groupBy("erased_user").agg(F.max("at").alias("erased_at"))
    return F.broadcast(latest) if requests.count() <= BROADCAST_KEY_LIMIT else latest


def _asked_for(rows: DataFrame, latest: DataFrame):
    return (canonical_uuid(rows["user_id"]) == latest["erased_user"]) & (rows["last_modified"] <= latest["erased_at"])


def without_erased(documents: DataFrame, latest: DataFrame) -> DataFrame:
    """The documents that a sync may still read."""
    return documents.join(latest, _asked_for(documents, latest), "left_anti")


def erase(documents: DataFrame, spec: TableSpec, table: VersionedTable, latest: DataFrame) -> tuple[dict, DataFrame]:
    """Remove what ``latest`` requests cover from a target and its rejected
    versions, and all older states of both.

    Rejected versions have no user of their own, so ``documents``, the
    collection they came from, tells it.  Returns the target's figures
    (``rows_before``, ``erased``, ``users``) and the removed rejected versions
    with their ``user``.
    """
    spark = documents.sparkSession
    before = table.head().row_count
    _, path = table.begin()
    target = rep.read_target(table, spec)
    gone = target.join(latest, _asked_for(target, latest), "left_semi")
    deleted = gone.select(spec.key, F.lit("deleted").alias("difference"), F.struct(*target.columns).alias("held"), F.lit(None).cast(target.schema).alias("exported"))
    write_part(deleted, f"{path}/erased")
    deleted = spark.read.parquet(f"{path}/erased")
    figures = deleted.agg(F.count("*").alias("erased"), F.count_distinct("held.user_id").alias("users")).first().asDict()

    rejects = rep.read_rejects(table)
    owners = documents.join(latest, _asked_for(documents, latest)).select("_id", F.col("erased_user").alias("user"))
    write_part(rejects.join(owners, "_id").select(*rejects.columns, "user"), f"{path}/erased_rejects")
    removed = spark.read.parquet(f"{path}/erased_rejects").select("collection", "_id", "user")
    removed = removed.checkpoint()  # the folder goes with the older states
    apply_differences(deleted, spec, table, rejects.join(removed, ["collection", "_id"], "left_anti"))
    table.prune([])
    return {"rows_before": before} | figures, removed
