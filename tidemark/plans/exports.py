"""Loading collections from JSON-lines exports, with every line accounted for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import jobs, specs
from tidemark.session import work_dir
from tidemark.sinks.versioned import VersionedTable, write_part
from tidemark.streaming.topics import is_json_object


def load_exports(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Sync each collection of ``folders`` (name to folder of JSON lines) into
    an empty target; returns one row per collection with its lines' outcomes.

    A line that is not one whole JSON object is malformed: its text goes to
    the folder ``malformed`` beside the target.  Other lines are undated (no
    ``last_modified``), rejected with reasons, or accepted.
    """
    root = work_dir(spark, "exports")
    used = [s for s in specs.ALL_SPECS if s.collection in folders]
    tables = {s.target: VersionedTable(spark, f"{root}/{s.target}") for s in used}
    documents, seen = {}, {}
    for spec in used:
        lines = spark.read.text(folders[spec.collection], lineSep="\n").select("value", is_json_object(F.col("value")).alias("whole"))
        counts = Observation()
        observed = lines.observe(counts, F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("whole")).alias("malformed"))
        write_part(observed.where("not whole").select("value"), f"{root}/malformed/{spec.collection}")
        seen[spec.target] = counts.get
        documents[spec.collection] = lines.where("whole").select(F.from_json("value", spec.source_schema).alias("doc")).select("doc.*")
    rows = []
    for result in jobs.sync_all(spark, documents, tables):
        lines, malformed = seen[result.table]["lines"], seen[result.table]["malformed"]
        head = tables[result.table].head()
        values = {
            "lines": lines,
            "malformed": malformed,
            "undated": lines - malformed - result.candidates,
            "rejected": result.rejected,
            "accepted": result.accepted,
            "target_rows": head.row_count if head else 0,
        }
        collection = next(s.collection for s in used if s.target == result.table)
        rows.append(F.struct(F.lit(collection).alias("collection"), *[F.lit(n).cast("long").alias(name) for name, n in values.items()]))
    return spark.range(1).select(F.inline(F.array(*rows)))
