"""Daily visits from a stream: the split into batches must not matter."""

from pyspark.sql import functions as F

from compare import assert_same, duck
from tidemark.plans import duckdb_sql as sql
from tidemark.plans.specs import EVENT_LOGS
from tidemark.session import work_dir
from tidemark.sinks.keyed import create_database
from tidemark.streaming.visits import keep_daily_visits


def test_batches_by_arrival_and_a_restart_give_the_same_figures(spark, data_root):
    source = f"{data_root}/sf0.001"
    root = work_dir(spark, "live-visits")
    database = create_database(spark, f"visits_test_{root[-12:]}", f"{root}/tables")
    docs = spark.read.schema(EVENT_LOGS.source_schema).parquet(f"{source}/event_log_docs.parquet")
    arrived = F.conv(F.substring("_id", 1, 8), 16, 10).cast("long")
    cuts = docs.select(arrived.alias("at")).approxQuantile("at", [0.3, 0.31, 0.7], 0)
    bounds = [0, *cuts, 1 << 40]
    for low, high in zip(bounds, bounds[1:]):
        docs.where((arrived >= low) & (arrived < high)).coalesce(1).write.mode("append").parquet(f"{root}/documents")
        stream = spark.readStream.schema(EVENT_LOGS.source_schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/documents")
        found = keep_daily_visits(spark, stream, f"{database}.v", f"{root}/checkpoint")
    assert_same(found, duck(source), sql.LIVE_DAILY_VISITS_SQL)
    late = spark.table(f"{database}.v_late_events")
    assert late.select("event_id").distinct().count() == found.agg(F.sum("late_events")).first()[0] > 0
