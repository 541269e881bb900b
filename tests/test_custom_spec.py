"""A caller-defined mapping runs through the same sync as the built-in ones."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import canonical_uuid
from tidemark.operators import quality as q
from tidemark.operators.layout import preview
from tidemark.plans import replication as rep
from tidemark.plans.specs import TableSpec
from tidemark.session import work_dir
from tidemark.sinks.versioned import VersionedTable
from tidemark.sources.documents import USER_SESSION_DOCS

DEVICES = TableSpec(
    collection="user_session_docs",
    target="session_devices",
    key="session_id",
    source_schema=USER_SESSION_DOCS,
    project=lambda d: [
        canonical_uuid(d.session_id).alias("session_id"),
        F.lower(d.device).alias("device"),
        F.size(d.pages_visited).alias("pages"),
        d.last_modified,
    ],
    rules=(q.not_null("session_id"), q.valid_id("session_id"), q.not_null("device"), q.max_length("device", 120)),
    target_ddl="session_id string, device string, pages int, last_modified timestamp_ntz",
)


def test_custom_spec_syncs(spark, sf001):
    docs = spark.read.schema(USER_SESSION_DOCS).parquet(f"{sf001}/user_session_docs.parquet")
    table = VersionedTable(spark, work_dir(spark, "devices"))
    result = rep.sync_collection(docs, DEVICES, table)
    target = rep.read_target(table, DEVICES)
    assert target.columns == ["session_id", "device", "pages", "last_modified"]
    assert result.accepted + result.rejected == result.candidates
    assert target.where(F.length("device") > 120).count() == 0
    assert target.groupBy("session_id").count().where("count > 1").count() == 0
    assert preview(target, 5, ["session_id"]).count() == 5
    rejects = rep.read_rejects(table).select(F.explode("reasons")).distinct().collect()
    assert {r[0] for r in rejects} <= {"null_value:session_id", "id_invalid:session_id", "null_value:device",
                                       "too_long:device"}
    assert table.head().high_water_mark <= dt.datetime(2027, 12, 31)
