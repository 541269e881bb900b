"""Topic and stream jobs against brute-force results over the raw records,
plus restart and replay behaviour of the checkpoints."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.plans import messaging, specs
from tidemark.plans import replication as rep
from tidemark.session import work_dir
from tidemark.sinks.topics import publish
from tidemark.sinks.versioned import VersionedTable
from tidemark.sources.topics import Topic
from tidemark.streaming import sync as stream_sync
from tidemark.streaming import topics as streams


def raw_values(folder):
    return pq.read_table(f"{folder}/topic_messages.parquet").column("value").to_pylist()


def decoded(values):
    return [v.decode("utf-8", errors="replace") for v in values if v is not None]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_received_messages_are_every_non_null_value(spark, folder):
    got = Counter(r.value for r in messaging.received_messages_preview(spark, folder).collect())
    assert got == Counter(decoded(raw_values(folder)))


@pytest.mark.parametrize("values", [["a", "b", None, "b"], []])
def test_topic_exported_as_a_folder_of_files(spark, values):
    # Made-up messages for the test, in two files.
    source = work_dir(spark, "topic_folder")
    records = spark.createDataFrame([(v,) for v in values], "value string")
    publish(records.repartition(2), Topic(name="t", fmt="parquet", path=f"{source}/topic_messages.parquet"))
    want = sorted(v for v in values if v is not None)
    assert sorted(r.value for r in messaging.received_messages_preview(spark, source).collect()) == want
    assert sorted(r.value for r in messaging.topic_to_text(spark, source).collect()) == want


def test_text_files_hold_every_line_of_every_value(spark, folder):
    got = Counter(r.value for r in messaging.topic_to_text(spark, folder).collect())
    lines = [line for v in decoded(raw_values(folder)) for line in v.splitlines() or [""]]
    assert got == Counter(lines)


def test_team_counts_match_parsed_messages(spark, folder):
    want = Counter()
    for v in raw_values(folder):
        if v is None:
            continue
        try:
            obj = json.loads(v.decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if isinstance(obj, dict):
            teams = obj.get("Teams")
            want[teams if teams is None or isinstance(teams, str) else json.dumps(teams)] += 1
    got = {r.Teams: r.messages for r in messaging.topic_team_counts_stream(spark, folder).collect()}
    assert got == dict(want)


def small_topic(spark, values):
    # Made-up messages for the test: a plain value, a null and an empty one.
    topic = Topic(name="t", fmt="parquet", path=work_dir(spark, "test_topic"))
    publish(spark.createDataFrame([(v,) for v in values], "value string"), topic)
    return topic


def test_drain_twice_on_one_checkpoint_adds_nothing(spark):
    topic = small_topic(spark, ["a", None, ""])
    root = work_dir(spark, "drain")
    first = sorted(r.value for r in streams.drain_to_text(spark, topic, f"{root}/out", f"{root}/cp").collect())
    second = sorted(r.value for r in streams.drain_to_text(spark, topic, f"{root}/out", f"{root}/cp").collect())
    assert first == second == ["", "a"]
    fresh = work_dir(spark, "drain")
    replay = streams.drain_to_text(spark, topic, f"{fresh}/out", f"{fresh}/cp").count()
    assert replay == 2


def test_running_counts_survive_restart_and_new_messages(spark):
    topic = small_topic(spark, ['{"Teams":"A"}', '{"Teams":"A"}', '{"id":"1"}', "not json", None])
    root = work_dir(spark, "teams")
    table = VersionedTable(spark, f"{root}/table")
    streams.running_team_counts(spark, topic, table, f"{root}/cp")
    publish(spark.createDataFrame([('{"Teams":"A, B"}',), ('{"Teams":"A"}',)], "value string"), topic)
    got = {r.Teams: r.messages for r in streams.running_team_counts(spark, topic, table, f"{root}/cp").collect()}
    assert got == {"A": 3, None: 1, "A, B": 1}


def test_stream_sync_in_many_batches_equals_batch_sync(spark, data_root):
    spec = specs.EVENT_LOGS
    source = f"{data_root}/sf0.01/{spec.collection}.parquet"
    docs = spark.read.schema(spec.source_schema).parquet(source)
    split = work_dir(spark, "event_parts")
    docs.repartition(5, F.col("_id")).write.parquet(split)
    root = work_dir(spark, "stream_sync")
    table = VersionedTable(spark, f"{root}/table")
    stream = spark.readStream.schema(spec.source_schema).option("maxFilesPerTrigger", "1").parquet(split)
    got = stream_sync.stream_sync(spark, stream, spec, table, f"{root}/cp")
    assert table.head().batch_id >= 4
    want = rep.first_sync_rows(docs, spec)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    again = stream_sync.stream_sync(spark, stream, spec, table, f"{root}/cp")
    assert again.count() == want.count()
    assert rep.read_rejects(table).count() == rep.first_sync_rejects(docs, spec).count()
