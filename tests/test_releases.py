"""Published changes between two releases of the character data."""

import json
from collections import Counter

import pytest

from compare import duck
from tidemark.plans import characters
from tidemark.plans import duckdb_sql as sql
from tidemark.session import work_dir
from tidemark.sinks.keyed import create_database
from tidemark.sources.topics import Topic


def parsed(rows):
    members = lambda value: None if value is None else tuple(sorted((k, v) for k, v in json.loads(value).items() if v is not None))
    return Counter((key, members(value), change) for key, value, change in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_messages_match_reference_sql(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    found = characters.publish_character_changes(spark, source).select("key", "value", "change").collect()
    assert parsed(found) == parsed(duck(source).sql(sql.CHARACTER_CHANGES_SQL).fetchall())


def test_a_rerun_publishes_nothing(spark):
    # Made-up records: unchanged, repeated, changed, new, gone and without an id.
    old = spark.createDataFrame([("1", "a"), ("1", "a"), ("2", None), ("3", "c"), (None, "x")], "id string, Name string")
    new = spark.createDataFrame([("1", "a"), ("2", ""), ("04", "d"), (None, "y"), ("1", "b")], "id string, Name string")
    root = work_dir(spark, "release-test")
    table = f"{create_database(spark, f'release_test_{root[-12:]}', root + '/tables')}.t"
    old.write.saveAsTable(table)
    topic = Topic("changes", "parquet", path=f"{root}/topic")
    found = {(r.key, r.value, r.change) for r in characters.publish_release(new, table, topic).collect()}
    assert found == {("1", '{"id":"1","Name":"b"}', "changed"), ("2", '{"id":"2","Name":""}', "changed"), ("04", '{"id":"04","Name":"d"}', "new"), ("3", None, "removed")}
    assert characters.publish_release(new, table, topic).isEmpty()
    assert spark.read.parquet(topic.path).count() == 4
