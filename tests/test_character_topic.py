"""The character table kept from a topic: order of arrival must not matter."""

import datetime as dt
import random

from tidemark.session import work_dir
from tidemark.sinks.keyed import create_database, read_keyed_table
from tidemark.sources.topics import RECORD_SCHEMA, Topic
from tidemark.streaming.characters import keep_characters

START = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def test_any_split_into_batches_gives_one_table(spark):
    # Made-up messages: repeated versions, ties in time, and unreadable ones.
    chance = random.Random(8)
    odd = [None, b"", b" ", b"[]", b'{"Name": "no id"}', b'{"id": null}', b'{"id": "1"} x', b"\xff", b'{"ID": "2"}']
    records = []
    for k in range(120):
        value = odd[k % 9] if k % 4 == 0 else ('{"id": "%s", "Name": "v%d"%s}' % (chance.choice(["7", "007", "é", "9"]), k, ', "Teams": "x"' if k % 3 else "")).encode()
        records.append((None, value, "t", k % 3, k, START + dt.timedelta(seconds=chance.randrange(40)), 0))
    expected, unreadable = {}, set()
    for _, value, _, partition, offset, at, _ in records:
        if value and value.startswith(b'{"id": "') and not value.endswith(b"x"):
            name, team = value.decode().split('"')[7], "x" if b"Teams" in value else None
            key = value.decode().split('"')[3]
            expected[key] = max(expected.get(key, ((START - dt.timedelta(1),),)), ((at, partition, offset), name, team))
        elif value:
            unreadable.add(f"{partition}:{offset}")

    for files in (1, 5):
        root = work_dir(spark, "character-topic")
        database = create_database(spark, f"characters_test_{root[-12:]}", f"{root}/tables")
        topic = Topic("t", "parquet", path=f"{root}/topic")
        chance.shuffle(records)
        for part in range(files):
            spark.createDataFrame(records[part::files], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(topic.path)
        for _ in range(2):  # the second run finds nothing new
            found = keep_characters(spark, topic, f"{database}.t", f"{root}/checkpoint", max_per_trigger=1)
            assert {r.id: (r.Name, r.Teams) for r in found.collect()} == {k: v[1:] for k, v in expected.items()}
        again = keep_characters(spark, topic, f"{database}.t", f"{root}/second-checkpoint", max_per_trigger=2)
        assert again.count() == len(expected)  # a replay of the whole topic changes nothing
        assert {r.place for r in read_keyed_table(spark, f"{database}.t_unreadable").collect()} == unreadable
