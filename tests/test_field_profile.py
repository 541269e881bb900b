"""The profile of raw documents against a count in plain Python."""

import datetime as dt
import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tidemark.plans import jobs
from tidemark.plans.field_profile import fields_of

TYPE_NAMES = {"str": "string", "int": "number", "float": "number", "bool": "boolean", "dict": "object", "list": "array", "NoneType": "null"}


def walk(value, way):
    yield way, TYPE_NAMES[type(value).__name__]
    inner = value.items() if isinstance(value, dict) else [("[]", v) for v in value] if isinstance(value, list) else []
    for name, child in inner:
        yield from walk(child, way + name if name == "[]" and isinstance(value, list) else f"{way}.{name}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_equals_brute_force(spark, data_root, folder):
    documents = pq.read_table(f"{data_root}/{folder}/raw_documents.parquet").to_pylist()
    arrived, fields, readable = defaultdict(list), defaultdict(set), defaultdict(list)
    for row in documents:
        at = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(row["_id"][:8], 16))
        try:
            root = json.loads(row["document"] or "")
            assert isinstance(root, dict)
        except (ValueError, AssertionError):
            arrived[row["collection"], "", "unreadable"].append(at)
            continue
        found = {(way[1:], kind) for name, value in root.items() for way, kind in walk(value, f".{name}")}
        for way, kind in found:
            arrived[row["collection"], way, kind].append(at)
            fields[row["collection"]].add(way)
        readable[row["collection"]].append((at, {way for way, _ in found}))
    for collection, rows in readable.items():
        for way in fields[collection]:
            missing = [at for at, own in rows if way not in own]
            if missing:
                arrived[collection, way, "missing"] = missing
    expected = {key: (len(times), min(times), max(times)) for key, times in arrived.items()}
    found = jobs.document_field_profile(spark, f"{data_root}/{folder}").collect()
    assert {(r.collection, r.field, r.type): tuple(r)[3:] for r in found} == expected
    assert len(found) == len(expected)


def test_odd_documents():
    for text in (None, "", " ", "[]", "1", '{"a": 1', '{"a": NaN}', '{"a": 1} {}', "[" * 100_000):
        assert fields_of(text) == {("", "unreadable")}
    assert fields_of("{}") == set()
    assert fields_of('{"a": [1, null, {"b": true}], "": 2.5}') == {("a", "array"), ("a[]", "number"), ("a[]", "null"), ("a[]", "object"), ("a[].b", "boolean"), ("", "number")}
