"""Frequent page paths against all paths of all sessions."""

import itertools
import json
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tidemark.plans import jobs, page_paths, specs


def brute_force(visits, one_in):
    counts = Counter()
    for pages in visits:
        pages = [p for p in pages if p is not None]
        counts.update({path for n in range(1, 5) for path in itertools.combinations(pages, n)})
    return {path: n for path, n in counts.items() if n >= 2 and n * one_in >= len(visits)}


def test_paths_equal_brute_force(spark, data_root):
    source = f"{data_root}/sf0.01"
    visits = [json.loads(r.pages_visited) for r in jobs.synced(spark, source, specs.USER_SESSIONS).select("pages_visited").collect()]
    found = {tuple(r.path): (r.sessions, r.share) for r in jobs.frequent_page_paths(spark, source).collect()}
    assert found == {path: (n, n / len(visits)) for path, n in brute_force(visits, 5000).items()}


def test_repeated_missing_and_no_pages(spark):
    visits = [["/a", "/a", "/b"], ["/a", None, "/a"], [], ["/A"], ["/b", "/a"]]
    sessions = spark.createDataFrame([(json.dumps(v),) for v in visits], "pages_visited string")
    found = {tuple(r.path): r.sessions for r in page_paths.frequent_paths(sessions).collect()}
    assert found == {("/a",): 3, ("/b",): 2, ("/a", "/a"): 2} == brute_force(visits, 5000)
    assert page_paths.frequent_paths(sessions.limit(0)).count() == 0


def test_continuations_are_counted_once_per_session(monkeypatch):
    """Tasks return counts, not sessions, and follow long sessions in parts."""
    draw = random.Random(1)
    visits = [[draw.choice("abcd") for _ in range(draw.randrange(30))] for _ in range(60)]
    batch = pa.RecordBatch.from_pylist([{"visited": v} for v in visits], pa.schema([("visited", pa.list_(pa.string()))]))
    expected = Counter(path for pages in visits for path in set(itertools.combinations(pages, 3)))
    for steps in (page_paths.STEPS, 7):
        monkeypatch.setattr(page_paths, "STEPS", steps)
        found = Counter()
        for counted in page_paths._continuations(pa.array(list("abcd")), [np.arange(16)])([batch]):
            found.update({tuple("abcd"[p // 4**k % 4] for k in (2, 1, 0)): n for p, n in zip(*counted.to_pydict().values())})
        assert found == expected
