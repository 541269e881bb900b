"""Page sequences that many sessions share.

A path can only be frequent if its beginning is, so paths grow by one page at
a time.  Each task follows the frequent paths through its own sessions and
counts their continuations; only these counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Continuations that a task looks at together; bounds its memory.
STEPS = 2_000_000


def frequent_paths(sessions: DataFrame, one_in: int = 5000, pages: int = 4) -> DataFrame:
    """Paths of up to ``pages`` pages that at least one in ``one_in`` sessions,
    and two, visit in this order; other pages may lie between them.

    The frequent paths are held in memory.  There are at most ``one_in`` times
    as many as one session has on average, however many sessions there are.
    """
    visited = F.filter(F.from_json("pages_visited", "array<string>"), lambda page: page.isNotNull())
    rows = sessions.select(visited.alias("visited")).persist()
    total = rows.count()
    frequent = (F.col("sessions") >= 2) & (F.col("sessions") * one_in >= total)
    single = rows.select(F.explode(F.array_distinct("visited")).alias("page")).groupBy("page").agg(F.count("*").alias("sessions"))
    found = single.where(frequent).toArrow().combine_chunks()
    names, counts = pa.array(found["page"].to_pylist(), pa.string()), [found["sessions"].to_numpy()]
    # Each path as the numbers of its pages, and as its beginning's place times len(names) plus its last page.
    paths, known = [np.arange(len(names))[:, None]], []
    while len(paths) < pages and len(paths[-1]):
        longer = rows.mapInArrow(_continuations(names, known), "path long, sessions long")
        found = longer.groupBy("path").agg(F.sum("sessions").alias("sessions")).where(frequent).toArrow().sort_by("path")
        known = [*known, found["path"].to_numpy()]
        counts.append(found["sessions"].to_numpy())
        paths.append(np.column_stack([paths[-1][known[-1] // len(names)], known[-1] % len(names)]))
    rows.unpersist()
    lengths = np.concatenate([np.full(len(p), p.shape[1]) for p in paths])
    listed = pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), names.take(pa.array(np.concatenate([p.ravel() for p in paths]))))
    table = pa.table({"path": listed, "sessions": np.concatenate(counts).astype(np.int64)})
    return sessions.sparkSession.createDataFrame(table, "path array<string>, sessions long").withColumn("share", F.col("sessions") / F.lit(total))


def _continuations(names: pa.Array, known: list[np.ndarray]):
    """Counts the sessions of every path that is one page longer than the last of ``known``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visited = batch["visited"]
            page = pc.index_in(visited.flatten(), names)
            session = np.repeat(np.arange(len(visited)), pc.list_value_length(visited).fill_null(0).to_numpy())[page.is_valid()]
            page = page.drop_null().to_numpy().astype(np.int64)
            stop = np.searchsorted(session, session, "right")
            # The same page's last visit before, in the same session.
            alike = session * len(names) + page
            order = np.argsort(alike, kind="stable")
            again = alike[order[1:]] == alike[order[:-1]]
            before = np.full(len(page), -1)
            before[order[1:][again]] = order[:-1][again]
            first = np.flatnonzero(before < 0)
            for paths in _follow(page, stop, before, len(names), known, page[first], first):
                path, sessions = np.unique(paths, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(path), pa.array(sessions)], ["path", "sessions"])

    return count


def _follow(page: np.ndarray, stop: np.ndarray, before: np.ndarray, n_pages: int, known: list[np.ndarray], path: np.ndarray, end: np.ndarray) -> Iterator[np.ndarray]:
    """Continuations of each ``path`` where its session first completes it, at
    ``end``; each continuation comes once per session."""
    left = stop[end] - end - 1
    for part in np.split(np.arange(len(end)), np.flatnonzero(np.diff(np.cumsum(left) // STEPS)) + 1):
        n = left[part]
        start = np.repeat(part, n)
        at = end[start] + 1 + np.arange(len(start)) - np.repeat(np.cumsum(n) - n, n)
        new = before[at] <= end[start]
        at, longer = at[new], path[start[new]] * n_pages + page[at[new]]
        if not known:
            yield longer
        elif len(known[0]):
            place = np.minimum(np.searchsorted(known[0], longer), len(known[0]) - 1)
            held = known[0][place] == longer
            yield from _follow(page, stop, before, n_pages, known[1:], place[held], at[held])
