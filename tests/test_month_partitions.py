"""Month-partitioned targets: a sync rewrites only the months it touches,
and a key whose newer version moves month leaves its old month."""

import datetime as dt

from tidemark.plans import replication as rep
from tidemark.plans import specs
from tidemark.session import work_dir
from tidemark.sinks.versioned import VersionedTable
from tidemark.sources.documents import USER_SESSION_DOCS

T = dt.datetime
USER = "bbbbbbbb-bbbb-4bbb-8bbb-bbbbbbbbbbbb"


def doc(i, start, lm, store=None):
    return (store or f"{i:024x}", f"aaaaaaaa-aaaa-4aaa-8aaa-{i:012x}", USER, start, start + dt.timedelta(minutes=5),
            ["/a"], "d", ["x"], lm)


def test_untouched_months_are_carried_and_moved_keys_leave(spark):
    table = VersionedTable(spark, work_dir(spark, "months"))
    first = [doc(1, T(2026, 1, 5), T(2026, 1, 6)), doc(2, T(2026, 2, 5), T(2026, 2, 6)),
             doc(3, T(2026, 3, 5), T(2026, 3, 6))]
    rep.sync_collection(spark.createDataFrame(first, USER_SESSION_DOCS), specs.USER_SESSIONS, table)
    v1 = table.head().partitions("target")
    assert sorted(v1) == ["2026-01", "2026-02", "2026-03"]

    # Key 3 gets a newer version whose start moved to April; key 4 is new in April.
    second = [doc(3, T(2026, 4, 1), T(2026, 4, 2), store="f" * 24), doc(4, T(2026, 4, 3), T(2026, 4, 4))]
    rep.sync_collection(spark.createDataFrame(first + second, USER_SESSION_DOCS), specs.USER_SESSIONS, table)
    v2 = table.head().partitions("target")
    assert v2["2026-01"] == v1["2026-01"] and v2["2026-02"] == v1["2026-02"]
    assert "2026-03" not in v2 and v2["2026-04"] != v1.get("2026-04")
    rows = {r.session_id[-1]: r.start_time for r in rep.read_target(table, specs.USER_SESSIONS).collect()}
    assert rows == {"1": T(2026, 1, 5), "2": T(2026, 2, 5), "3": T(2026, 4, 1), "4": T(2026, 4, 3)}
    assert table.head().row_count == 4
