"""Hand-made cases for the sync rules: marks, versions, ties, rejects,
strict loads, canonical IDs and timestamp text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import replication as rep
from tidemark.plans import specs
from tidemark.session import work_dir
from tidemark.sinks.versioned import VersionedTable
from tidemark.sources.documents import REVIEW_DOCS, USER_SESSION_DOCS

T = dt.datetime
U1 = "11111111-1111-4111-8111-111111111111"
U2 = "22222222-2222-4222-8222-222222222222"


def sid(n):
    return f"{n:08x}-aaaa-4aaa-8aaa-{n:012x}"


def session(_id, session_id, last_modified, user=U1, start=T(2026, 1, 1, 9), minutes=30,
            pages=("/a",), device="agent", actions=("click",)):
    end = start + dt.timedelta(minutes=minutes) if start else None
    return (_id, session_id, user, start, end, list(pages) if pages is not None else None,
            device, list(actions) if actions is not None else None, last_modified)


def docs(spark, rows, schema=USER_SESSION_DOCS):
    return spark.createDataFrame(rows, schema)


def table(spark):
    return VersionedTable(spark, work_dir(spark, "test_table"))


def keys(df, key="session_id"):
    return sorted(r[key] for r in df.select(key).collect())


def test_first_load_copies_every_document(spark):
    t = table(spark)
    d = docs(spark, [session(f"{i:024x}", sid(i), T(2026, 1, 1, 10, i)) for i in range(3)])
    result = rep.sync_collection(d, specs.USER_SESSIONS, t)
    assert result.accepted == 3 and result.published
    assert keys(rep.read_target(t, specs.USER_SESSIONS)) == [sid(0), sid(1), sid(2)]


def test_mark_is_strict_and_lookback_rereads(spark):
    first = [session("a0", sid(1), T(2026, 1, 1, 10))]
    later = first + [
        session("b0", sid(2), T(2026, 1, 1, 9, 59)),
        session("c0", sid(3), T(2026, 1, 1, 10)),
        session("d0", sid(4), T(2026, 1, 1, 10, 1)),
    ]
    plain, looking = table(spark), table(spark)
    for t, lookback in ((plain, None), (looking, dt.timedelta(minutes=5))):
        rep.sync_collection(docs(spark, first), specs.USER_SESSIONS, t, lookback=lookback)
        rep.sync_collection(docs(spark, later), specs.USER_SESSIONS, t, lookback=lookback)
    assert keys(rep.read_target(plain, specs.USER_SESSIONS)) == [sid(1), sid(4)]
    assert keys(rep.read_target(looking, specs.USER_SESSIONS)) == [sid(1), sid(2), sid(3), sid(4)]


def test_deleted_document_keeps_its_row(spark):
    t = table(spark)
    rep.sync_collection(docs(spark, [session("a0", sid(1), T(2026, 1, 1, 10))]), specs.USER_SESSIONS, t)
    rep.sync_collection(docs(spark, [session("b0", sid(2), T(2026, 1, 1, 11))]), specs.USER_SESSIONS, t)
    assert keys(rep.read_target(t, specs.USER_SESSIONS)) == [sid(1), sid(2)]


@pytest.mark.parametrize("order", [0, 1])
def test_newest_version_wins_in_any_file_order(spark, order):
    rows = [session("a1", sid(1), T(2026, 1, 1, 10, 1), device="old"),
            session("a2", sid(1), T(2026, 1, 1, 10, 2), device="new")]
    t = table(spark)
    rep.sync_collection(docs(spark, rows[::-1] if order else rows), specs.USER_SESSIONS, t)
    assert [r.device for r in rep.read_target(t, specs.USER_SESSIONS).collect()] == ["new"]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_tie_goes_to_greatest_store_id_at_any_partitioning(spark, partitions):
    same = T(2026, 1, 1, 10)
    rows = [session(f"{i:024x}", sid(1), same, device=f"d{i}") for i in range(6)]
    frame = docs(spark, rows).repartition(partitions)
    winner = rep.first_sync_rows(frame, specs.USER_SESSIONS).collect()
    assert [r.device for r in winner] == ["d5"]


def test_rejected_newer_version_does_not_hide_valid_older_one(spark):
    rows = [session("a1", sid(1), T(2026, 1, 1, 10, 1), device="kept"),
            session("a2", sid(1), T(2026, 1, 1, 10, 2), device=None)]
    t = table(spark)
    result = rep.sync_collection(docs(spark, rows), specs.USER_SESSIONS, t)
    assert (result.accepted, result.rejected) == (1, 1)
    assert [r.device for r in rep.read_target(t, specs.USER_SESSIONS).collect()] == ["kept"]
    rejects = rep.read_rejects(t).collect()
    assert [(r._id, r.reasons) for r in rejects] == [("a2", ["null_value:device"])]


def test_null_list_is_rejected_with_reason(spark):
    d = docs(spark, [session("a1", sid(1), T(2026, 1, 1), pages=None)])
    rejects = rep.first_sync_rejects(d, specs.USER_SESSIONS).collect()
    assert rejects[0].reasons == ["null_value:pages_visited"]


def test_uuid_spellings_share_one_lower_case_key(spark):
    upper = sid(7).upper()
    bare = sid(7).replace("-", "")
    rows = [session("a1", upper, T(2026, 1, 1, 10, 1)), session("a2", bare, T(2026, 1, 1, 10, 2)),
            session("a3", "{" + sid(8) + "}", T(2026, 1, 1, 10, 3)), session("a4", "abc", T(2026, 1, 1))]
    d = docs(spark, rows)
    assert keys(rep.first_sync_rows(d, specs.USER_SESSIONS)) == [sid(7)]
    bad = {r._id: r.reasons for r in rep.first_sync_rejects(d, specs.USER_SESSIONS).collect()}
    assert bad == {"a3": ["id_invalid:session_id"], "a4": ["id_invalid:session_id"]}


def test_rerun_without_new_documents_changes_nothing(spark):
    t = table(spark)
    rows = [session("a1", sid(1), T(2026, 1, 1, 10)), session("a2", sid(2), T(2026, 1, 1, 11), device=None)]
    rep.sync_collection(docs(spark, rows), specs.USER_SESSIONS, t)
    before = t.head()
    again = rep.sync_collection(docs(spark, rows), specs.USER_SESSIONS, t)
    assert not again.published and t.head().version == before.version
    assert rep.read_rejects(t).count() == 1


def test_strict_load_fails_and_leaves_target_unchanged(spark):
    def review(_id, rid, rating, lm):
        return (_id, rid, U1, U2, "fine", rating, "pending", [], T(2026, 1, 1), lm)

    t = table(spark)
    good = docs(spark, [review("a1", sid(1), 4, T(2026, 1, 1, 10))], REVIEW_DOCS)
    rep.sync_collection(good, specs.MODERATION_QUEUE, t, strict=True)
    bad = docs(spark, [review("a2", sid(2), 0, T(2026, 1, 1, 11)), review("a3", sid(3), 6, T(2026, 1, 1, 12))],
               REVIEW_DOCS)
    with pytest.raises(rep.ConstraintViolation):
        rep.sync_collection(bad, specs.MODERATION_QUEUE, t, strict=True)
    assert t.head().version == 1
    assert keys(rep.read_target(t, specs.MODERATION_QUEUE), "review_id") == [sid(1)]
    found = rep.constraint_violations(bad, specs.MODERATION_QUEUE).collect()
    assert sorted((r._id, r.column, r.rule) for r in found) == [
        ("a2", "rating", "rating_range"), ("a3", "rating", "rating_range")]


def test_timestamps_in_json_keep_six_fraction_digits(spark):
    from tidemark.sources.documents import PRICE_HISTORY_DOCS

    changes = [(T(2026, 3, 1, 1, 2, 3, 120000), 20.0), (T(2026, 1, 1, 1, 2, 3), 10.0)]
    rows = [("a1", sid(1), changes, 1.005, "USD", T(2026, 3, 2))]
    out = rep.first_sync_rows(docs(spark, rows, PRICE_HISTORY_DOCS), specs.PRODUCT_PRICES).collect()[0]
    assert out.price_changes == (
        '[{"date":"2026-03-01T01:02:03.120000","price":20.0},{"date":"2026-01-01T01:02:03","price":10.0}]'
    )
    assert str(out.current_price) == "1.01"


def test_price_overflow_is_rejected(spark):
    from tidemark.sources.documents import PRICE_HISTORY_DOCS

    rows = [("a1", sid(1), [(T(2026, 1, 1), 10.0)], 123456789.5, "USD", T(2026, 3, 2)),
            ("a2", sid(2), [(None, 10.0)], 10.0, "USDX", T(2026, 3, 2))]
    bad = {r._id: sorted(r.reasons) for r in
           rep.first_sync_rejects(docs(spark, rows, PRICE_HISTORY_DOCS), specs.PRODUCT_PRICES).collect()}
    assert bad == {"a1": ["price_overflow:current_price"],
                   "a2": ["null_price_change:price_changes", "too_long:currency"]}


def test_staged_delta_feeds_target_and_rejects_from_one_scan(spark):
    t = table(spark)
    rows = [session(f"{i:024x}", sid(i), T(2026, 1, 1, 10, i), device=None if i % 2 else "x") for i in range(6)]
    result = rep.sync_collection(docs(spark, rows), specs.USER_SESSIONS, t)
    assert result.accepted + result.rejected == result.candidates == 6
    assert rep.read_target(t, specs.USER_SESSIONS).count() + rep.read_rejects(t).count() == 6
    assert t.head().high_water_mark == T(2026, 1, 1, 10, 4)
    assert rep.read_target(t, specs.USER_SESSIONS).agg(F.max("last_modified")).first()[0] == T(2026, 1, 1, 10, 4)
