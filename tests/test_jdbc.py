"""Statements of the JDBC loader and options of reader and writer (no database
runs in the tests)."""

import uuid
from unittest.mock import MagicMock

import duckdb

from tidemark.plans import specs
from tidemark.sinks import jdbc as writer
from tidemark.sinks.jdbc import dialect_of, merge_statement
from tidemark.sources import jdbc as reader


def test_postgresql_upsert_updates_every_non_key_column():
    sql = merge_statement("t", "t_staging", ["id", "a", "b"], ["id"], "postgresql")
    assert sql == (
        "INSERT INTO t (id, a, b) SELECT id, a, b FROM t_staging "
        "ON CONFLICT (id) DO UPDATE SET a = EXCLUDED.a, b = EXCLUDED.b"
    )


def test_standard_merge():
    sql = merge_statement("t", "s_t", ["id", "a"], ["id"])
    assert sql == (
        "MERGE INTO t t USING s_t s ON (t.id = s.id) WHEN MATCHED THEN UPDATE SET a = s.a "
        "WHEN NOT MATCHED THEN INSERT (id, a) VALUES (s.id, s.a)"
    )


def test_dialect_and_batch_sizes():
    assert dialect_of("jdbc:postgresql://db/analytics") == "postgresql"
    assert dialect_of("jdbc:derby:memory:x") == "standard"
    sizes = {s.target: s.jdbc_batch_size for s in specs.ALL_SPECS}
    assert sizes["user_sessions"] == 2000 and set(sizes.values()) == {1000, 2000}


def test_catalog_merge_statement():
    from tidemark.sinks.merge import merge_into_sql

    sql = merge_into_sql("db.user_sessions", "v", ["session_id"], ["session_id", "device"])
    assert sql == (
        "MERGE INTO db.user_sessions t USING v s ON t.`session_id` = s.`session_id` "
        "WHEN MATCHED THEN UPDATE SET t.`device` = s.`device` "
        "WHEN NOT MATCHED THEN INSERT (`session_id`, `device`) VALUES (s.`session_id`, s.`device`)"
    )


def test_staged_text_is_cast_for_every_target():
    for spec in specs.ALL_SPECS:
        sql = merge_statement(spec.target, "s", spec.target_columns, [spec.key], "postgresql", spec.relational_types)
        assert f"SELECT CAST({spec.key} AS uuid) AS {spec.key}" in sql
        assert sql.count("AS jsonb)") == (2 if spec.target == "user_sessions" else 1)


def test_ranges_of_a_uuid_key_hold_each_row_once():
    keys = [None, "00000000-0000-0000-0000-000000000000", "ffffffff-ffff-ffff-ffff-ffffffffffff", *(str(uuid.uuid4()) for _ in range(500))]
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT unnest(?::VARCHAR[])::UUID AS k", [keys])
    for partitions in (1, 2, 3, 16):
        ranges = reader.uuid_ranges("k", partitions)
        found = [con.sql(f"SELECT count(*) FROM t WHERE {r}").fetchall()[0][0] for r in ranges]
        assert len(found) == partitions and sum(found) == len(keys) and min(found) > 0


def test_reader_options():
    spark = MagicMock()
    reader.read_keyed_table(spark, "jdbc:x", "t", "k", {"user": "u"}, partitions=4)
    (url, table), named = spark.read.jdbc.call_args
    assert (url, table, len(named["predicates"])) == ("jdbc:x", "t", 4)
    assert named["properties"] == {"fetchsize": "10000", "user": "u"}

    chain = spark.read.format.return_value.option.return_value.option.return_value.option.return_value.options.return_value
    reader.read_table(spark, "jdbc:x", "t", partition_column="n", lower_bound=0, upper_bound=9, partitions=3)
    chain.option.assert_called_once_with("partitionColumn", "n")


def test_writer_stages_in_batches_and_merges_once(monkeypatch):
    ran, rows = [], MagicMock(columns=["id", "a"])
    monkeypatch.setattr(writer, "_execute", lambda df, url, props, sql: ran.append((url, props, sql)))
    writer.load_over_jdbc(rows, "jdbc:postgresql://db/x", "t", ["id"], 2000, {"user": "u"})
    rows.write.jdbc.assert_called_once_with(
        "jdbc:postgresql://db/x", "t_staging", mode="overwrite", properties={"user": "u", "batchsize": "2000", "isolationLevel": "READ_COMMITTED"}
    )
    assert ran == [("jdbc:postgresql://db/x", {"user": "u"}, merge_statement("t", "t_staging", ["id", "a"], ["id"], "postgresql"))]
