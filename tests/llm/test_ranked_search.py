import duckdb
import pytest

from compare import assert_same
from tidemark.llm import ranked_search as rs


def database(source_dir):
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{table}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranking_equals_reference_sql(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    assert_same(rs.ranked_benchmark_items(spark, source), database(source), rs.RANKED_ITEMS_SQL)


def test_copies_ties_and_odd_rows_equal_reference_sql(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rs, "QUERY_BYTES", 40)  # several passes
    monkeypatch.setattr(rs, "BLOCK_SCORES", 50)
    # Made-up texts: many copies, classes with equal scores, and odd rows.
    texts = ["red fox", "fox red", "blue fox", "RED Fox! red", None, "", "...", "no match at all", "é漢 x1", "red " * 400]
    docs = [(1000 - k, texts[k % 10] if k % 3 else "red fox", k, "x") for k in range(200)]
    items = [(1, "red fox"), (2, "Fox, fox? blue"), (3, "nothing there"), (4, None), (5, ""), (6, "é漢"), (7, "red " * 30)]
    spark.createDataFrame(docs, "doc_id long, text string, rank int, terms string").repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, score int").write.parquet(str(tmp_path / "benchmark.parquet"))
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tmp_path}/{table}.parquet/*.parquet')")
    assert_same(rs.ranked_benchmark_items(spark, str(tmp_path)), con, rs.RANKED_ITEMS_SQL)


def test_repeated_queries_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2, "c")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "item_id long, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in rs.rank_documents(queries, docs).orderBy("rank").collect()] == [(1, 1, 1), (1, 2, 1)]
    assert rs.rank_documents(queries.limit(0), docs).count() == 0
    assert rs.rank_documents(queries, docs.limit(0)).count() == 0
