"""Each stage of the pipeline on odd rows, and the pipeline on whole tables."""

import pytest

import corpus_pipeline
from tidemark.session import table_path

STAGES = dict(corpus_pipeline.STAGES)
PROSE = "The river ran past the old mill and nobody in the village could say when it was built. "


@pytest.mark.parametrize("name", STAGES)
def test_stages_take_odd_rows_and_an_empty_table(spark, sf001, name):
    # Made-up rows: null and empty texts, null ids, repeats and a clashing column.
    documents = spark.read.parquet(table_path(sf001, "documents"))
    rows = [(-1, PROSE * 3), (-1, PROSE * 3), (-2, None), (-3, ""), (None, PROSE), (9999999, PROSE * 3 + "Still.")]
    odd = spark.createDataFrame([(k, t, "en", None, 1) for k, t in rows], documents.schema)
    docs = odd.withColumnRenamed("lang", "score").unionByName(documents.withColumnRenamed("lang", "score").limit(0))
    found = STAGES[name](spark, docs, sf001)
    ids = {r.doc_id for r in found.collect()}
    assert {-1, -2, -3} <= ids | ({-1, -2, -3} if name == "mixing" else set())
    assert name == "packing" or found.columns == docs.columns
    if name == "near_duplicates":
        assert found.where("doc_id = -1").count() == 1 and 9999999 not in ids and None in ids
    assert STAGES[name](spark, docs.limit(0), sf001).count() == 0


def test_what_stages_drop_stays_dropped(spark, sf001):
    documents = spark.read.parquet(table_path(sf001, "documents"))
    labels = {r.doc_id: r for r in spark.read.parquet(table_path(sf001, "labels")).collect()}
    good = STAGES["quality"](spark, documents, sf001)
    clean = {r.doc_id for r in STAGES["toxicity"](spark, good, sf001).collect()}
    packed = {r.doc_id for r in corpus_pipeline.run(spark, sf001).select("doc_id").distinct().collect()}
    assert packed <= clean
    judged = [k in clean for k, r in labels.items() if r.quality == 0 or r.toxic == 1]
    assert sum(judged) <= 0.1 * len(judged)
