"""Every line of a JSON export has one outcome."""

import glob

from pyspark.sql import functions as F

from tidemark.plans import exports, specs
from tidemark.plans.generate import generate
from tidemark.session import work_dir


def test_malformed_lines_are_kept_with_their_text(spark):
    folder = work_dir(spark, "lines")
    docs = generate(spark, specs.EVENT_LOGS.collection, 4)
    good = docs.select(F.to_json(F.struct("*")).alias("value"))
    # Made up for the test: a cut line, text after an object, and an object without a date.
    bad = spark.createDataFrame([('{"event_id": "a',), ("{} x",), ("{}",)], "value string")
    good.union(bad).write.text(folder)
    row = exports.load_exports(spark, {specs.EVENT_LOGS.collection: folder}).first()
    assert row == ("event_log_docs", 7, 2, 1, 0, 4, 4)
    found = [p for p in glob.glob(f"{folder.removeprefix('file:').rsplit('/', 1)[0]}/exports-*/malformed/event_log_docs")]
    assert sorted(r.value for r in spark.read.parquet(found[-1]).collect()) == ['{"event_id": "a', "{} x"]
