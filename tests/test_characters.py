"""Character CSV reading and writing: round trips and raw-text grouping."""

from pyspark.sql import functions as F

from tidemark.plans import characters
from tidemark.session import work_dir
from tidemark.sinks.csv import write_csv
from tidemark.sources.csv import CHARACTER_COLUMNS, character_schema, read_csv

ODD = [
    # Made-up records for the test: quotes, commas, a line break, spaces, nulls.
    ("007", "1", 'Ann "Red" Lee', "U", "/w", None, "F", None, "A", "1.5", "x, y"),
    ("8", "2", "Line\nBreak", "U", "/w", "S", None, "M", "A, B", None, None),
    ("9", None, "Plain", None, None, None, None, None, " A", "", None),
    ("10", "3", "Last", "U", "/w", None, None, None, None, None, None),
]


def frame(spark):
    return spark.createDataFrame(ODD, character_schema({}))


def test_snapshot_round_trips_exactly(spark):
    folder = work_dir(spark, "snap")
    characters.export_snapshot(frame(spark), folder)
    back = characters.scan_strings(spark, folder)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ODD, key=repr)


def test_inferred_scan_parses_numbers(spark):
    folder = work_dir(spark, "csv")
    write_csv(frame(spark).coalesce(1), folder)
    got = {r.Name: (r.id, r.PageID, r.Weight) for r in characters.scan_inferred(spark, folder).collect()}
    assert got["Ann \"Red\" Lee"] == (7, 1, 1.5)
    assert got["Line\nBreak"] == (8, 2, None)


def test_team_counts_keep_raw_text_and_null_group(spark):
    rows = [("A",), ("A",), ("A, B",), (None,), (" A",)]
    df = spark.createDataFrame(rows, "Teams string")
    got = {r.Teams: r["count"] for r in characters.team_counts(df).collect()}
    assert got == {"A": 2, "A, B": 1, None: 1, " A": 1}


def test_team_count_export_keeps_null_apart_from_empty(spark):
    folder = work_dir(spark, "teams_csv")
    df = spark.createDataFrame([("A, B",), (None,), ("",), ("",)], "Teams string")
    characters.export_team_counts(df, folder)
    back = read_csv(spark, folder, header=True)
    got = {r.Teams: int(r["count"]) for r in back.collect()}
    assert got == {"A, B": 1, None: 1, "": 2}


def test_message_omits_null_fields(spark):
    from tidemark.functions.encoding import row_json

    df = spark.createDataFrame([("1",) + (None,) * 10], character_schema({}))
    assert df.select(row_json(CHARACTER_COLUMNS)).first()[0] == '{"id":"1"}'


def test_import_appends_into_typed_table(spark):
    csv = work_dir(spark, "import_csv")
    write_csv(frame(spark).coalesce(1), csv, header=True)
    location = work_dir(spark, "import_table")
    first = characters.import_csv(spark, csv, "imported_test", location).count()
    second = characters.import_csv(spark, csv, "imported_test", location)
    assert first == 4 and second.count() == 8
    assert second.where(F.col("id") == 7).count() == 2
    assert dict(second.dtypes)["PageID"] == "bigint"
