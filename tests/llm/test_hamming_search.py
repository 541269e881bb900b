import numpy as np

from tidemark.llm import hamming_search as hs


def test_nearest_codes_equal_a_full_scan(spark, monkeypatch):
    random = np.random.default_rng(3)
    codes = random.integers(0, 1 << 62, 300)
    codes[50:90] = codes[0]  # a large group of equal codes
    codes[90:120] = codes[1] ^ (1 << random.integers(0, 62, 30))
    rows = [(k, int(code)) for k, code in enumerate(codes)]
    monkeypatch.setattr(hs, "TABLE_ROWS", 120)
    monkeypatch.setattr(hs, "QUERY_ROWS", 7)
    table = spark.createDataFrame(rows, "id long, code long")
    found = hs.nearest_codes(table.where("id % 10 = 0"), table, k=5).collect()
    for query in range(0, 300, 10):
        want = sorted(((rows[query][1] ^ code).bit_count(), k) for k, code in rows if k != query)[:5]
        assert [(r.distance, r.id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == want


def test_vectors_without_a_code_are_left_out(spark):
    rows = [(1, [1.0] * 64), (2, [-1.0] * 63 + [None]), (3, None), (4, [1.0]), (None, [1.0] * 64)]
    codes = hs.sign_codes(spark.createDataFrame(rows, "v long, x array<double>"), "v", "x")
    assert {(r.id, r.code) for r in codes.collect()} == {(1, -1), (2, 0)}
    assert hs.nearest_codes(codes, codes).count() == 2
    assert hs.nearest_codes(codes.where("id = 0"), codes).count() == 0
