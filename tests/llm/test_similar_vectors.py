import numpy as np

from tidemark.llm import similar_vectors as sv


def brute_force(rows, least_cosine):
    """Links and smallest reachable id per row, from all pairs."""
    usable = lambda v: v and None not in v and np.isfinite(v).all() and any(v)
    units = [np.array(v) / np.linalg.norm(v) if usable(v) else None for _, v, _ in rows]
    group, links = [k for k, _, _ in rows], [set() for _ in rows]
    for a, (_, _, one) in enumerate(rows):
        for b, (_, _, other) in enumerate(rows):
            if a != b and units[a] is not None and units[b] is not None and one == other and one is not None and len(units[a]) == len(units[b]):
                if units[a] @ units[b] >= least_cosine:
                    links[a].add(b)
    for _ in rows:
        for a, near in enumerate(links):
            group[a] = min([group[a], *(group[b] for b in near)])
    return {key: (len(near), g) for (key, _, _), near, g in zip(rows, links, group)}


def test_links_and_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(sv, "BLOCK_ROWS", 16)  # so that buckets are cut into parts
    chance = np.random.default_rng(3)
    centre = chance.standard_normal(24)
    vectors = [(centre + chance.standard_normal(24) * spread).tolist() for spread in np.linspace(0.01, 0.5, 60)]
    vectors += [(2 * np.array(vectors[0])).tolist()] + [vectors[1]] * 5 + chance.standard_normal((40, 24)).tolist()
    vectors += [None, [], [0.0] * 24, [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]], [float("inf"), *vectors[0][1:]], vectors[0][:9], vectors[0][:9]]
    rows = [(500 - k, v, None if k % 13 == 0 else k % 3 == 0) for k, v in enumerate(vectors)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, label boolean, links int, part int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in sv.near_duplicate_vectors(table).collect()}
    expected = brute_force(rows, 0.93)
    wanted, seen = (sum(n for n, _ in x.values()) for x in (expected, found))
    assert found.keys() == expected.keys()
    assert all(found[k][0] <= expected[k][0] for k in found)
    assert seen >= 0.98 * wanted > 0
    assert sum(found[k][1] == expected[k][1] for k in found) >= 0.98 * len(found)


def test_odd_rows(spark):
    same = [1.0, 2.0]
    rows = [(1, same, 1), (1, same, 1), (None, same, 1), (2, [1.0, 2.01], 1), (3, same, 2), (4, same, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = sorted(tuple(-1 if x is None else x for x in r) for r in sv.near_duplicate_vectors(table).collect())
    assert found == [(-1, 0, -1, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (4, 0, 4, True)]
    assert sv.near_duplicate_vectors(table.where("vec_id = 9")).count() == 0
