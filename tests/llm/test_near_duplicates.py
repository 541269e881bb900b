import random
import re

import numpy as np

from tidemark.llm import near_duplicates as nd
from tidemark.llm.components import connected_components


def brute_force(rows, width, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set()))
    group = [k for k, _ in rows]
    for _ in rows:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and 100 * len(one & other) >= percent * len(one | other):
                    group[a] = group[b] = min(group[a], group[b])
    return {key: (len(s), g) for (key, _), s, g in zip(rows, sets, group)}


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_ROWS", 16)  # so that groups are cut into parts
    chance = random.Random(5)
    base = [f"w{chance.randrange(500)}" for _ in range(120)]
    texts = [None, "", " \n ", "one", "ONE", "two words", "Two  words", "É é", "É É"]
    for _ in range(50):  # near copies, changed at up to five words
        words = list(base)
        for _ in range(chance.randrange(6)):
            words[chance.randrange(120)] = f"x{chance.randrange(9)}"
        texts.append(" ".join(words))
    texts += [texts[-1]] * 20
    rows = [(100 - k, text) for k, text in enumerate(texts)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, n_shingles int")
    found = nd.near_duplicates(docs, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_odd_rows(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "a b c"), (None, "a b c"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.component_id or 0 for r in nd.near_duplicates(docs).collect()) == [0, 1, 1, 1, 3]
    assert sorted((r.doc_id or 0, r.text) for r in nd.drop_near_duplicates(docs).collect()) == [(0, "a b c"), (1, "a b c"), (3, None)]
    assert nd.near_duplicates(docs.where("doc_id = 9")).count() == 0


def test_texts_that_share_an_id_are_judged_on_their_own(spark):
    # Made-up texts: two sources that number their own documents.
    rows = [(5, "a b c d e f"), (5, "u v w x y z"), (2, "a b c d e f"), (3, "U v w x y z"), (7, "k l m"), (7, "n o p"), (7, "n o p"), (8, None), (8, "q r s")]
    found = nd.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text or "") for r in found) == [(2, "a b c d e f"), (3, "U v w x y z"), (7, "k l m"), (7, "n o p"), (8, ""), (8, "q r s")]


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(k + 1, k) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 160)}}


def test_signatures_of_unrelated_large_sets_differ():
    chance = np.random.default_rng(2)
    signatures = np.array([nd._minima(chance.integers(0, 1 << 63, 1000, dtype=np.uint64)).astype(np.uint8) for _ in range(60)])
    agreeing = (signatures[:, None] == signatures).mean(2)[np.triu_indices(60, 1)]
    assert agreeing.max() < 0.65


def test_families_of_long_texts_are_cut_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_BYTES", 4000)
    chance = random.Random(6)
    base = [f"w{chance.randrange(900)}" for _ in range(300)]
    rows = [(k, " ".join(base[:k] + ["x"] + base[k + 1 :])) for k in range(30)]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, 3, 85)
