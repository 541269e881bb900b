import os
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import attention_gru, line_rules, main_text, mixing, near_duplicates, packing, quality, sharding, tokens, toxicity
from tidemark.llm.words import blocks

PROSE = "The river ran past the old mill and nobody in the village could say when it was built. "
# Made-up texts: prose, repeated and odd rows.
ROWS = [(1, PROSE * 3, "a"), (2, None, "a"), (3, "", None), (3, "", None), (None, "x", "b"), (5, "é 漢字 😀 <|endoftext|> it's\n\n  end ", "b"), (6, "word " * 3000, "b")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, 0) for row in ROWS], "doc_id long, text string, source string, rank int")


def test_packing_is_an_exact_round_trip(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs.where("doc_id <> 3")).collect()
    for key, text, _ in ROWS:
        if key in (1, 2, 5, 6):
            own = sorted((r for r in pieces if r.doc_id == key), key=lambda r: r.start)
            ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
            assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1].tolist()]
            assert {r.doc_tokens for r in own} == {len(ids)}
    assert all(r.length.bit_count() == 1 and r.length <= 1024 for r in pieces)
    assert len({r.sequence_id for r in pieces}) == len(pieces)


def test_end_of_text_is_one_token():
    # Made-up texts; the first two hold the token only when joined.
    end = tokens.END_OF_TEXT
    texts = ["a <|endof", "text|> b", end, f"{end}{end} {end}", f"a   {end}  b\n{end}\n\n c{end}", f" {end}", f"it's {end}é  {end} 漢 ", "the end of it"]
    (block,) = blocks(pa.array(texts))
    ids, bounds = tokens.block_tokenizer(tokens.default_ranks()).encode(block)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [tokenizer.encode(x, add_special_tokens=False).ids for x in texts]


def test_line_counts_equal_brute_force(spark):
    texts = [None, "", " ", "a b c a b c", "a\na\n\na b\n a", "x#| & é", PROSE * 9, "w " * 90, *(" ".join(map(str, np.random.default_rng(k).integers(0, 4, 60))) for k in range(9))]
    found = line_rules.clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in found:
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if Counter(windows)[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))


def test_lines_that_fail_are_removed_and_heavy_losses_rejected(spark):
    word = lambda k: f"w{k * k % 9973}"
    prose = "\n".join(" ".join(map(word, range(12 * k, 12 * k + 12))) + "." for k in range(8))
    menus = "".join(f"\n{word(k)} | {word(k + 1)} | {word(k + 2)} | {word(k + 3)}" for k in range(200, 400, 4))
    rows = [(1, prose + "\nHome | News | Sport | Contact\nWe use cookies."), (2, prose + menus)]
    found = {r.doc_id: r for r in line_rules.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].kept and found[1].clean_text == prose
    assert not found[2].kept and not found[2].base_failed


def test_shards_are_exact_and_whole(docs, spark):
    found = sharding.shard_documents(docs, 3).collect()
    assert len(found) == len(ROWS)
    sizes = Counter(r.shard for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
    many = sharding.shard_documents(spark.range(20_000).selectExpr("id doc_id", "'' text"), 16)
    even = many.groupBy("shard").agg({"doc_id": "avg"}).collect()
    assert all(abs(r[1] - 10_000) < 5 * 20_000 / 12**0.5 / 1250**0.5 for r in even)
    assert sharding.shard_documents(docs.where("rank = 9")).count() == 0


def test_sources_get_their_shares(spark):
    rows = spark.range(20_000).selectExpr("id doc_id", "repeat('x', 99) text", "if(id % 10 = 0, 'small', 'large') source")
    found = {r.source: r["count"] for r in mixing.mix_sources(rows, {"small": 0.5, "large": 0.5}).groupBy("source").count().collect()}
    assert abs(found["small"] - 10_000) < 600 and abs(found["large"] - 10_000) < 500
    copies = mixing.mix_sources(rows, {"small": 1.0}).groupBy("doc_id").count().agg({"count": "var_samp"}).first()[0]
    assert copies == pytest.approx(10, rel=0.2)  # a Poisson count varies as much as its mean


def test_large_means_are_drawn_from_the_whole_distribution(spark):
    rows = spark.range(5001).selectExpr("id doc_id", "if(id = 0, repeat('x', 9999999), '') text", "if(id = 0, 'big', 'small') source")
    copies = mixing.mix_sources(rows, {"small": 1.0}).groupBy("doc_id").count().agg({"count": "avg"}).first()[0]
    assert copies == pytest.approx(2001, rel=0.01)
    variance = mixing.mix_sources(rows, {"small": 1.0}).groupBy("doc_id").count().agg({"count": "var_samp"}).first()[0]
    assert variance == pytest.approx(2001, rel=0.1)


def test_windows_far_into_a_text_are_told_apart(spark):
    # The same number of words lies beyond 24 bits in a text of 17 million.
    window = spark.range(1).select(line_rules._sorted_windows(F.array(*map(F.lit, "abcab")), F.lit(5)).alias("w")).first().w
    assert sorted(r.at for r in window) == [0, 1, 2] and len({r.hash for r in window}) == 3


def test_long_labelled_texts_are_learned_from(spark):
    # Made-up insults in long texts, and long texts without.
    filler = lambda k: " ".join(f"w{(k * 31 + j) % 97}" for j in range(2500))
    rows = [(k, filler(k) + (" grumblewort you grumblewort " if k % 2 else " fine ") + filler(k + 1), k % 2) for k in range(80)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(labelled, model).collect()
    assert np.mean([(r.score >= toxicity.TOXIC) == r.toxic for r in scored]) > 0.95


def test_pages_full_of_unclosed_tags_take_linear_time():
    began = time.process_time()
    assert main_text.extract_text("<p>Text</p>" + "<a " * 300_000).startswith("Text")
    assert time.process_time() - began < 5
    assert main_text.extract_text("<p>a</p>b <c <!-- d <e") == "a\nb <c"


WORKING_NAMES = (
    "row key block rank part base upto first_slot draw draws place source_name levels copies bytes share lines words windows repeats"
    " turn row_key kept_key repeated_id text_hash label members blocks value size again order"
).split()


@pytest.mark.parametrize("operator", [sharding.shard_documents, mixing.mix_sources, line_rules.clean_lines, near_duplicates.drop_near_duplicates])
def test_columns_of_any_name_come_back_unchanged(spark, operator):
    rows = spark.createDataFrame([(k, f"{PROSE}{k}", "s") for k in range(9)], "doc_id long, text string, source string")
    named = rows.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in WORKING_NAMES])
    found = operator(named).collect()
    assert found and all(r[name] == f"{name} {r.doc_id}" for r in found for name in WORKING_NAMES)


def test_mixing_odd_rows(docs):
    assert mixing.mix_sources(docs).columns == [*docs.columns, "rate", "copy"]
    assert mixing.mix_sources(docs, {}).count() == 0
    assert mixing.mix_sources(docs.where("rank = 9")).count() == 0


def test_main_text_of_made_up_pages():
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><div id="menu"><a href=x>A</a></div>
    <p class="notice">We use cookies<p>A first paragraph &amp; more text, long enough to count.</p><div class="content"><h2>Caf&#233;</h2>
    <p>With a <a href=1>link</a>&nbsp;and <br> break.</p><form>q</form><ul><li>one<li>two</ul></div><aside><div>x</div>y</aside>
    <section id="comments"><p>first!</section><script>var a = "<p>no</p>"</script><footer>c</footer></body>"""
    assert main_text.extract_text(page) == "A first paragraph & more text, long enough to count.\nCafé\nWith a link and break.\none\ntwo"
    assert main_text.extract_text("<nav>n</nav><main><p>A<aside>no</aside><p>B &lt;b&gt;</main>after") == "A\nB <b>"
    assert [main_text.extract_text(x) for x in (None, "", "<p></p>", "plain")] == ["", "", "", "plain"]


def test_teasers_marked_as_articles_are_not_the_main_text():
    # A made-up page.
    body = [f"{PROSE}{k}" for k in range(5)]
    cards = "".join(f"<article><h3><a href={k}>Another story {k}</a></h3><p>Read on</article>" for k in range(4))
    page = f"<body><div>{''.join(f'<p>{x}</p>' for x in body)}</div><nav>n</nav><nav>n</nav><nav>n</nav>{cards}</body>"
    assert main_text.extract_text(page) == "\n".join(body)


@pytest.mark.parametrize(
    "page",
    [
        "<form id=aspnetForm><div>{}</div></form>",
        '<div class="content-sidebar-wrap"><article>{}</article><div class="sidebar">More</div></div>',
        '<div class="content-sidebar-wrap"><div>{}</div></div>',
        '<article class="post category-social">{}</article>',
        '<main><div class="social-page">{}</div></main>',
        '<div>{}</div><section id="comments"><article class="comment"><p>' + PROSE * 9 + "</article></section>",
        '<article>{}</article><div class="cookie-notice">' + PROSE * 5 + "</div>",
    ],
)
def test_elements_around_the_article_are_kept_whatever_their_names(page):
    # Made-up pages.
    page = f"<body><nav><a href=x>Home</a></nav>{page.format(f'<p>{PROSE}<p>{PROSE}2')}<footer>{PROSE}</footer></body>"
    assert main_text.extract_text(page) == f"{PROSE.strip()}\n{PROSE}2"


def test_network_gradients_equal_differences():
    random = np.random.default_rng(1)
    p = {name: value.astype(float) for name, value in attention_gru.initial_parameters(5, 4, random).items()}
    x, present, target = random.normal(size=(6, 3, 5)), np.ones((6, 3)), np.array([0.0, 1, 1])
    present[4:, 1] = 0
    grads, _, _ = attention_gru.gradients(p, x, present, target)
    for name, value in p.items():
        place = (0,) * value.ndim
        value[place] += 1e-3
        above = attention_gru.gradients(p, x, present, target)[2]
        value[place] -= 2e-3
        below = attention_gru.gradients(p, x, present, target)[2]
        value[place] += 1e-3
        assert grads[name][place] == pytest.approx((above - below) / 2e-3, abs=1e-4)


@pytest.mark.parametrize("scores, least", [(quality.quality_scores, 0.98), (toxicity.toxicity_scores, 0.9)])
def test_held_out_accuracy(spark, sf001, scores, least):
    label = "quality" if scores is quality.quality_scores else "toxic"
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    right = [r.predicted == r[label] for r in scores(spark, sf001).where("held_out").join(labels, "doc_id").collect()]
    assert len(right) > 50 and np.mean(right) >= least


def test_classifiers_without_labels_accept_everything(docs, spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert all(r.score >= quality.ACCEPTED for r in quality.score_quality(docs, quality.fit_quality(docs, none)).collect())
    assert {r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none)).collect()} == {0.0}
    assert len(quality.measures(pa.array([], pa.string()))) == 0


def test_quality_is_learned_from_every_labelled_text(spark):
    """60,000 good texts and a few bad ones: each counts in the mean and the threshold."""
    # Made up for the test.
    rows = spark.range(60_010).select(F.col("id").alias("doc_id"), F.expr("if(id < 60000, 'a plain line of words', '$$$ ### $$$ ###')").alias("text"), F.expr("int(id < 60000)").alias("quality"))
    model = quality.fit_quality(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    good, bad = quality.measures(pa.array(["a plain line of words", "$$$ ### $$$ ###"]))
    assert model.mean == pytest.approx((60_000 * good + 10 * bad) / 60_010)
    assert (model.scores(np.array([good, bad])) >= quality.ACCEPTED).tolist() == [True, False]


def test_preferences_of_all_pairs(spark):
    """Weights from grouped sums are those of all single pairs."""
    random = np.random.default_rng(0)
    label, x = np.repeat([0, 1], [40, 60]), random.normal(size=(100, 2)) + np.repeat([0, 1], [40, 60])[:, None]
    rows = spark.createDataFrame([(int(k), v.tolist()) for k, v in zip(label, x)], "label int, measures array<double>")
    weights = quality._preference_weights(rows, np.zeros(2), np.ones(2))
    difference = (x[label == 1][:, None] - x[label == 0]).reshape(-1, 2)
    slope = 1e-3 * weights - (difference / (1 + np.exp(difference @ weights))[:, None]).mean(0)
    assert np.abs(slope).max() < 2e-3


def test_middle_after_smallest(spark):
    values = np.random.default_rng(0).normal(size=3000).round(2)
    strengths = spark.createDataFrame([(float(v),) for v in values], "strength double")
    for rank in (1, 1234, 2999):
        assert quality._middle_after(strengths, rank) == pytest.approx(np.sort(values)[rank - 1 : rank + 1].mean())
