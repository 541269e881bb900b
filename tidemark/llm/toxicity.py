"""Toxic language found by a recurrent network over words and characters.

Every text is cut into overlapping windows of words.  A word enters as two
vectors: one of the word itself, one summed over its character pieces, which
carries over to forms that were never seen.  A bidirectional gated recurrent
network with attention pooling scores each window, and the worst window
counts for the text, so a single insult in a long text is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.attention_gru import Adam, Parameters, gradients, initial_parameters, logits
from tidemark.llm.training import labelled_sample
from tidemark.llm.words import ALPHANUMERIC, Block, SpanHashes, blocks, find_words, mix
from tidemark.session import table_path

#: Words in a window, and from the start of one window to that of the next.
WINDOW = 32
STRIDE = 24
#: Labelled documents to learn from, at most, and bytes of text in those of
#: each kind.  Documents of any length are drawn until either is reached.
TRAINING_ROWS = 8_000
TRAINING_BYTES = 5 << 20
#: Texts with this score or more are toxic.
TOXIC = 0.5

_PIECE = 4  # characters of a piece, in bytes
_SIZE = 8  # numbers in each of a word's two vectors
_HIDDEN = 8
_ROUNDS = 4
_OFTEN = 10  # documents that make a word or piece known even if it is no evidence


class Vocabulary(NamedTuple):
    """Sorted hashes of known words or pieces; number 0 stands for all others."""

    hashes: np.ndarray

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, place + 1, 0)


class Tokens(NamedTuple):
    """The words of a block; texts' bounds; and for each distinct word its
    hash and its pieces' hashes, those of word ``i`` from ``starts[i]`` on."""

    word: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    pieces: np.ndarray
    starts: np.ndarray


class ToxicityModel(NamedTuple):
    words: Vocabulary
    pieces: Vocabulary
    parameters: Parameters
    shift: float


def tokens(block: Block) -> Tokens:
    """Words are runs of letters and digits, A to Z counting as a to z; a
    word's pieces are its beginning and every run of four bytes in it."""
    found = find_words(block, ALPHANUMERIC)
    spans = SpanHashes(block.data)
    hashes, first, word = np.unique(spans.of(found.start, found.end), return_index=True, return_inverse=True)
    start, end = found.start[first], found.end[first]
    counts = np.maximum(end - start - _PIECE + 1, 0) + 1
    starts = np.cumsum(counts) - counts
    offset = np.arange(counts.sum()) - np.repeat(starts, counts)
    begin = np.repeat(start, counts) + np.maximum(offset - 1, 0)
    pieces = spans.of(begin, np.minimum(begin + _PIECE, np.repeat(end, counts)))
    pieces[starts] = mix(pieces[starts] + np.uint64(1))
    return Tokens(word, found.bounds, hashes, pieces, starts)


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window's text, its words (step, window) and which of them exist."""
    n_words = np.diff(bounds)
    counts = np.where(n_words > 0, np.maximum(-(-(n_words - WINDOW) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    words = (bounds[text] + place * STRIDE).astype(np.int32) + np.arange(WINDOW, dtype=np.int32)[:, None]
    present = words < bounds[text + 1]
    return text, np.where(present, words, 0), present.astype(np.float32)


def _vectors(p: Parameters, words: np.ndarray, pieces: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.concatenate([p["words"][words], np.add.reduceat(p["pieces"][pieces], starts, axis=0)], 1)


def _window_logits(p: Parameters, x: np.ndarray, inside: np.ndarray, present: np.ndarray) -> np.ndarray:
    """The network's logit of each window over the distinct words' vectors ``x``."""
    gates = [x @ p[f"W{way}"] + p[f"c{way}"] for way in "fb"]
    parts = [slice(k, k + 4096) for k in range(0, inside.shape[1], 4096)]
    return np.concatenate([logits(p, gates[0][inside[:, k]], gates[1][inside[:, k]], present[:, k]) for k in parts])


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """From 0 to 1 for each text; 0 for one without words."""
    scores = []
    for block in blocks(texts, 1 << 19):
        t = tokens(block)
        worst = np.full(len(block), -np.inf)
        if len(t.word):
            x = _vectors(model.parameters, model.words.numbers(t.hashes), model.pieces.numbers(t.pieces), t.starts)
            text, words, present = _windows(t.bounds)
            np.maximum.at(worst, text, _window_logits(model.parameters, x, t.word[words], present))
        scores.append(np.isfinite(worst) / (1 + np.exp(-np.clip(worst + model.shift, -40, 40))))
    return np.concatenate(scores) if scores else np.zeros(0)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from ``labels(doc_id, toxic)``; None if either kind or any word is missing."""
    sample = labelled_sample(docs, labels, "toxic", TRAINING_ROWS)
    drawn = Window.partitionBy("label").orderBy(F.xxhash64("text"))
    sample = sample.withColumn("bytes", F.sum(F.octet_length("text")).over(drawn)).where(F.col("bytes") <= TRAINING_BYTES)
    rows = sorted({(r.text, r.label) for r in sample.collect()})
    target = np.array([label for _, label in rows], np.float32)
    if len(set(target)) < 2:
        return None
    return _train(pa.array([text for text, _ in rows], pa.large_string()), target)


def _all_tokens(texts: pa.Array) -> Tokens:
    """The tokens of all texts as if they were one block, found block by block."""
    parts = [tokens(block) for block in blocks(texts)]
    hashes, first, again = np.unique(np.concatenate([t.hashes for t in parts]), return_index=True, return_inverse=True)
    counts = np.concatenate([np.diff(np.r_[t.starts, len(t.pieces)]) for t in parts])
    starts = (np.cumsum(counts) - counts)[first]
    counts = counts[first]
    pieces = np.concatenate([t.pieces for t in parts])[np.repeat(starts, counts) + _counted(counts)]
    before = np.cumsum([0, *(len(t.hashes) for t in parts)])
    word = np.concatenate([again[t.word + n] for t, n in zip(parts, before, strict=False)])
    n_words = np.concatenate([np.diff(t.bounds) for t in parts])
    return Tokens(word, np.r_[0, np.cumsum(n_words)], hashes, pieces, np.cumsum(counts) - counts)


def _holders(t: Tokens, n_pieces: np.ndarray, piece: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many documents, and how many toxic ones, hold each distinct word and
    each distinct piece; some documents at a time."""
    words, pieces = np.zeros((2, len(t.hashes))), np.zeros((2, int(piece.max()) + 1))
    for first in range(0, len(target), 250):
        bounds = t.bounds[first : first + 251]
        document = np.repeat(np.arange(first, first + len(bounds) - 1), np.diff(bounds))
        document, word = np.divmod(np.unique(document * len(t.hashes) + t.word[bounds[0] : bounds[-1]]), len(t.hashes))
        words += [np.bincount(word, minlength=words.shape[1]), np.bincount(word, target[document], words.shape[1])]
        counts = n_pieces[word]
        own = piece[np.repeat(t.starts[word], counts) + _counted(counts)]
        document, own = np.divmod(np.unique(np.repeat(document, counts) * pieces.shape[1] + own), pieces.shape[1])
        pieces += [np.bincount(own, minlength=pieces.shape[1]), np.bincount(own, target[document], pieces.shape[1])]
    return words, pieces


def _known(hashes: np.ndarray, counts: np.ndarray, toxic_share: float) -> tuple[Vocabulary, np.ndarray]:
    """What is frequent or speaks for toxicity, and how much it does: how far
    the toxic documents that hold it exceed what chance would give."""
    holders, toxic = counts
    expected = holders * toxic_share
    evidence = np.log1p(np.maximum((toxic - expected) / np.sqrt(expected + 1) - 3, 0))
    kept = (evidence > 0) | (holders >= min(_OFTEN, holders.max()))
    return Vocabulary(hashes[kept]), evidence[kept]


def _train(texts: pa.Array, target: np.ndarray) -> ToxicityModel | None:
    random = np.random.default_rng(0)
    t = _all_tokens(texts)
    if not len(t.word):
        return None
    n_pieces = np.diff(np.r_[t.starts, len(t.pieces)])
    distinct_pieces, piece = np.unique(t.pieces, return_inverse=True)
    word_holders, piece_holders = _holders(t, n_pieces, piece, target)
    words, word_evidence = _known(t.hashes, word_holders, target.mean())
    pieces, piece_evidence = _known(distinct_pieces, piece_holders, target.mean())

    # The vectors begin with what the counts tell, so that few labels suffice.
    p = initial_parameters(2 * _SIZE, _HIDDEN, random)
    for name, known in (("words", word_evidence), ("pieces", piece_evidence)):
        p[name] = random.normal(0, 0.05, (len(known) + 1, _SIZE)).astype(np.float32)
        p[name][0] = 0
        p[name][1:, 0] = known
    word_numbers, piece_numbers = words.numbers(t.hashes), pieces.numbers(t.pieces)

    # A toxic document doesn't tell where it is so: the window with the most
    # evidence, later the one that the network finds worst, stands for it.  Of
    # a clean document every window is clean, and the worst teaches the most.
    text, inside, present = _windows(t.bounds)
    inside = t.word.astype(np.int32)[inside]
    evidence = _vectors(p, word_numbers, piece_numbers, t.starts)[:, [0, _SIZE]].sum(1)
    strength = (evidence[inside] * present).max(0)
    clean = np.flatnonzero(target[text] == 0)
    adam = Adam(0.01, words=0.001, pieces=0.001)
    for _ in range(_ROUNDS):
        order = np.lexsort((-strength, text))
        worst = order[np.r_[True, text[order][1:] != text[order][:-1]]]
        chosen = np.concatenate([worst, random.choice(clean, min(len(clean), len(worst)), replace=False)])
        for _ in range(max(1, 8000 // len(chosen))):
            for batch in np.array_split(random.permutation(chosen), max(1, len(chosen) // 128)):
                _learn(p, adam, t, word_numbers, piece_numbers, n_pieces, inside[:, batch], present[:, batch], target[text[batch]])
        strength = _window_logits(p, _vectors(p, word_numbers, piece_numbers, t.starts), inside, present)
    worst = np.full(len(target), -np.inf)
    np.maximum.at(worst, text, strength)
    return ToxicityModel(words, pieces, p, _shift(worst, target))


def _counted(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count in turn."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _learn(p: Parameters, adam: Adam, t: Tokens, words: np.ndarray, pieces: np.ndarray, n_pieces: np.ndarray, inside: np.ndarray, present: np.ndarray, target: np.ndarray) -> None:
    """One step over a batch of windows."""
    distinct, place = np.unique(inside, return_inverse=True)
    place = place.reshape(inside.shape)
    counts = n_pieces[distinct]
    used = pieces[np.repeat(t.starts[distinct], counts) + _counted(counts)]
    x = _vectors(p, words[distinct], used, np.cumsum(counts) - counts)
    grads, d_x, _ = gradients(p, x[place] * present[..., None], present, target)
    d_words = np.zeros_like(x)
    np.add.at(d_words, place.ravel(), (d_x * present[..., None]).reshape(-1, x.shape[1]))
    for name, number, d in (("words", words[distinct], d_words[:, :_SIZE]), ("pieces", used, np.repeat(d_words[:, _SIZE:], counts, 0))):
        grads[name] = np.zeros_like(p[name])
        np.add.at(grads[name], number, d)
        grads[name][0] = 0
    adam.step(p, grads)


def _shift(worst: np.ndarray, target: np.ndarray) -> float:
    """What to add to logits so that 0 parts the training documents best."""
    order = np.argsort(worst)
    wrong = np.cumsum(target[order] / target.sum() - (1 - target[order]) / (1 - target).sum())
    cut = int(np.argmin(wrong))
    around = np.clip(worst[order[[cut, min(cut + 1, len(order) - 1)]]], -20, 20)
    return float(-around.mean())


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with a ``score`` from 0 (clean) to 1 for each whole text.

    A null text counts as empty and scores 0, and so does every text if there
    is no model.  An existing column ``score`` is replaced.
    """
    docs = docs.drop("score").withColumn("text", F.col("text").cast("string"))
    if model is None:
        return docs.withColumn("score", F.lit(0.0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("score", pa.array(score_texts(batch["text"], model), pa.float64()))

    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from ``labels``.

    A fifth of the ids is held out: their labels aren't learned from.
    """
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
