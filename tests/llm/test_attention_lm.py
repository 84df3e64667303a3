"""Text likelihoods against counts by brute force and on held-out texts."""

import math
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import attention_lm
from orderlens.llm.attention_lm import CONTEXT, WIDE, Counts, _class_counts, _score, _teach, score_texts, start_model
from orderlens.llm.tokens import Tokens
from orderlens.llm.words import split_words

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, held_out boolean, score string"


def scored(spark, rows):
    return {r["doc_id"]: r for r in score_texts(spark.createDataFrame(rows, SCHEMA), RANKS).collect()}


def test_counts_agree_with_brute_force(spark):
    rows = [(1, "The cat saw the dog", False, "x"), (2, "the CAT slept\n", True, "x"), (3, None, False, None),
            (4, "", True, None), (5, "the " * 5000, False, "x"), (6, "ÄRGER ärger new", None, "x"), (7, "the cat saw zebras", True, "")]
    result = scored(spark, rows)
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + [None] for i, t, _, _ in rows}
    counts = Counter(w for i, _, held_out, _ in rows if not held_out for w in tokens[i])
    total = sum(counts.values())
    for i, _, held_out, _ in rows:
        r = result[i]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (bool(held_out), len(tokens[i]), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in tokens[i])
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[i]))
        assert math.isfinite(r["score"]) and r["score"] < 0


def test_no_texts(spark):
    assert scored(spark, []) == {}
    only_held_out = scored(spark, [(1, "some words", True, "x")])
    assert only_held_out[1]["train_tokens"] == 0 and only_held_out[1]["score"] < 0


def test_context_foretells_held_out_words(spark):
    """Every text keeps to one of two vocabularies, which counts can't know."""
    rng = np.random.default_rng(0)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    vocabularies = [["".join(rng.choice(syllables, 3)) for _ in range(60)] for _ in range(2)]
    rows = [(i, " ".join(rng.choice(vocabularies[i % 2], 80)), i % 7 == 0, "x") for i in range(300)]
    held_out = [r for r in scored(spark, rows).values() if r["held_out"]]
    gain = sum(r["score"] - r["base_score"] for r in held_out) / sum(r["n_tokens"] for r in held_out)
    assert gain > 0.15  # of log10(2) at most


def test_every_counted_word_keeps_its_count(spark):
    """However many other words are more frequent."""
    rows = [(i, " ".join(f"w{j}" for j in range(i % 30 * 7000, i % 30 * 7000 + 7000)), False, "x") for i in range(90)]
    rows += [(90, "qzxvkjwpfy qzxvkjwpfy", False, "x"), (91, "qzxvkjwpfy", True, "x")]
    rows += [(100 + i, f"w{i * 7000}", True, "x") for i in range(30)]
    got = {r["doc_id"]: r for r in score_texts(spark.createDataFrame(rows, SCHEMA), RANKS, sample=1).collect()}
    # Words that stand there three times have the same start and end around them.
    others = np.median([got[100 + i]["score"] for i in range(30)])
    assert got[91]["score"] == pytest.approx(others + math.log10(1.4 / 2.4), abs=0.5)


def test_joined_counts_agree_with_those_in_memory(spark):
    """Whether a word is frequent decides where its count comes from, not what it is."""
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(f"w{int(x)}" for x in rng.pareto(0.7, 60)), i % 5 == 0, "x") for i in range(60)]
    rows += [(60, None, True, None), (61, "w1 " * 300 + "unseen " * 300, True, "x")]
    joined, near = ({r["doc_id"]: r for r in score_texts(spark.createDataFrame(rows, SCHEMA), RANKS, frequent=f).collect()} for f in (0.02, 0))
    for i, r in near.items():
        assert (joined[i]["n_known"], joined[i]["n_tokens"]) == (r["n_known"], r["n_tokens"])
        assert joined[i]["base_score"] == pytest.approx(r["base_score"])
        assert joined[i]["score"] == pytest.approx(r["score"], rel=0.1)


def test_windows_vote_for_the_classes_of_their_words():
    """Against a plain loop; windows never cross from one text into the next."""
    rng = np.random.default_rng(1)
    texts, chances = np.array([0, 1, 71, 72, 200]), rng.standard_normal((9, WIDE))
    follows = rng.integers(0, 9, texts[-1])
    expected = np.zeros((9, WIDE))
    for a, b in zip(texts, texts[1:]):
        for lo in range(a, b, CONTEXT):
            window = follows[lo:min(lo + CONTEXT, b)]
            votes = np.exp(chances[window].sum(0) / 4)
            for word in window:
                expected[word] += votes / votes.sum()
    assert np.allclose(_class_counts(follows, texts, chances), expected)


def test_votes_on_classes_take_little_memory(monkeypatch):
    draw = np.random.default_rng(3)
    follows, texts = draw.integers(0, 1000, 1_000_000), np.array([0, 5, 5, 400_000, 1_000_000])
    chances = draw.standard_normal((1000, attention_lm.WIDE)).astype(np.float32)
    tracemalloc.start()
    counts = attention_lm._class_counts(follows, texts, chances)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < len(follows) * chances[0].nbytes  # the chances of every place at once
    monkeypatch.setattr(attention_lm, "AT_ONCE", 7)
    assert np.array_equal(attention_lm._class_counts(follows, texts, chances), counts)


@pytest.mark.parametrize("learns", [True, False])
def test_tasks_let_go_of_texts_that_they_are_done_with(learns):
    """What a task holds when it asks for more texts doesn't follow the size of those before."""
    text = " ".join(f"w{i}" for i in range(200_000))
    words, counts = np.unique(split_words(pa.array([text[:50_000]])).hashes(lower=True), return_counts=True)
    corpus = Counts(200_000, 200_000, words, counts)
    model = start_model([text[:50_000]], Tokens(RANKS), corpus, steps=1)
    run = _teach(model, RANKS, corpus, 1 / 16) if learns else _score(model, RANKS, corpus)
    held = []

    def batches():
        for size in (1000, len(text), 1000):
            held.append(tracemalloc.get_traced_memory()[0])
            yield pa.RecordBatch.from_pydict({"_row": [1], "text": [text[:size]]})
        held.append(tracemalloc.get_traced_memory()[0])

    tracemalloc.start()
    try:
        for _ in run(batches()):
            pass
    finally:
        tracemalloc.stop()
    assert held[2] - held[1] < 12 * len(text), held
