"""Word probabilities against every way to cut a word."""

import os

import numpy as np
import pytest

from orderlens.llm.language_id import SCALE, LanguageModel, Vocabulary

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    vocabulary = Vocabulary.load(MODEL)
    chance = np.random.default_rng(0).random((len(vocabulary.hashes) + 1, 2)) / 1000
    return LanguageModel(vocabulary, ["a", "b"], chance * SCALE ** np.append(0, vocabulary.sizes)[:, None])


def pieces_of(model, word):
    """Chance of every piece that stands in a word, by start and end."""
    data = np.frombuffer(word, np.uint8)[None, :]
    return {(a, a + size): model.chance[found[0, a]] / SCALE**size
            for size, found, _ in model.vocabulary.find(data) for a in range(found.shape[1]) if found[0, a]}


def every_cut(chances, at, end):
    if at == end:
        yield np.ones(2)
    for (a, b), chance in chances.items():
        if a == at:
            for rest in every_cut(chances, b, end):
                yield chance * rest


@pytest.mark.parametrize("word", ["a", "the", "straße", "Überall", "nation", "xq日本"])
def test_sum_over_every_cut(model, word):
    data = np.frombuffer(word.encode(), np.uint8)
    whole = (" " + word).translate({c: c + 32 for c in range(65, 91)}).encode()
    want = sum(every_cut(pieces_of(model, whole), 0, len(whole)))
    assert np.allclose(model.word_scores(data, np.array([0]), np.array([len(data)]))[0], np.log(want))


def test_long_pieces_and_long_words_count_whole(model):
    assert model.vocabulary.sizes.max() > 20
    word = b"internationalisation" * 200
    data = np.frombuffer(word, np.uint8)
    chances, n = pieces_of(model, b" " + word), len(word) + 1
    total = np.full((n + 1, 2), -np.inf)
    total[0] = 0
    by_end = {}
    for (a, b), chance in chances.items():
        by_end.setdefault(b, []).append((a, np.log(chance)))
    for end in range(1, n + 1):
        for a, log in by_end.get(end, ()):
            total[end] = np.logaddexp(total[end], total[a] + log)
    assert np.allclose(model.word_scores(data, np.array([0]), np.array([len(data)]))[0], total[n])
