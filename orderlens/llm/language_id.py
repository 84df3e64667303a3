"""Language identification with unigram models over subword pieces.

Each language has a probability for every piece of a public vocabulary. A word's
probability is the sum over all ways to cut it into pieces, which a forward
algorithm finds in one pass; a text's is the product over its words. The piece
probabilities are fitted by expectation maximisation over the same sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.llm.words import _LOWER, _VALUE, mixed, pieces, split_words

LONGEST_TAUGHT = 63  # bytes; longer words teach nothing, but are scored as a whole
SCALE = 30.0  # by which each byte's probability is multiplied, so that products stay in range


@dataclass
class Vocabulary:
    """Pieces by their hash; every single byte is a piece as well. A space
    begins each word."""

    hashes: np.ndarray
    sizes: np.ndarray
    seen: np.ndarray  # a quick test that most spans fail

    @classmethod
    def load(cls, model_path: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        every = {bytes([b]) for b in range(256)}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i).replace("▁", " ").encode()
            if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)):
                every.add(piece.lower())
        hashes = {int(list(_piece_hashes(np.frombuffer(p, np.uint8)[None, :], len(p)))[-1][0, 0]): len(p) for p in every}
        keys = np.array(sorted(hashes), np.uint64)
        seen = np.zeros(1 << 22, bool)
        seen[keys >> np.uint64(42)] = True
        return cls(keys, np.array([hashes[int(k)] for k in keys]), seen)

    def find(self, words: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """For each size of pieces that stand anywhere in the words: for each place in each
        word 1 + the piece of that size there, or 0, and whether any word has one there."""
        places = []
        for size, hashes in enumerate(_piece_hashes(words, min(int(self.sizes.max()), words.shape[1])), 1):
            maybe = np.nonzero(self.seen[hashes >> np.uint64(42)])
            wanted = hashes[maybe]
            at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
            met = self.hashes[at] == wanted
            if met.any():
                out = np.zeros(hashes.shape, np.int32)
                out[maybe] = np.where(met, at + 1, 0)
                places.append((size, out, out.any(0)))
        return places


def _piece_hashes(words: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """Hashes of all spans of 1 byte, then of 2, up to ``most``."""
    total = np.zeros(words.shape, np.uint64)
    for k in range(most):
        total = total[:, :words.shape[1] - k] * np.uint64(0x9E3779B97F4A7C15) + _VALUE[words[:, k:]]
        yield mixed(total)


def _sums(places: list[tuple[int, np.ndarray, np.ndarray]], chance: np.ndarray, n: int,
          backward: bool = False) -> np.ndarray:
    """Per position, word and language, the summed probability of all ways to
    cut what stands before the position, or after it."""
    total = np.zeros((n + 1, len(places[0][1]), chance.shape[1]))
    total[n if backward else 0] = 1
    for i in range(n - 1, -1, -1) if backward else range(1, n + 1):
        for size, found, met in places:
            a = i if backward else i - size
            if 0 <= a and a + size <= n and met[a]:
                total[i] += total[a + size if backward else a] * chance[found[:, a]]
    return total


def _log_sums(places: list[tuple[int, np.ndarray, np.ndarray]], chance: np.ndarray, n: int) -> np.ndarray:
    """Logarithm of the last of ``_sums``, for words of any length: only the sums that the next
    piece can follow are kept, and all are divided by the largest now and then."""
    longest, words = places[-1][0], len(places[0][1])
    total, log = np.zeros((longest + 1, words, chance.shape[1])), np.zeros((words, chance.shape[1]))
    total[0] = 1
    for i in range(1, n + 1):
        now = np.zeros(log.shape)
        for size, found, met in places:
            if size <= i and met[i - size]:
                now += total[(i - size) % (longest + 1)] * chance[found[:, i - size]]
        total[i % (longest + 1)] = now
        if i % 32 == 0:
            top = total.max(0)
            total /= top
            log += np.log(top)
    return log + np.log(total[n % (longest + 1)])


def _by_length(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, room: int = 1 << 18):
    """Words of equal length as rows of matrices of about ``room`` bytes, with a space before."""
    sizes = ends - starts
    order = np.argsort(sizes, kind="stable")
    edges = np.flatnonzero(np.diff(sizes[order], prepend=-1, append=-1))
    for a, b in zip(edges, edges[1:]):
        most = max(room // (int(sizes[order[a]]) + 1), 1)
        for lo in range(a, b, most):
            at = order[lo:min(lo + most, b)]
            letters = data[starts[at][:, None] + np.arange(sizes[at[0]])]
            yield at, np.concatenate([np.full((len(at), 1), 32), _LOWER[letters]], 1)


@dataclass
class LanguageModel:
    vocabulary: Vocabulary
    languages: list[str]
    chance: np.ndarray  # a row for each piece, after one of zeros

    def word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability in each language."""
        out = np.empty((len(starts), len(self.languages)))
        for at, words in _by_length(data, starts, ends):
            n = words.shape[1]
            out[at] = _log_sums(self.vocabulary.find(words), self.chance, n) - n * np.log(SCALE)
        return out


def fit_language_model(labelled: DataFrame, model_path: str, per_language: int = 300, rounds: int = 3,
                       id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit piece probabilities on ``per_language`` documents of each language,
    those whose ids have the smallest hashes. Rows without text or language, or
    without an id, teach nothing."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = rows.select("id", "lang").withColumn("k", F.row_number().over(order)).where(F.col("k") <= per_language)
    # The chosen ids are bounded by per_language for each language.
    words = F.explode(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    counts = (rows.join(F.broadcast(chosen.select("id", "lang").distinct()), ["id", "lang"])
              .select("lang", words.alias("word")).groupBy("lang", "word").count().toPandas())
    languages = sorted(counts["lang"].unique())
    texts = sorted(counts["word"].unique())
    vocabulary = Vocabulary.load(model_path)
    weight = np.zeros((len(texts), len(languages)))
    weight[np.searchsorted(np.array(texts, object), counts["word"]) if len(texts) else [],
           np.searchsorted(languages, counts["lang"]) if len(texts) else []] = counts["count"]
    whole = split_words(pa.array(texts, pa.string()))
    taught = np.flatnonzero(whole.ends - whole.starts <= LONGEST_TAUGHT)
    chance = np.ones((len(vocabulary.hashes) + 1, len(languages))) / len(vocabulary.hashes)
    grown = SCALE ** np.append(0, vocabulary.sizes)[:, None]
    groups = [(weight[taught[at]], words.shape[1], vocabulary.find(words))
              for at, words in _by_length(whole.data, whole.starts[taught], whole.ends[taught])]
    for _ in range(rounds):
        scaled = chance * grown
        scaled[0] = 0
        used = np.full(chance.shape, 0.01)
        for times, n, places in groups:
            before, after = _sums(places, scaled, n), _sums(places, scaled, n, backward=True)
            share = times / before[n]
            for size, found, met in places:
                for a in np.flatnonzero(met).tolist():
                    here = before[a] * scaled[found[:, a]] * after[a + size] * share
                    for k in range(len(languages)):
                        used[:, k] += np.bincount(found[:, a], here[:, k], len(used))
        used[0] = 0
        chance = used / used.sum(0)
    return LanguageModel(vocabulary, languages, chance * grown)


def _predict(model: LanguageModel):
    names = np.array([*model.languages, "und"], object)

    def run(batches):
        for batch in pieces(batches, "text"):
            texts = batch["text"]
            words = split_words(texts)
            _, one, which = np.unique(words.hashes(lower=True), return_index=True, return_inverse=True)
            scores = model.word_scores(words.data, words.starts[one], words.ends[one])
            letters = pa.compute.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
            best, score = np.full(len(batch), len(model.languages)), np.zeros(len(batch))
            if model.languages:
                text_of = words.owners()
                total = np.stack([np.bincount(text_of, s[which], len(batch)) for s in scores.T], 1)
                best = np.where(letters, total.argmax(1), best)
                score = np.where(letters, 1 / np.exp(total - total.max(1, keepdims=True)).sum(1), 0.0)
            yield pa.RecordBatch.from_arrays([batch["_id"], pa.array(names[best], pa.string()), pa.array(score)],
                                             names=["_id", "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: its id, lang_pred and score, the probability of that
    language if all are equally likely beforehand.

    A text that is null, empty or has no letter is ``und`` with score 0. Equally
    probable languages resolve to the first by name. Rows that share an id, or
    have none, are documents of their own. Only the text counts.
    """
    columns = StructType().add("_id", docs.schema[id_col].dataType).add("lang_pred", "string").add("score", "double")
    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).mapInArrow(_predict(model), columns)
            .withColumnRenamed("_id", id_col))
