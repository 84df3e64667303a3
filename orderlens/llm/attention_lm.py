"""Likelihood of texts by word counts and by a causal attention model.

The counts cover all words of all training documents. Tasks know those of frequent
words; rarer ones get theirs by a join, as rows that are few and have no hot keys.
The attention model reads words as the means of their subwords'
vectors; a causal self-attention over the words before gives the chances of some
classes. Some documents give the classes a start. Then every training document
tells which classes its words belong to and how they are spelled, which Spark sums,
and tasks go on training the attention on their own documents; their weights are
averaged. So what the model learns from grows with the corpus.
Any word can also be spelled: each class has probabilities for first and following
subwords, and a table of pairs tells which subwords follow each other, so words
never seen before have a probability too.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.rows import materialise, with_row_id
from orderlens.llm.tokens import Tokens
from orderlens.llm.words import Words, pieces, split_words
from orderlens.session import checkpoint_dir

FREQUENT = 2e-7  # of all words that one makes up if every task knows its count; so 5 million words at most
DISCOUNT = 0.6  # of each word's count
CONTEXT, STRIDE = 32, 16  # words in a window, and how far windows are apart
WIDE = 16  # classes, and numbers in a vector
SHARE = 1e-6  # of all words (or pairs of subwords) that one has to make up for chances of its own
PIECE = 4 << 20  # bytes of text at once; a word is encoded once for all its places there
AT_ONCE = 1 << 14  # words, or windows of them, whose chances in all classes are laid out at once
TASK_BYTES = 1 << 28  # of text that one task learns from; each sends tables of some MB
WEIGHTS = ("vectors", "query", "key", "value", "distance", "own", "seen", "bias")  # that training moves


@dataclass
class Counts:
    """The number of a corpus's words, that of distinct ones, and the counts of frequent ones."""

    total: int
    distinct: int
    words: np.ndarray  # hashes, ascending
    counts: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The count of each word, 0 if it isn't frequent."""
        at, found = _found(self.words, hashes)
        out = np.zeros(len(hashes), np.int64)
        out[found] = self.counts[at[found]]
        return out

    def classed(self) -> tuple[np.ndarray, np.ndarray]:
        """The words that get chances of their own in each class, and their counts."""
        often = self.counts >= SHARE * self.total
        return self.words[often], self.counts[often]


def _count_words(batches):
    """The distinct words of a task's documents and how often they stand there."""
    words, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    rows = lambda: pa.RecordBatch.from_arrays([pa.array(words[0].view(np.int64)), pa.array(counts[0])], names=["word", "n"])
    for batch in pieces(batches, "text", PIECE):
        for known, new in zip((words, counts), np.unique(split_words(batch["text"]).hashes(lower=True), return_counts=True)):
            known.append(new)
        if len(words) > 8:
            words[:], counts[:] = ([x] for x in _summed(words, counts))
            if len(words[0]) > 1 << 22:
                yield rows()
                words[0], counts[0] = words[0][:0], counts[0][:0]
    words[:], counts[:] = ([x] for x in _summed(words, counts))
    yield rows()


@dataclass
class AttentionModel:
    """Weights of the model. ``first`` and ``later`` hold a log probability for
    each subword and class, for words that are spelled.
    ``stops`` and ``goes_on`` tell whether a word ends after a subword."""

    vectors: np.ndarray  # a row for each subword, and one for the start of a text
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    distance: np.ndarray  # what attention gains by the distance between words
    own: np.ndarray  # the present word's say on the classes
    seen: np.ndarray  # that of what attention gathers
    bias: np.ndarray
    first: np.ndarray
    later: np.ndarray
    stops: np.ndarray
    goes_on: np.ndarray
    pairs: np.ndarray  # subwords that follow each other within words, as one number, ascending
    follows: np.ndarray  # log probability of the pair's second after its first
    single: np.ndarray  # log probability that the class decides on what follows a subword
    known: np.ndarray  # hashes of words with chances of their own, ascending
    usual: np.ndarray  # their log probabilities in each class
    other: np.ndarray  # what the log of another word's count gains in each class
    end: np.ndarray  # that of the end of a text
    rare: float  # log probability that a word is spelled instead

    def attend(self, x: np.ndarray, valid: np.ndarray, last: int) -> tuple[np.ndarray, ...]:
        """Logits of the classes after each of the ``last`` words of windows ``x``."""
        n = x.shape[1]
        q, k, v = x[:, n - last:] @ self.query, x @ self.key, x @ self.value
        gap = np.arange(n - last, n)[:, None] - np.arange(n)[None, :]
        score = q @ k.transpose(0, 2, 1)
        score += np.where(gap >= 0, self.distance[np.maximum(gap, 0)], np.float32(-1e9))
        score += np.where(valid, np.float32(0), np.float32(-1e9))[:, None, :]
        score -= score.max(2, keepdims=True)
        np.exp(score, out=score)
        score /= score.sum(2, keepdims=True)
        gathered = score @ v
        return x[:, n - last:] @ self.own + gathered @ self.seen + self.bias, q, k, v, score, gathered


def _word_means(ids: np.ndarray, bounds: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of each word's subwords; every word has one at least."""
    if len(bounds) < 2:
        return np.empty((0, vectors.shape[1]), np.float32)
    return np.add.reduceat(vectors[ids], bounds[:-1], 0) / np.diff(bounds)[:, None].astype(np.float32)


def _pairs(ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The subwords ``at`` some places and those before them, as one number."""
    return ids[at - 1].astype(np.int64) << 32 | ids[at].astype(np.int64)


def _found(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash stands among the ``known`` ones, and whether it is there."""
    at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    return at, known[at] == hashes if len(known) else np.zeros(len(hashes), bool)


def _word_chances(hashes: np.ndarray, counts: np.ndarray, ids: np.ndarray, bounds: np.ndarray, model: AttentionModel) -> np.ndarray:
    """Log probability of each word in each class: as a whole, if the corpus
    counts it, or spelled."""
    if len(bounds) < 2:
        return np.empty((0, model.first.shape[1]))
    if len(hashes) > AT_ONCE:
        runs = [slice(lo, min(lo + AT_ONCE, len(hashes))) for lo in range(0, len(hashes), AT_ONCE)]
        return np.concatenate([_word_chances(hashes[run], counts[run], ids[bounds[run.start]:bounds[run.stop]],
                                             bounds[run.start:run.stop + 1] - bounds[run.start], model) for run in runs])
    head = np.zeros(len(ids), bool)
    head[bounds[:-1]] = True
    f32 = lambda table: table.astype(np.float32)
    part, inner = model.first[ids], np.flatnonzero(~head)
    inside = model.later[ids[inner]] + f32(model.single)[ids[inner - 1], None]
    pair = _pairs(ids, inner)
    at, met = _found(model.pairs, pair)
    inside[met] = np.logaddexp(inside[met], f32(model.follows)[at[met], None])
    part[inner] = inside
    end = np.zeros(len(ids), bool)
    end[bounds[1:] - 1] = True
    part += np.where(end, f32(model.stops)[ids], f32(model.goes_on)[ids])[:, None]
    out = model.rare + np.add.reduceat(part, bounds[:-1], 0)
    at, found = _found(model.known, hashes)
    out[found] = np.logaddexp(out[found], model.usual[at[found]])
    others = ~found & (counts > 0)
    out[others] = np.logaddexp(out[others], np.log(counts[others] - DISCOUNT)[:, None] + model.other)
    return out


def _sequences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """What the model reads (-2 starts a text, others are words) and what comes
    next (-1 ends a text), for all texts in a row."""
    texts = len(words.bounds) - 1
    every = np.arange(len(words.starts))
    return np.insert(every, words.bounds[:-1], np.full(texts, -2)), np.insert(every, words.bounds[1:], np.full(texts, -1))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def _set_words(model: AttentionModel, known: np.ndarray, counts: np.ndarray, of_kind: np.ndarray, shares: np.ndarray,
               last: np.ndarray, total: int, distinct: int) -> None:
    """Chances of whole words in each class. ``of_kind`` tells how often each class
    has each known word, ``shares`` and ``last`` how often it has any word or end, and an end."""
    even = (shares + 1) / (shares.sum() + len(shares))
    left = counts - DISCOUNT  # what is taken off makes room for words never seen
    # Each word's count is divided as its places are, or as all words where there are none.
    usual = 5 * even + of_kind
    usual *= (left / usual.sum(1))[:, None]
    others = max(total - DISCOUNT * distinct - left.sum(), 0) * even
    last = (last + 1e-3) * max(total, 1) / max(shares.sum() - last.sum(), 1)  # on the corpus's scale
    every = np.log((usual.sum(0) + others + last) / (1 - np.exp(model.rare)))
    model.known, model.usual = known, np.log(usual) - every
    model.other, model.end = np.log(even) - every, np.log(last) - every


def _set_spelling(model: AttentionModel, first: np.ndarray, later: np.ndarray, ends: np.ndarray, pairs: np.ndarray, met: np.ndarray) -> None:
    """Chances of subwords. ``first`` and ``later`` tell how often each class begins or
    goes on with each subword, ``ends`` how often it ends a word, ``met`` how often pairs do occur."""
    whole = first.sum(1) + later.sum(1)
    usual_end = (ends.sum() + 1) / (whole.sum() + 2)
    stop = (ends + usual_end) / (whole + 1)
    usual = np.append(whole, 0) / max(whole.sum(), 1) + 1 / len(whole)
    for times, out in ((first, model.first), (later, model.later)):
        out[...] = np.log((np.append(times, np.zeros((1, WIDE)), 0) + usual[:, None]) / (times.sum(0) + usual.sum()))
    before = pairs >> 32
    room = np.maximum(whole - ends, 0) + np.bincount(before, minlength=len(whole)) + 1e-9
    follows = met / room[before]
    model.stops, model.goes_on, model.pairs, model.follows = np.log(stop), np.log(1 - stop), pairs, np.log(follows)
    model.single = np.log(np.maximum(1 - np.bincount(before, follows, len(whole)), 1e-9))


def _spelled(say: np.ndarray, ids: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """What _set_spelling needs, of words that count as ``say`` tells for each class."""
    owner, head = np.repeat(np.arange(len(say)), np.diff(bounds)), np.zeros(len(ids), bool)
    head[bounds[:-1]] = True
    by_class = np.ascontiguousarray(say.T)
    first, later = (np.stack([np.bincount(ids[at], of[owner[at]], n) for of in by_class], 1) for at in (head, ~head))
    inner, whole = np.flatnonzero(~head), say.sum(1)
    pairs, pair = np.unique(_pairs(ids, inner), return_inverse=True)
    return first, later, np.bincount(ids[bounds[1:] - 1], whole, n), pairs, np.bincount(pair, whole[owner[inner]], len(pairs))


def _says(counts: np.ndarray) -> np.ndarray:
    """Words never seen are spelled like rare ones, and each word says it once."""
    return np.where(counts > 2, 0.05, 1.0)


class _Training:
    """Adam, moving a model's attention towards the classes that foretell the next word."""

    def __init__(self, model: AttentionModel, rate: float):
        self.model, self.rate, self.steps = model, rate, 0
        self.moments = {name: [np.zeros_like(getattr(model, name)), np.zeros_like(getattr(model, name))] for name in WEIGHTS}

    def step(self, at: np.ndarray, reads: np.ndarray, follows: np.ndarray, chances: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> None:
        """Learn from the windows whose places are ``at``. ``reads`` and ``follows``
        hold the word at each place and the next, by its row of ``chances``."""
        model, read, sizes = self.model, reads[at], np.diff(bounds)
        seen = read[read >= 0]
        each = sizes[seen]
        edges = np.append(0, np.cumsum(each))
        subwords = ids[np.repeat(bounds[seen] - edges[:-1], each) + np.arange(edges[-1])]
        x = np.broadcast_to(model.vectors[-1], (*read.shape, WIDE)).copy()
        x[read >= 0] = _word_means(subwords, edges, model.vectors)
        # What stands before the last start of a text belongs to another text.
        newest = np.maximum.accumulate(np.where(read == -2, np.arange(CONTEXT), 0), 1)[:, -1:]
        valid = np.arange(CONTEXT) >= newest
        logits, q, k, v, weight, gathered = model.attend(x, valid, CONTEXT)
        now = _softmax(logits)
        error = ((now - _softmax(np.log(now + 1e-9) + chances[follows[at]])) * valid[..., None] / valid.sum()).astype(np.float32)
        d_gathered = error @ model.seen.T
        d_weight = d_gathered @ v.transpose(0, 2, 1)
        d_score = weight * (d_weight - (d_weight * weight).sum(2, keepdims=True))
        dq, dk, dv = d_score @ k, d_score.transpose(0, 2, 1) @ q, weight.transpose(0, 2, 1) @ d_gathered
        dx = error @ model.own.T + dq @ model.query.T + dk @ model.key.T + dv @ model.value.T
        flat = lambda a: a.reshape(-1, a.shape[-1])
        gap = np.arange(CONTEXT)[:, None] - np.arange(CONTEXT)[None, :]
        d_vectors = np.zeros_like(model.vectors)
        order, slopes = np.argsort(subwords, kind="stable"), np.repeat(dx[read >= 0] / each[:, None], each, 0)
        edge = np.flatnonzero(np.diff(subwords[order], prepend=-1))
        if len(edge):
            d_vectors[subwords[order][edge]] = np.add.reduceat(slopes[order], edge, 0)
        d_vectors[-1] = dx[read == -2].sum(0)
        slopes = {"vectors": d_vectors, "query": flat(x).T @ flat(dq), "key": flat(x).T @ flat(dk), "value": flat(x).T @ flat(dv),
                  "distance": np.bincount(gap[gap >= 0], d_score.sum(0)[gap >= 0], CONTEXT), "own": flat(x).T @ flat(error),
                  "seen": flat(gathered).T @ flat(error), "bias": flat(error).sum(0)}
        self.steps += 1
        for name, slope in slopes.items():
            m, s = self.moments[name]
            m += 0.1 * (slope - m)
            s += 0.01 * (slope * slope - s)
            getattr(model, name)[...] -= self.rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(s / (1 - 0.99**self.steps)) + 1e-8)


def start_model(texts: list[str], tokens: Tokens, corpus: Counts, steps: int = 300, batch: int = 64, seed: int = 0) -> AttentionModel:
    """A first model from some texts of a corpus. Classes begin as groups of similar
    windows, from which each class gets its chances of words and subwords."""
    total, distinct = corpus.total, corpus.distinct
    rng = np.random.default_rng(seed)
    n = len(tokens.sizes)
    words = split_words(pa.array(texts, pa.string()))
    kinds, one, which, here = np.unique(words.hashes(lower=True), return_index=True, return_inverse=True, return_counts=True)
    ids, bounds = tokens.encode_words(words, one)
    reads, follows = _sequences(words)
    reads, follows = np.where(reads >= 0, np.append(which, (0, 0))[reads], reads), np.where(follows >= 0, np.append(which, (0, 0))[follows], len(kinds))
    f32 = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    counts = np.maximum(corpus.of(kinds), here)
    none, table = np.zeros(0), lambda: np.empty((n + 1, WIDE), np.float32)
    model = AttentionModel(
        (rng.standard_normal((n + 1, WIDE)) * 0.5).astype(np.float32), f32(WIDE, WIDE), f32(WIDE, WIDE), f32(WIDE, WIDE),
        np.zeros(CONTEXT, np.float32), f32(WIDE, WIDE), f32(WIDE, WIDE), np.zeros(WIDE, np.float32),
        table(), table(), none, none, none, none, none, none, none, none, none, np.log((DISCOUNT * distinct + 1) / (total + 2)))

    def chances_by(share: np.ndarray) -> np.ndarray:
        """Chances of each word and of an end, from each class's share of what follows at each place."""
        of_kind = np.stack([np.bincount(follows, of, len(kinds) + 1) for of in share.T], 1).astype(np.float64)
        _set_words(model, kinds, counts, of_kind[:-1], share.sum(0), of_kind[-1], total, distinct)
        say = of_kind[:-1] * (_says(counts) / of_kind[:-1].sum(1))[:, None]
        _set_spelling(model, *_spelled(say, ids, bounds, n))
        return np.concatenate([_word_chances(kinds, counts, ids, bounds, model), model.end[None, :]])

    group = np.arange(len(follows)) // CONTEXT
    share = np.repeat(rng.dirichlet(np.full(WIDE, 0.3), group[-1] + 1 if len(group) else 0), CONTEXT, 0)[:len(follows)]
    for _ in range(12 if len(follows) else 0):
        chances = chances_by(share)[follows]
        share = _softmax(np.stack([np.bincount(group, c) for c in chances.T], 1) / 4)[group]
    chances = chances_by(share)
    if len(follows) > CONTEXT:
        training = _Training(model, 0.02)
        for _ in range(steps):
            training.step(rng.integers(0, len(reads) - CONTEXT, batch)[:, None] + np.arange(CONTEXT), reads, follows, chances, ids, bounds)
    return model


def _summed(keys: list[np.ndarray], rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key with the sum of its rows."""
    keys, rows = np.concatenate(keys), np.concatenate(rows)
    order = np.argsort(keys, kind="stable")
    edge = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    return keys[order][edge], np.add.reduceat(rows[order], edge, 0) if len(edge) else rows


def _class_counts(follows: np.ndarray, texts: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """How often each class has each word (a row of ``chances``), given the word that
    follows at each place and where each text's places begin. The words of a window vote for its classes."""
    lengths = np.diff(texts)
    windows = -(-lengths // CONTEXT)
    begins = np.repeat(texts[:-1], windows) + (np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)) * CONTEXT
    votes, edges = np.empty((len(begins), WIDE), chances.dtype), np.append(begins, texts[-1])
    for lo in range(0, len(begins), AT_ONCE):
        first, last = edges[lo], edges[min(lo + AT_ONCE, len(begins))]
        votes[lo:lo + AT_ONCE] = np.add.reduceat(chances[follows[first:last]], begins[lo:lo + AT_ONCE] - first, 0)
    window = np.repeat(np.arange(len(begins), dtype=np.int32), np.diff(edges))
    return np.stack([np.bincount(follows, share[window], len(chances)) for share in np.ascontiguousarray(_softmax(votes / 4).T)], 1)


#: What tasks learn: numbers to be summed by part (a name) and key
LESSONS = "part string, key long, sums array<float>"


def _lessons(part: str, keys: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    rows = np.ascontiguousarray(rows if rows.ndim > 1 else rows[:, None], np.float32)
    edges = pa.array(np.arange(len(keys) + 1) * rows.shape[1], pa.int32())
    return pa.RecordBatch.from_arrays([pa.array([part] * len(keys), pa.string()), pa.array(keys.astype(np.int64)),
                                       pa.ListArray.from_arrays(edges, pa.array(rows.ravel()))], names=["part", "key", "sums"])


def _teach(model: AttentionModel, ranks_path: str, corpus: Counts, windows: float, batch_size: int = 256):
    """What a task's documents tell about classes and spelling, and how they move
    the attention, trained on the share ``windows`` of their text."""
    def run(batches):
        tokens, (classed, _) = Tokens(ranks_path), corpus.classed()
        n = len(tokens.sizes)
        training = _Training(replace(model, **{name: getattr(model, name).copy() for name in WEIGHTS}), 0.005)
        first, later, ends, totals = np.zeros((n, WIDE)), np.zeros((n, WIDE)), np.zeros(n), np.zeros((2, WIDE))
        known, pairs, met = np.zeros((len(classed), WIDE)), [np.empty(0, np.int64)], [np.empty(0)]

        def learn(batch: pa.RecordBatch) -> None:
            nonlocal totals
            words = split_words(batch["text"])
            kinds, one, which, here = np.unique(words.hashes(lower=True), return_index=True, return_inverse=True, return_counts=True)
            ids, bounds = tokens.encode_words(words, one)
            counts = np.maximum(corpus.of(kinds), here)  # a rare word's count is the same in all classes and hardly matters
            # The corpus has all of these words, so that they are spelled hardly matters.
            chances = np.log(counts - DISCOUNT)[:, None] + model.other
            at, found = _found(model.known, kinds)
            chances[found] = model.usual[at[found]]
            chances = np.concatenate([chances, model.end[None, :]]).astype(np.float32)
            reads, follows = _sequences(words)
            reads, follows = np.where(reads >= 0, np.append(which, (0, 0))[reads], reads), np.where(follows >= 0, np.append(which, (0, 0))[follows], len(kinds))
            of_kind = _class_counts(follows, words.bounds + np.arange(len(batch) + 1), chances)
            totals += of_kind.sum(0), of_kind[-1]
            of_kind = of_kind[:-1]
            at, found = _found(classed, kinds)
            known[at[found]] += of_kind[found]
            spelled = _spelled(of_kind * (_says(counts) / counts)[:, None], ids, bounds, n)
            for total, part in zip((first, later, ends), spelled):
                total += part
            pairs.append(spelled[3])
            met.append(spelled[4])
            if len(pairs) > 16:
                pairs[:], met[:] = ([x] for x in _summed(pairs, met))
            rng = np.random.default_rng(len(reads))
            for _ in range(int(len(reads) * windows / (batch_size * CONTEXT) + rng.random()) if len(reads) > CONTEXT else 0):
                at = rng.integers(0, len(reads) - CONTEXT, batch_size)[:, None] + np.arange(CONTEXT)
                training.step(at, reads, follows, chances, ids, bounds)

        for batch in pieces(batches, "text", PIECE):
            learn(batch)  # whose arrays are gone when the next piece comes
        tables = {"first": first, "later": later, "ends": ends[:, None], "known": known, "totals": totals, "steps": np.array([[training.steps]])}
        tables |= {name: (getattr(training.model, name) - getattr(model, name)).reshape(-1, WIDE) * training.steps for name in WEIGHTS}
        for part, table in tables.items():
            some = np.flatnonzero(table.any(1))
            yield _lessons(part, some, table[some])
        keys, rows = _summed(pairs, met)
        for lo in range(0, len(keys), 1 << 16):
            yield _lessons("pairs", keys[lo:lo + (1 << 16)], rows[lo:lo + (1 << 16)])
    return run


def train_model(model: AttentionModel, taught: DataFrame, ranks_path: str, corpus: Counts, windows: float = 1 / 16) -> AttentionModel:
    """Go on from ``model`` with all texts of ``taught``. All text tells the chances of words and subwords; the share ``windows`` of it
    trains the attention. Words and pairs of subwords that make up less than a millionth
    share their chances with others, so the tables that go to every task have a bound."""
    sums = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(WIDE)]
    learned = materialise(taught.mapInArrow(_teach(model, ranks_path, corpus, windows), LESSONS).groupBy("part", "key").agg(*sums))
    least = SHARE * (learned.where("part = 'pairs'").agg(F.sum("s0")).first()[0] or 0)
    pairs = learned.where((F.col("part") == "pairs") & (F.col("s0") >= least)).select("key", "s0").toArrow().sort_by("key")
    rest = learned.where("part <> 'pairs'").toArrow()

    def table(part: str, like: np.ndarray) -> np.ndarray:
        mine, out = rest.filter(pa.compute.equal(rest["part"], part)), np.zeros((like.size // WIDE, WIDE))
        out[mine["key"].to_numpy()] = np.stack([mine[f"s{i}"].to_numpy() for i in range(WIDE)], 1)
        return out.reshape(like.shape)

    single = lambda part: rest.filter(pa.compute.equal(rest["part"], part))
    steps = sum(single("steps")["s0"].to_pylist())
    moved = {name: getattr(model, name) + (table(name, getattr(model, name)) / max(steps, 1)).astype(np.float32) for name in WEIGHTS}
    out = replace(model, **moved, first=model.first.copy(), later=model.later.copy())
    ends, (classed, counts) = np.zeros(len(model.first) - 1), corpus.classed()
    shares, last = table("totals", np.empty((2, WIDE)))
    _set_words(out, classed, counts, table("known", np.empty((len(classed), WIDE))), shares, last, corpus.total, corpus.distinct)
    ends[single("ends")["key"].to_numpy()] = single("ends")["s0"].to_numpy()
    _set_spelling(out, table("first", model.first[:-1]), table("later", model.later[:-1]), ends, pairs["key"].to_numpy(), pairs["s0"].to_numpy())
    return out


#: The sums of a document (times: its tokens), or one of its words that isn't frequent (known is null)
PARTS = "_row long, word long, times long, known long, base double, counted float, score double"


def _log_mean(shares: np.ndarray, high: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Log probabilities of words, given the shares of classes, each word's best log
    chance in any class and its chances relative to that."""
    return high + np.log(np.maximum(np.einsum("ij,ij->i", shares, chances), np.float32(1e-37)))


def _score(model: AttentionModel, ranks_path: str, corpus: Counts):
    """The sums of each document without its rarer words, and a row for each of those with
    its log probability if it is spelled and if it counts as one word of the corpus."""
    def scored_piece(tokens: Tokens, batch: pa.RecordBatch):
        words, rows = split_words(batch["text"]), batch["_row"].to_numpy()
        kinds, one, which = np.unique(words.hashes(lower=True), return_index=True, return_inverse=True)
        ids, bounds = tokens.encode_words(words, one)
        counts = corpus.of(kinds)
        means = np.concatenate([_word_means(ids, bounds, model.vectors), model.vectors[-1:]])
        chances = np.concatenate([_word_chances(kinds, counts, ids, bounds, model), model.end[None, :]])
        high, other = chances.max(1), model.other.max()
        chances -= high[:, None]
        chances, others = np.exp(chances, out=chances).astype(np.float32), np.exp(model.other - other).astype(np.float32)
        reads, follows = _sequences(words)
        reads, follows = (np.where(x >= 0, np.append(which, (0, 0))[x], len(one)) for x in (reads, follows))
        rare = np.append(counts == 0, False)[follows]
        begins = words.bounds[:-1] + np.arange(len(batch))  # one place more for each text
        lengths = words.counts + 1
        windows = -(-lengths // STRIDE)
        text = np.repeat(np.arange(len(batch)), windows)
        at = (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)) * STRIDE
        spelled, counted = np.zeros(len(follows)), np.zeros(len(follows))
        for lo in range(0, len(text), 4096):
            mine = text[lo:lo + 4096]
            place = at[lo:lo + 4096, None] + np.arange(STRIDE - CONTEXT, STRIDE)
            valid = (place >= 0) & (place < lengths[mine][:, None])
            place = np.where(valid, place + begins[mine][:, None], 0)
            valid_now = valid[:, -STRIDE:]
            shares, scored = _softmax(model.attend(means[reads[place]], valid, STRIDE)[0][valid_now]), place[:, -STRIDE:][valid_now]
            word = follows[scored]
            spelled[scored] = _log_mean(shares, high[word], chances[word])
            some = rare[scored]
            counted[scored[some]] = other + np.log(shares[some] @ others)
        owners = np.repeat(np.arange(len(batch)), lengths)
        usual, of = ~rare, np.append(counts, 0)[follows]
        word = follows < len(one)
        sums = [np.bincount(owners, x, len(batch)) for x in (usual & word, np.log10(of + 1), np.where(usual, spelled, 0))]
        yield pa.RecordBatch.from_arrays([
            batch["_row"], batch["_row"], pa.array(lengths, pa.int64()), pa.array(sums[0].astype(np.int64)), pa.array(sums[1], pa.float64()),
            pa.nulls(len(batch), pa.float32()), pa.array(sums[2], pa.float64())], names=PARTS.split()[::2])
        places = np.flatnonzero(rare)
        pair, entry, times = np.unique(owners[places] * (len(one) + 1) + follows[places], return_inverse=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([
            pa.array(rows[pair // (len(one) + 1)]), pa.array(kinds[pair % (len(one) + 1)].view(np.int64)), pa.array(times, pa.int64()),
            pa.nulls(len(pair), pa.int64()), pa.nulls(len(pair), pa.float64()),
            pa.array(np.bincount(entry, counted[places], len(pair)).astype(np.float32)),
            pa.array(np.bincount(entry, spelled[places], len(pair)).astype(np.float64))], names=PARTS.split()[::2])

    def run(batches):
        tokens = Tokens(ranks_path)
        for batch in pieces(batches, "text", PIECE):
            yield from scored_piece(tokens, batch)  # whose arrays are gone when the next piece comes
    return run


def _with_rare_words(parts: DataFrame, counts: DataFrame) -> DataFrame:
    """Sums of each document, given the parts of its score and the corpus counts of words.
    A word that the corpus counts can come as a whole or spelled; its places in one text share a mean."""
    word, n, times = F.col("known").isNull(), F.coalesce("n", F.lit(0)), F.col("times")
    whole, spelled = F.col("counted") / times + F.ln(n - DISCOUNT), F.col("score") / times
    either = F.greatest(whole, spelled) + F.log1p(F.exp(-F.abs(whole - spelled)))
    return parts.join(counts, "word", "left").groupBy("_row").agg(
        F.sum(F.when(~word, times)).alias("n_tokens"),
        F.sum(F.when(word, F.when(n > 0, times).otherwise(0)).otherwise(F.col("known"))).alias("known"),
        F.sum(F.when(word, times * F.log10(n + 1)).otherwise(F.col("base"))).alias("total"),
        (F.sum(F.when(word & (n > 0), times * either).otherwise(F.col("score"))) / float(np.log(10))).alias("score"))


def score_texts(docs: DataFrame, ranks_path: str, sample: int = 1000, sample_bytes: int = 16 << 20, id_col: str = "doc_id", text_col: str = "text",
                held_out_col: str = "held_out", frequent: float = FREQUENT) -> DataFrame:
    """One row per document: its id, held_out, n_tokens (words and one end),
    n_known (those that training documents hold), train_tokens, base_score and
    score, the log10 probabilities by counts and by the model.

    Documents with ``held_out_col`` teach neither. Counts and model learn from all
    others. Only the start of the model comes from at most ``sample`` of them with
    ``sample_bytes`` of text, those whose ids have the smallest hashes. Words that make up the
    share ``frequent`` of the corpus are counted in every task's memory, others by a join. A null
    text counts as empty and null as not held
    out. Rows that share an id, or have none, are documents of their own. Other
    columns are ignored.
    """
    keyed = with_row_id(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"),
                                    F.coalesce(held_out_col, F.lit(False)).alias("held_out")), "_id")
    teaching = keyed.where("NOT held_out")
    counts = _written(teaching.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = counts.where(F.col("n") >= frequent * words).toArrow()
    hashes = known["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    corpus = Counts(words, distinct, hashes[order], known["n"].to_numpy()[order])

    chosen, room = [], sample_bytes
    for row, size in teaching.select("_row", F.coalesce(F.octet_length("text"), F.lit(0))).orderBy(F.xxhash64("_row"), "_row").limit(sample).collect():
        if size <= room:
            chosen.append(row)
            room -= size
    texts = [r["text"] for r in teaching.where(F.col("_row").isin(chosen)).orderBy("_row").select("text").collect()]
    model = start_model(texts, Tokens(ranks_path), corpus)
    if words:
        size = teaching.agg(F.sum(F.octet_length("text"))).first()[0]
        tasks = max(docs.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)
        model = train_model(model, teaching.select("text").coalesce(tasks), ranks_path, corpus)
    scores = _with_rare_words(keyed.select("_row", "text").mapInArrow(_score(model, ranks_path, corpus), PARTS), counts)

    ends = teaching.count()  # each training text's end is a token as well
    train, kinds = words + ends, distinct + (ends > 0)
    base = (F.col("total") + F.log10(F.lit(float(ends + 1)))
            - F.col("n_tokens") * F.log10(F.lit(float(train + kinds + 1))))
    return (keyed.select("_row", "_id", "held_out").join(scores, "_row")
            .select(F.col("_id").alias(id_col), "held_out", "n_tokens",
                    (F.col("known") + int(ends > 0)).cast("long").alias("n_known"),
                    F.lit(train).cast("long").alias("train_tokens"), base.alias("base_score"), "score"))


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared checkpoint folder, where it takes less room than a checkpoint."""
    path = f"{checkpoint_dir(df.sparkSession)}/words-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
