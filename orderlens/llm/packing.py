"""Packing of documents into fixed-length training sequences.

Documents are cut into pieces of a full sequence and one shorter tail. How many
tails of each length there are is a cutting-stock problem: a linear program
chooses how often to use each pattern of lengths, and a knapsack over the
program's prices finds the patterns worth adding. The rounded patterns are then
dealt to the pieces by their rank within their length, all in parallel. Only the
histogram of lengths, one number for each class, comes to the driver.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.rows import materialise
from orderlens.llm.tokens import Tokens
from orderlens.llm.words import pieces
from orderlens.operators.rank import global_rank

PIECES = "_row long, start long, length long, ids_crc32 long, doc_tokens long"  # after the document's id


def _cut(ranks_path: str, size: int, end_id: int):
    def run(batches):
        tokens = Tokens(ranks_path)
        for batch in pieces(batches, "text"):
            ids, bounds = tokens.encode(batch["text"])
            bounds = bounds + np.arange(len(bounds))
            ids = np.insert(ids, (bounds[1:] - np.arange(1, len(bounds))), end_id).astype("<u4")
            counts = np.diff(bounds)
            cuts = -(-counts // size)
            owner = np.repeat(np.arange(len(counts)), cuts)
            start = (np.arange(len(owner)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * size
            length = np.minimum(counts[owner] - start, size)
            at, data = (bounds[owner] + start) * 4, memoryview(ids.view(np.uint8))
            crc = [zlib.crc32(data[a:b]) for a, b in zip(at.tolist(), (at + length * 4).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["_id"].take(pa.array(owner)), batch["_row"].take(pa.array(owner)), pa.array(start), pa.array(length), pa.array(crc, pa.int64()),
                 pa.array(counts[owner])], names=["_id", "_row", "start", "length", "ids_crc32", "doc_tokens"])
    return run


def _best_pattern(price: np.ndarray, widths: np.ndarray, capacity: int) -> np.ndarray:
    """The pattern of ``widths`` (ascending) within ``capacity`` worth most."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for c, fits in enumerate(np.searchsorted(widths, np.arange(capacity + 1), "right")):
        if fits:
            worth = price[:fits] + value[c - widths[:fits]]
            best = worth.argmax()
            if worth[best] > value[c - 1]:
                value[c], choice[c] = worth[best], best
            else:
                value[c] = value[c - 1]
    pattern, c = np.zeros(len(widths), np.int64), capacity
    while c > 0:
        if choice[c] < 0:
            c -= 1
        else:
            pattern[choice[c]] += 1
            c -= widths[choice[c]]
    return pattern


def cutting_patterns(widths: np.ndarray, demand: np.ndarray, capacity: int,
                     gap: float = 1e-3) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that they hold ``demand`` pieces of
    each width exactly. Columns are added until the program is within ``gap`` of
    its lower bound; rounding leaves a remainder that is filled first-fit."""
    n = len(widths)
    patterns = np.diag(capacity // widths)
    inverse, used = np.diag(1.0 / (capacity // widths)), demand / (capacity // widths)
    while n:
        price = inverse.sum(0)
        new = _best_pattern(price, widths, capacity)
        worth = price @ new
        if worth <= 1 + gap:
            break
        step = inverse @ new
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = ratio.argmin()
        used = used - ratio[out] * step
        used[out] = ratio[out]
        row = inverse[out] / step[out]
        inverse = inverse - np.outer(step, row)
        inverse[out] = row
        patterns[:, out] = new
    times = np.floor(np.maximum(used, 0) + 1e-9).astype(np.int64)
    left = demand - patterns @ times
    while (left < 0).any():  # rounding errors must not promise pieces that aren't there
        worst = np.flatnonzero((patterns[left < 0].sum(0) > 0) & (times > 0))[0]
        times[worst] -= 1
        left = demand - patterns @ times
    result = [(patterns[:, i], int(times[i])) for i in range(n) if times[i]]
    while left.any():
        pattern, room = np.zeros(n, np.int64), capacity
        for i in np.argsort(-widths):
            pattern[i] = min(left[i], room // widths[i])
            room -= pattern[i] * widths[i]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        result.append((pattern, times))
        left = left - pattern * times
    return result


def _dealt(widths: np.ndarray, demand: np.ndarray, patterns: list[tuple[np.ndarray, int]]):
    """Give each piece, by its rank among all, a sequence."""
    before, first = np.append(0, np.cumsum(demand)), np.append(0, np.cumsum([t for _, t in patterns]))
    plan = []
    for i in range(len(widths)):
        mine = [(p, pattern[i]) for p, (pattern, _) in enumerate(patterns) if pattern[i]]
        held = np.cumsum([0] + [k * patterns[p][1] for p, k in mine])
        plan.append((held, np.array([first[p] for p, _ in mine]), np.array([k for _, k in mine])))

    def run(batches):
        for batch in batches:
            rank = batch["rank"].to_numpy() - 1
            width = np.searchsorted(before, rank, "right") - 1
            sequence = np.empty(len(rank), np.int64)
            for i in np.unique(width):
                at = np.flatnonzero(width == i)
                held, start, each = plan[i]
                r = rank[at] - before[i]
                p = np.searchsorted(held, r, "right") - 1
                sequence[at] = start[p] + (r - held[p]) // each[p]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence)],
                                             names=[*batch.schema.names[:-1], "sequence_id"])
    return run


def pack_documents(docs: DataFrame, ranks_path: str, size: int = 1024, grain: int = 8, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: its id, start, length, ids_crc32 (of the
    ids as little-endian 32-bit numbers), doc_tokens, sequence_id and offset.

    ``end_id`` ends each document, so a null or empty text is one piece of one
    id. Lengths are planned in steps of ``grain`` ids, which bounds the program
    by size / grain classes. Rows that share an id, or have none, are documents
    of their own. Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    columns = f"_id {kind}, {PIECES}"
    rows = docs.select(F.col(id_col).alias("_id"), F.monotonically_increasing_id().alias("_row"), F.col(text_col).alias("text"))
    cut = materialise(rows.mapInArrow(_cut(ranks_path, size, end_id), columns)
                      .withColumn("width", F.ceil(F.col("length") / grain)))
    histogram = sorted((r["width"], r["count"]) for r in cut.groupBy("width").count().collect())
    widths, demand = (np.array(x, np.int64) for x in (zip(*histogram) if histogram else ((), ())))
    patterns = cutting_patterns(widths, demand, size // grain)
    ranked = global_rank(cut.withColumn("piece", F.struct("_id", "_row", "start")), "width", "piece")
    dealt = ranked.select("_id", *[c.split()[0] for c in PIECES.split(", ")], F.col("rank").cast("long"))
    dealt = dealt.mapInArrow(_dealt(widths, demand, patterns), f"{columns}, sequence_id long")
    within = Window.partitionBy("sequence_id").orderBy("_row", "start")
    return (dealt.withColumn("offset", F.sum("length").over(within) - F.col("length"))
            .withColumnRenamed("_id", id_col).drop("_row"))
