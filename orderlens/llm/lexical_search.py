"""Ranked search of documents by the terms of short items, as matrix products.

Each distinct term of the items is a column. A tile of documents is a dense matrix
of how much each term tells about each document, a tile of items one of term weights,
and their product holds all scores of the tiles. Both hold whole numbers, and a
product sums so few of them at once that every partial sum stays below 2**53, where
64-bit floats are exact. Each tile's best documents, ties included, go on to Spark,
which ranks them per item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.rows import materialise, with_row_id
from orderlens.llm.words import Words, pieces, split_words, text_bytes

DOCS, ITEMS, TERMS = 1024, 64, 1024  # rows and columns of a tile
MOST = 10**6  # no term tells more about a document than this
BLOCK = 1 << 20  # terms of the items that are searched for together

#: ASCII letters and digits and all other characters form terms; A-Z count as a-z.
_TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                        for b in range(256)], np.uint8)


def split_terms(texts: pa.Array) -> Words:
    """The terms of each text; null has none."""
    data, offsets = text_bytes(texts)
    return split_words(pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_TERM_BYTES[data])]))


def _blocks(items: DataFrame) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Items with about BLOCK terms at a time: their ids, and the item and the hash
    of each of their distinct terms."""
    names, owners, hashes, size = [], [], [], 0
    for row in items.toLocalIterator():
        terms = np.unique(split_terms(pa.array([row["text"]], pa.string())).hashes())
        owners.append(np.full(len(terms), len(names)))
        hashes.append(terms)
        names.append(row["item"])
        size += len(terms) + 1
        if size >= BLOCK:
            yield names, np.concatenate(owners), np.concatenate(hashes)
            names, owners, hashes, size = [], [], [], 0
    if names:
        yield names, np.concatenate(owners), np.concatenate(hashes)


def _find_terms(vocabulary: np.ndarray):
    """Each document's number of terms, and how often it has those of the vocabulary."""
    def run(batches):
        for batch in pieces(batches, "text"):
            words = split_terms(batch["text"])
            hashes, owners = words.hashes(), words.owners()
            at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
            met = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
            found, times = np.unique(owners[met] * len(vocabulary) + at[met], return_counts=True)
            owner, term = np.divmod(found, max(len(vocabulary), 1))
            bounds = pa.array(np.searchsorted(owner, np.arange(len(batch) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in (term, times)]
            yield pa.RecordBatch.from_arrays([batch["_id"], batch["_row"], pa.array(words.counts, pa.int64()), *lists],
                                             names=["_id", "_row", "n", "terms", "times"])
    return run


def _count_holders(size: int):
    """How many documents of a task hold each term."""
    def run(batches):
        holders = np.zeros(size, np.int64)
        for batch in batches:
            holders += np.bincount(batch["terms"].flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(holders[held])], names=["term", "holders"])
    return run


def best_of_tile(scores: np.ndarray, order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest scores above 0 in each column; of equal
    ones, those with the smallest ``order``."""
    least = np.partition(scores, len(scores) - k, 0)[len(scores) - k] if len(scores) > k else np.zeros(scores.shape[1])
    row, column = np.nonzero((scores >= least) & (scores > 0))
    by = np.lexsort((order[row], -scores[row, column], column))
    row, column = row[by], column[by]
    place = np.arange(len(column)) - np.searchsorted(column, column)
    return row[place < k], column[place < k]


def _tiles(owners: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_items: int):
    """Per tile of items: the first one, the terms that they hold, and the matrix of
    weights (term, item)."""
    for first in range(0, n_items, ITEMS):
        mine = (owners >= first) & (owners < first + ITEMS)
        held, column = np.unique(terms[mine], return_inverse=True)
        matrix = np.zeros((len(held), min(ITEMS, n_items - first)))
        matrix[column, owners[mine] - first] = weights[terms[mine]]
        yield first, held, matrix


def _score(tiles: list, size: int, names: pa.Array, documents: int, words: int, k: int):
    def run(batches):
        for whole in batches:
            for lo in range(0, len(whole), DOCS):
                batch = whole.slice(lo, DOCS)
                n, order = batch["n"].to_numpy(), batch["_row"].to_numpy()
                owner = np.repeat(np.arange(len(batch)), pa.compute.list_value_length(batch["terms"]).to_numpy())
                term, times = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                length = 100 - 90 + 90 * n * documents // max(words, 1)
                tells = MOST * 1000 * times // (1000 * times + 8 * length[owner])
                for first, held, weights in tiles:
                    column = np.full(size, -1)
                    column[held] = np.arange(len(held))
                    column = column[term]
                    scores = np.zeros((len(batch), weights.shape[1]), np.int64)
                    for a in range(0, len(held), TERMS):
                        mine = (column >= a) & (column < a + TERMS)
                        tile = np.zeros((len(batch), min(TERMS, len(held) - a)))
                        tile[owner[mine], column[mine] - a] = tells[mine]
                        scores += (tile @ weights[a:a + TERMS]).astype(np.int64)
                    doc, item = best_of_tile(scores, order, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(first + item), names.take(pa.array(first + item)), batch["_row"].take(pa.array(doc)),
                         batch["_id"].take(pa.array(doc)), pa.array(scores[doc, item])],
                        names=["_item", "item", "_row", "_id", "score"])
    return run


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of each item: item id, rank (from 1), document id and
    score, which is above 0; equal scores rank by ascending document id.

    A term weighs more the fewer documents hold it, and tells more about a document
    the more often it stands there and the shorter the document is. Items are taken in
    blocks of bounded size, each against all documents. A null or empty text
    has no terms: such an item finds nothing, and such a document isn't found. Rows that
    share an id, or have none, are items and documents of their own. Other columns are
    ignored. Terms are known by 64-bit hashes.
    """
    spark = docs.sparkSession
    kind, item_kind = (d.schema[c].dataType for d, c in ((docs, id_col), (items, item_col)))
    columns = f"_id {kind.simpleString()}, _row long"
    keyed = with_row_id(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")), "_id")
    found = spark.createDataFrame([], f"item {item_kind.simpleString()}, rank int, _id {kind.simpleString()}, score long")
    for names, owners, hashes in _blocks(items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))):
        vocabulary, terms = np.unique(hashes, return_inverse=True)
        size = len(vocabulary)
        held = materialise(keyed.select("_id", "_row", "text").mapInArrow(
            _find_terms(vocabulary), f"{columns}, n long, terms array<int>, times array<int>"))
        documents, words = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        counts = held.select("terms").mapInArrow(_count_holders(size), "term long, holders long").groupBy("term").sum("holders")
        holders = np.zeros(size, np.int64)
        for term, count in counts.collect():  # a number for each term of the block
            holders[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in holders.tolist()], np.float64)
        if size and weights.max() * MOST * TERMS >= 2**53:
            raise OverflowError("a tile's scores would not be exact")
        tiles = list(_tiles(owners, terms, weights, len(names)))
        best = held.where("n > 0").mapInArrow(
            _score(tiles, size, pa.array(names), documents, words, k),
            f"_item long, item {item_kind.simpleString()}, _row long, _id {kind.simpleString()}, score long")
        rank = F.row_number().over(Window.partitionBy("_item").orderBy(F.desc("score"), "_row"))
        found = found.unionByName(best.withColumn("rank", rank).where(F.col("rank") <= k).select("item", "rank", "_id", "score"))
    return found.select(F.col("item").alias(item_col), "rank", F.col("_id").alias(id_col), "score")
