"""Removal of passages that stand earlier in the corpus.

Every run of ``window`` words gets a Rabin-Karp hash, and Spark finds for each
hash the first document that holds it. A word goes if a window over it also
starts earlier, in a smaller document or before in the same one; overlapping
windows merge into maximal intervals. A hash has 64 bits, so among n windows
about n**2 / 2**65 pairs are taken for equal by chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.rows import with_row_id
from orderlens.llm.slices import PACKED, by_id, pack, slice_count, slice_of, unpack
from orderlens.llm.words import Words, mixed, pieces, split_words, windows


def _pack_windows(window: int, n: int):
    """The windows of each piece of the input. A hash that several of its
    documents share is sent for the smallest alone; the others are repeats
    already and travel marked, spread by document, so that a passage found
    everywhere loads no part of the exchange more than another."""
    def run(batches):
        for batch in pieces(batches, "text"):
            batch = batch.take(pa.compute.sort_indices(batch["_row"]))
            words, ids = split_words(batch["text"]), batch["_row"].to_numpy()
            hashes, at = windows(words.hashes(), words.bounds, window)
            if not len(at):
                continue
            owners = words.owners()[at]
            order = np.argsort(hashes, kind="stable")
            new = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
            first = owners[order[new]][np.cumsum(new) - 1]
            once, later = np.sort(order[new]), np.sort(order[owners[order] != first])
            yield pack(ids, owners[once], hashes[once], slice_of(hashes[once], n))
            if len(later):
                spread = slice_of(mixed(ids[owners[later]].astype(np.uint64)), n)
                yield pack(ids, owners[later], hashes[later], spread, marked=True)
    return run


def _repeats(n: int):
    """Of one hash range, the hashes that each document doesn't hold first,
    packed anew by document."""
    def run(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_later_entries(table, n)])
    return run


def _later_entries(table: pa.Table, n: int) -> pa.RecordBatch:
    known = pa.compute.fill_null(table["marked"], False)
    ids, hashes = unpack(table.filter(pa.compute.invert(known)))
    order = np.lexsort((ids, hashes))
    ids, hashes = ids[order], hashes[order]
    new = np.diff(hashes, prepend=~hashes[:1]) != 0
    later = ids != ids[new][np.cumsum(new) - 1] if len(ids) else np.empty(0, bool)
    more_ids, more = unpack(table.filter(known))
    ids, hashes = np.append(ids[later], more_ids), np.append(hashes[later], more)
    order = np.argsort(ids, kind="stable")
    who, owners = np.unique(ids[order], return_inverse=True)
    return pack(who, owners, hashes[order], slice_of(mixed(who.astype(np.uint64)), n)[owners])


def _lists(table: pa.Table) -> pa.Table:
    """The repeated hashes of each document in a group."""
    ids, lists = by_id(*unpack(table))
    return pa.table({"_row": ids, "repeats": lists})


def _removed_words(words: Words, window: int, repeats: pa.Array) -> np.ndarray:
    """True for each word under a window that starts earlier elsewhere."""
    hashes, at = windows(words.hashes(), words.bounds, window)
    owners = words.owners()[at].astype(np.uint64)
    keys = mixed(hashes + owners * np.uint64(0x9E3779B97F4A7C15))  # a hash within its text
    lists = repeats.fill_null([])
    theirs = np.repeat(np.arange(len(lists), dtype=np.uint64), pa.compute.list_value_length(lists))
    known = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    again = np.isin(keys, mixed(known + theirs * np.uint64(0x9E3779B97F4A7C15)))
    order = np.argsort(keys, kind="stable")
    again[order[1:][keys[order[1:]] == keys[order[:-1]]]] = True
    depth = np.zeros(len(words.starts) + 1, np.int64)
    depth[at[again]] += 1
    depth[at[again] + window] -= 1
    return np.cumsum(depth[:-1]) > 0


def kept_texts(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    data, texts = words.data.copy(), len(words.bounds) - 1
    mark = np.zeros(len(data) + 1, np.int8)
    mark[words.starts[keep]] += 1
    mark[words.ends[keep]] -= 1
    chosen = np.cumsum(mark[:-1], dtype=np.int8) > 0
    owners, ends = words.owners()[keep], words.ends[keep]
    between = ends[:-1][owners[1:] == owners[:-1]]  # white space follows these words
    data[between], chosen[between] = 32, True
    sizes = np.bincount(owners, words.ends[keep] - words.starts[keep], texts)
    sizes = sizes + np.maximum(np.bincount(owners, minlength=texts) - 1, 0)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int64)
    return pa.LargeStringArray.from_buffers(
        texts, pa.py_buffer(offsets), pa.py_buffer(data[chosen])).cast(pa.string())


def _intervals(words: Words, removed: np.ndarray) -> pa.Array:
    """Maximal runs of removed words in each text: start and length in words."""
    owners = words.owners()
    edge = np.diff(owners, prepend=-1) != 0
    last = np.append(edge[1:], True)[:len(edge)]
    starts = np.flatnonzero(removed & (edge | ~np.append(False, removed[:-1])[:len(edge)]))
    ends = np.flatnonzero(removed & (last | ~np.append(removed[1:], False)[:len(edge)])) + 1
    offsets = np.searchsorted(starts, words.bounds).astype(np.int32)
    runs = pa.StructArray.from_arrays(
        [pa.array(starts - words.bounds[owners[starts]]), pa.array(ends - starts)], ["start", "length"])
    return pa.ListArray.from_arrays(pa.array(offsets), runs)


def _apply(window: int):
    def run(batches):
        for batch in pieces(batches, "text"):
            words = split_words(batch["text"])
            removed = _removed_words(words, window, batch["repeats"])
            total = np.append(0, np.cumsum(removed))
            yield pa.RecordBatch.from_arrays([
                batch["_id"], pa.array(words.counts, pa.int64()),
                pa.array(np.diff(total[words.bounds]), pa.int64()),
                _intervals(words, removed), kept_texts(words, ~removed)],
                names=["_id", "n_words", "n_removed", "removed", "kept_text"])
    return run


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """One row per document: its id, n_words, n_removed, the removed intervals
    (first word and length), and kept_text, its other words joined by one space.

    A null or empty text has no words, and a text shorter than a window loses
    none. Among rows with one id, or none, the order of their content decides
    which comes first. Other columns are ignored.
    """
    keyed = with_row_id(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")), "_id")
    n = slice_count(keyed, "text")
    repeats = (keyed.select("_row", "text").mapInArrow(_pack_windows(window, n), PACKED)
               .groupBy("slice").applyInArrow(_repeats(n), PACKED)
               .groupBy("slice").applyInArrow(_lists, "_row long, repeats array<long>"))
    id_type = keyed.schema["_id"].dataType.simpleString()
    return (keyed.join(repeats, "_row", "left").select("_id", "text", "repeats")
            .mapInArrow(_apply(window), f"_id {id_type}, n_words long, n_removed long, "
                        "removed array<struct<start: long, length: long>>, kept_text string")
            .withColumnRenamed("_id", id_col))
