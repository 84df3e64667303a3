"""Jaccard similarity join of documents on their word n-grams.

The global order of all n-grams is cut into ranges. Spark brings
each range's part of every document together, where n-grams that no second
document holds drop out: they can't be common to a pair. A document can only
link if the rest still makes up the threshold's share of its set. Prefixes in
the global order tell which of these may be similar, and their common n-grams
are counted separately for each fragment of the order and summed per pair.

Documents with one and the same set form a class that is compared once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import components, first_linked
from orderlens.llm.rows import materialise, with_row_id
from orderlens.llm.slices import PACKED, pack, slice_count, slice_of, unpack
from orderlens.llm.words import Words, mixed, pieces, split_words, windows


def ngram_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct lower-case n-grams of each text as (text, hash), sorted. A
    text of fewer words has its whole sequence as one."""
    hashes = words.hashes(lower=True)
    grams, at = windows(hashes, words.bounds, size)
    owners = words.owners()[at]
    for t in np.flatnonzero((words.counts > 0) & (words.counts < size)):
        a, b = words.bounds[t], words.bounds[t + 1]
        gram, _ = windows(hashes[a:b], np.array([0, b - a]), b - a)
        grams, owners = np.append(grams, gram + np.uint64(b - a)), np.append(owners, t)
    order = np.lexsort((grams, owners))
    grams, owners = grams[order], owners[order]
    new = (np.diff(owners, prepend=-1) != 0) | (np.diff(grams, prepend=np.uint64(0)) != 0)
    return owners[new], grams[new]


#: An n-gram is known by its range and the low bytes of its hash. Two documents of
#: 500 n-grams have one in common by chance in less than one of 10**8 pairs.
WIDTH = 5
LOW = np.uint64(8 * WIDTH)
RANK = np.uint64(60)  # above this bit: how common the n-gram is, so that rare ones come first


def _by_document(ids: np.ndarray, n: int) -> np.ndarray:
    return slice_of(mixed(ids.astype(np.uint64)), n)


def _pack_sets(size: int, n: int):
    """Each document's n-grams by range, and the size of its set, marked."""
    def run(batches):
        for batch in pieces(batches, "text"):
            ids, words = batch["_row"].to_numpy(), split_words(batch["text"])
            owners, grams = ngram_sets(words, size)
            if len(grams):
                yield pack(ids, owners, grams, slice_of(grams, n), width=WIDTH)
            sizes = np.bincount(owners, minlength=len(ids)).astype(np.uint64)
            yield pack(ids, np.arange(len(ids)), sizes, _by_document(ids, n), marked=True)
    return run


def _common(n: int):
    """Of one range, the entries whose n-gram a second document holds, packed by
    document; sizes pass through."""
    def run(table: pa.Table) -> pa.Table:
        known = table["marked"]
        ids, grams = unpack(table.filter(pa.compute.invert(known)), WIDTH)
        grams = grams | np.uint64(table["slice"][0].as_py()) << LOW
        order = np.argsort(grams, kind="stable")
        edge = np.flatnonzero(np.diff(grams[order], prepend=~grams[order[:1]]))
        held = np.diff(edge, append=len(order))
        shared, held = order[np.repeat(held > 1, held)], np.repeat(held, held)[np.repeat(held > 1, held)]
        ids = ids[shared]
        grams = grams[shared] | np.minimum(np.log2(np.maximum(held, 1)), 15).astype(np.uint64) << RANK
        order = np.argsort(ids, kind="stable")
        who, owners = np.unique(ids[order], return_inverse=True)
        packed = pack(who, owners, grams[order], _by_document(who, n)[owners])
        return pa.concat_tables([table.filter(known), pa.Table.from_batches([packed])])
    return run


def _documents(percent: int):
    """Each document's set size and, if it can link at all, its common n-grams
    in the global order."""
    def run(table: pa.Table) -> pa.Table:
        who, sizes = unpack(table.filter(table["marked"]))
        ids, grams = unpack(table.filter(pa.compute.invert(table["marked"])))
        order = np.argsort(who)
        who, sizes = who[order], sizes[order].astype(np.int64)
        owners = np.searchsorted(who, ids)
        able = np.bincount(owners, minlength=len(who)) * 100 >= percent * np.maximum(sizes, 1)
        owners, grams = owners[able[owners]], grams[able[owners]]
        order = np.lexsort((grams, owners))
        owners, grams = owners[order], grams[order]
        edges = np.searchsorted(owners, np.arange(len(who) + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(grams.view(np.int64)))
        return pa.table({"id": who, "n": sizes, "grams": pa.compute.if_else(pa.array(able), lists, None)})
    return run


def _similar_rows(common: np.ndarray, owners: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each of some sets, the first one that links lead to. ``common`` and
    ``owners`` are the n-grams and their sets; overlaps of all pairs are counted
    for one stretch of the n-grams' order at a time and summed."""
    grams, column, held = np.unique(common, return_inverse=True, return_counts=True)
    keep = held[column] > 1
    column = (np.cumsum(held > 1) - 1)[column[keep]]
    owners, k = owners[keep], len(sizes)
    order = np.argsort(column, kind="stable")
    column, owners = column[order], owners[order]
    overlap = np.zeros((k, k), np.float32)
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [lo, lo + 2048])
        part = np.zeros((k, 2048), np.float32)
        part[owners[a:b], column[a:b] - lo] = 1
        overlap += part @ part.T
    return first_linked(overlap * 100 >= percent * (sizes[:, None] + sizes[None, :] - overlap))


def _group_links(percent: int):
    """Links (a, b) that connect the similar sets of each family in a group."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("id", "ascending")]).combine_chunks()
        ids, sizes = table["id"].to_numpy(), table["n"].to_numpy().astype(np.float32)
        lists = table["grams"].combine_chunks()
        grams, at = lists.flatten().to_numpy(), np.append(0, np.cumsum(pa.compute.list_value_length(lists)))
        edges = np.flatnonzero(np.diff(table["family"].to_numpy(), prepend=-1, append=-1))
        roots = np.arange(len(ids))
        for i, j in zip(edges, edges[1:]):
            owners = np.repeat(np.arange(j - i), np.diff(at[i:j + 1]))
            roots[i:j] = i + _similar_rows(grams[at[i]:at[j]], owners, sizes[i:j], percent)
        moved = roots != np.arange(len(ids))
        return pa.table({"a": ids[roots[moved]], "b": ids[moved]})
    return run


def _pack_again(n: int):
    """As _pack_sets, of sets that are known."""
    def run(batches):
        for batch in batches:
            ids, lists = batch["id"].to_numpy(), batch["grams"]
            grams = lists.flatten().to_numpy().view(np.uint64) & ((np.uint64(1) << RANK) - np.uint64(1))
            owners = np.repeat(np.arange(len(ids)), pa.compute.list_value_length(lists).to_numpy())
            yield pack(ids, owners, grams, (grams >> LOW).astype(np.int64), width=WIDTH)
            yield pack(ids, np.arange(len(ids)), batch["n"].to_numpy().astype(np.uint64), _by_document(ids, n), marked=True)
    return run


def _able(packed: DataFrame, percent: int, n: int) -> DataFrame:
    """(id, n, grams) of packed sets; see _common and _documents."""
    return materialise(packed.groupBy("slice").applyInArrow(_common(n), PACKED)
                       .groupBy("slice").applyInArrow(_documents(percent), "id long, n long, grams array<long>"))


def _links(sets: DataFrame, percent: int, n: int, block: int = 1000) -> DataFrame:
    """Links (a, b) that connect all similar sets, though not each pair of them.

    Two similar sets share an n-gram within their prefixes, so sets that no
    chain of such n-grams connects need no comparison. A family that is
    connected this way is compared in one task if it has up to ``block`` sets,
    and otherwise in one task for every two of its blocks.
    """
    least = F.ceil(F.col("n") * percent / 100).cast("int")
    keys = materialise(sets.select("id", F.explode(F.slice("grams", F.lit(1), F.size("grams") - least + 1)).alias("key")))
    first = keys.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("z")).where("a < z")
    chains = keys.join(first, "key").where("id > a").select("a", F.col("id").alias("b")).distinct()
    families = components(chains).withColumnRenamed("component", "family")
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / block).alias("blocks"))
    member = sets.join(families.join(blocks, "family"), "id")
    own = F.pmod(F.xxhash64("id"), "blocks")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                         lambda x: F.struct(F.least(x, own).alias("i"), F.greatest(x, own).alias("j")))
    pair = F.explode(F.when(F.col("blocks") == 1, F.array(F.struct(F.pmod(F.xxhash64("family"), F.lit(n)).alias("i"),
                                                                   F.lit(-1).cast("long").alias("j"))))
                     .otherwise(F.filter(others, lambda x: x.i < x.j)))
    dealt = member.select("id", "n", "family", "grams", pair.alias("pair"))
    big = F.when(F.col("pair.j") >= 0, F.col("family"))
    return dealt.groupBy(big, "pair").applyInArrow(_group_links(percent), "a long, b long")


def similar_documents(docs: DataFrame, size: int = 4, percent: int = 85, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per document: its id, n_shingles (distinct n-grams of its lower-case
    words) and component_id, the smallest id that links lead to.

    Two documents link when they have ``percent`` of their joint n-grams in
    common. A text of fewer words has its whole sequence as one n-gram; one
    without words, or null, has none and links with nothing. Rows that share an
    id, or have none, are documents of their own. Other columns are ignored.
    """
    keyed = with_row_id(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")), "_id")
    n = slice_count(keyed, "text")
    sets = _able(keyed.select("_row", "text").mapInArrow(_pack_sets(size, n), PACKED), percent, n)
    # Equal sets are wholly common, so they have equal lists.
    classed = sets.where("grams IS NOT NULL").withColumn(
        "same", F.when(F.size("grams") == F.col("n"), F.struct("n", F.xxhash64("grams"), F.hash("grams"))))
    first = classed.where("same IS NOT NULL").groupBy("same").agg(F.min("id").alias("first"))
    classed = classed.join(first, "same", "left").withColumn("first", F.coalesce("first", "id"))
    copies = classed.where("first < id").select(F.col("first").alias("a"), F.col("id").alias("b"))
    # Without the copies, more n-grams are held by one set alone.
    single = classed.where("first = id").select("id", "n", "grams").mapInArrow(_pack_again(n), PACKED)
    single = _able(single, percent, n).where("grams IS NOT NULL")
    groups = components(_links(single, percent, n).unionByName(copies))
    rows = (sets.select("id", "n").join(groups, "id", "left")
            .select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component")))
    ids = keyed.select("_row", "_id")
    return (rows.join(ids.withColumnRenamed("_row", "id"), "id")
            .join(ids.select(F.col("_row").alias("component"), F.col("_id").alias("component_id")), "component")
            .select(F.col("_id").alias(id_col), "n_shingles", "component_id"))
