"""Near duplicates among embeddings by Euclidean locality-sensitive hashing.

Vectors of length 1 are projected on random normal directions, and each
projection is cut into cells. Several cells form a bucket, and several tables of
buckets make it likely that near vectors share one. An exact cosine decides on
every pair that does. With the defaults a pair at the threshold is found with
probability 0.998, and nearer ones more surely.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import components, first_linked
from orderlens.llm.rows import materialise, parallelism, with_row_id

_ODD = np.int64(-7046029254386353131)


def _hashed(tables: int, cells: int, width: float, seed: int):
    """Each vector's bucket in every table."""
    def run(batches):
        for batch in batches:
            lists = batch["vector"]
            sizes = pa.compute.list_value_length(lists).to_numpy()
            flat, ends = lists.flatten().to_numpy().astype(np.float64), np.cumsum(sizes)
            keys = np.empty((len(batch), tables), np.int32)
            for d in np.unique(sizes):  # vectors of another dimension get buckets of their own
                at = np.flatnonzero(sizes == d)
                x = flat[(ends[at] - d)[:, None] + np.arange(d)]
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                rng = np.random.default_rng([seed, d])
                cell = np.floor(x @ rng.standard_normal((d, tables * cells)) / width + rng.random(tables * cells))
                total = np.full((len(at), tables), d, np.int64)
                for c in cell.astype(np.int64).reshape(len(at), tables, cells).transpose(2, 0, 1):
                    total = (total ^ c) * _ODD
                    total ^= total >> 29
                keys[at] = (total >> 16).astype(np.int32)
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * tables)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["copies"], lists, pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))],
                names=["id", "copies", "vector", "keys"])
    return run


def _compared(least: float):
    """Links within the buckets of a group, or between two blocks of a large
    bucket. A pair counts in the first table where its buckets agree."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("t", "ascending"), ("key", "ascending"), ("id", "ascending")]).combine_chunks()
        ids, copies, t, key, own = (table[c].to_numpy() for c in ("id", "copies", "t", "key", "own"))
        i, j = table["i"].to_numpy(), table["j"].to_numpy()
        lists, keys = table["vector"].combine_chunks(), np.stack(table["keys"].to_numpy())
        flat, ends = lists.flatten().to_numpy().astype(np.float64), np.cumsum(pa.compute.list_value_length(lists).to_numpy())
        edges = np.flatnonzero((np.diff(t, prepend=-1, append=-1) != 0) | (np.diff(key.astype(np.int64), prepend=2**40, append=2**40) != 0))
        links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in zip(edges, edges[1:]):
            if b - a < 2:
                continue
            size = np.diff(ends[a:b], prepend=ends[a - 1] if a else 0)
            if (size != size[0]).any():  # two dimensions whose hashes agree by chance
                width = size.max()
                x = np.zeros((b - a, width))
                for r in range(b - a):
                    x[r, :size[r]] = flat[ends[a + r] - size[r]:ends[a + r]]
            else:
                x = flat[ends[a] - size[0]:ends[b - 1]].reshape(b - a, -1)
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            near = (x @ x.T >= least) & (size[:, None] == size[None, :])
            np.fill_diagonal(near, False)
            if j[a] > i[a]:  # pairs within one block belong to another task
                near &= own[a:b, None] != own[None, a:b]
            p, q = np.nonzero(near)
            before = (keys[a + p, :t[a]] == keys[a + q, :t[a]]).any(1)
            links[a:b] += np.bincount(p[~before], copies[a + q[~before]], b - a).astype(np.int64)
            roots[a:b] = a + first_linked(near)
        some = (links > 0) | (roots != np.arange(len(ids)))
        return pa.table({"id": ids[some], "links": links[some], "root": ids[roots[some]]})
    return run


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.95, tables: int = 24, cells: int = 5,
                           width: float = 1.0, block: int = 1000, seed: int = 0, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """One row per vector: its id, n_links (other vectors at ``least_cosine`` or
    more), component_id (the smallest id that links lead to) and kept, true for
    that smallest one.

    Vectors that are null, empty or zero, or hold a null or non-finite
    component, link with nothing, as do vectors of different dimensions. Equal
    vectors are compared once and count as many. Rows that share an id, or have
    none, are vectors of their own. Other columns are ignored.
    """
    keyed = with_row_id(vectors.select(F.col(id_col).alias("_id"), F.col(vector_col).alias("vector")), "_id")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = keyed.where(F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))
    classes = materialise(valid.groupBy("vector").agg(F.min("_row").alias("id"), F.count("*").alias("copies")))
    kind = classes.schema["vector"].dataType.simpleString()
    hashed = materialise(classes.select("id", "copies", "vector").mapInArrow(
        _hashed(tables, cells, width, seed), f"id long, copies long, vector {kind}, keys array<int>"))

    buckets = hashed.select("id", F.posexplode("keys").alias("t", "key")).groupBy("t", "key").count().where("`count` > 1")
    buckets = buckets.withColumn("blocks", F.ceil(F.col("count") / block)).drop("count")
    rows = hashed.select("*", F.posexplode("keys").alias("t", "key")).join(buckets, ["t", "key"])
    rows = rows.withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    small = F.pmod(F.xxhash64("t", "key"), F.lit(4 * parallelism(vectors)))
    pair = F.when(F.col("blocks") == 1, F.array(F.struct(small.alias("i"), F.lit(-1).cast("long").alias("j")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                    lambda x: F.struct(F.least(x, F.col("own")).alias("i"), F.greatest(x, F.col("own")).alias("j"))))
    dealt = rows.select("id", "copies", "vector", "keys", "t", "key", "own", F.explode(pair).alias("p")).select("*", "p.i", "p.j").drop("p")
    big = F.when(F.col("j") >= 0, F.struct("t", "key"))
    found = materialise(dealt.groupBy(big.alias("big"), F.col("i").alias("first"), F.col("j").alias("second"))
                        .applyInArrow(_compared(least_cosine), "id long, links long, root long"))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.where("id <> root").select(F.col("root").alias("a"), F.col("id").alias("b")))
    of_class = (classes.join(links, "id", "left").join(groups, "id", "left")
                .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "id").alias("component")))
    linked = valid.join(of_class, "vector").select("_row", "n_links", "component")
    names = keyed.select(F.col("_row").alias("component"), F.col("_id").alias("component_id"))
    return (keyed.select("_row", "_id").join(linked, "_row", "left")
            .withColumn("component", F.coalesce("component", "_row")).join(names, "component")
            .select(F.col("_id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    "component_id", (F.col("_row") == F.col("component")).alias("kept")))
