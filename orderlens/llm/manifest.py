"""Merkle manifest of a table: one digest for everything, and a proof for each row.

Rows are leaves. Per source they form a tree whose nodes each cover three nodes
below, and the sources' roots form the tree on top. A row's proof lists the
siblings on its way to the root, so anyone who holds the root alone can tell
whether a row is the one that was published.

Proofs come from pointer jumping. Every node starts with its siblings and a pointer
to its parent; joining the table with itself doubles how far each pointer reaches
and appends the siblings found there, so a tree of depth d takes log2(d) joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.rows import materialise, small
from orderlens.operators.rank import global_rank

FAN = 3  # nodes under one parent
PATH = "array<struct<left: binary, right: binary>>"  # siblings on both sides, level by level


def row_digest(*fields: Column) -> Column:
    """Digest (binary) of a row's values: each is its length in bytes, a colon and
    its text, or a dash for null, so no two rows run together alike."""
    texts = [f.cast("string") for f in fields]
    each = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*each).cast("binary"), 256))


def as_text(digests: Column) -> Column:
    """One or more digests as lower-case hexadecimal text."""
    return F.lower(F.hex(digests))


def node_digest(digests: Column) -> Column:
    """Digest of a node over those below it, which are hashed as text."""
    return F.unhex(F.sha2(as_text(digests).cast("binary"), 256))


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and the siblings of ``path`` lead to."""
    return F.aggregate(path, leaf, lambda at, step: node_digest(F.concat(step["left"], at, step["right"])))


def siblings(path: Column) -> Column:
    """All digests of ``path`` in a row, from the leaf's level up."""
    return F.aggregate(path, F.lit(b""), lambda all_, step: F.concat(all_, step["left"], step["right"]))


def _joined(nodes: Column) -> Column:
    return F.aggregate(nodes, F.lit(b""), lambda all_, node: F.concat(all_, node["digest"]))


def _with_siblings(nodes: Column) -> Column:
    """Each node of a run, with a path of one step."""
    return F.transform(nodes, lambda node: F.struct(
        node["place"].alias("place"), node["row"].alias("row"),
        F.array(F.struct(_joined(F.filter(nodes, lambda other: other["place"] < node["place"])).alias("left"),
                         _joined(F.filter(nodes, lambda other: other["place"] > node["place"])).alias("right")))
        .alias("path")))


def _levels(leaves: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Build all trees level by level. Returns every node but the roots, with a path
    of one step, the root of each tree, and the depth of the deepest one.

    ``leaves`` has tree, n (leaves of the tree), place (from 0), digest and row.
    """
    row_type = leaves.schema["row"].dataType
    single = leaves.where("n = 1")
    steps = [single.select("tree", F.lit(0).alias("level"), "place", "row", F.array().cast(PATH).alias("path"))]
    roots = [single.select("tree", "digest")]
    widest, nodes, level = leaves.agg(F.max("n")).first()[0] or 0, leaves, 0
    while widest > 1:
        run = F.struct("place", "digest", "row")
        above = (nodes.where("n > 1").groupBy("tree", "n", F.expr(f"place div {FAN}").alias("above"))
                 .agg(F.array_sort(F.collect_list(run)).alias("run")))
        above = materialise(above.withColumn("digest", node_digest(_joined(F.col("run")))))
        steps.append(above.select("tree", F.lit(level).alias("level"), F.explode(_with_siblings(F.col("run"))).alias("node"))
                     .select("tree", "level", "node.*"))
        nodes = above.select("tree", F.ceil(F.col("n") / FAN).alias("n"), F.col("above").alias("place"), "digest",
                             F.lit(None).cast(row_type).alias("row"))
        roots.append(nodes.where("n = 1").select("tree", "digest"))
        widest, level = -(-widest // FAN), level + 1
    return reduce(DataFrame.unionByName, steps), reduce(DataFrame.unionByName, roots), level


def _whole_paths(nodes: DataFrame, depth: int) -> DataFrame:
    """The leaves with their paths up to the root of their tree.

    After each join a path spans twice as many levels. Only nodes on levels that
    later pointers can land on are kept, so the side joined to the leaves shrinks
    by the fan's power with each round.
    """
    span = 1
    while span < depth:
        near = nodes.where(F.col("level") % (2 * span) == 0).withColumn("at", F.expr(f"place div {FAN**span}"))
        far = (nodes.where(F.col("level") % (2 * span) == span)
               .select("tree", (F.col("level") - span).alias("level"), F.col("place").alias("at"), F.col("path").alias("rest")))
        both = near.join(far, ["tree", "level", "at"], "left")
        # Where nothing lies at the pointer's end, the path has reached the root.
        nodes = materialise(both.select("tree", "level", "place", "row",
                                        F.when(F.col("rest").isNull(), F.col("path"))
                                        .otherwise(F.concat("path", "rest")).alias("path")))
        span *= 2
    return nodes.where("level = 0").select("tree", "row", "path")


def merkle_proofs(rows: DataFrame, fields: list[str], id_col: str = "doc_id", source_col: str = "source",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row: its id, leaf, subroot (of its source), root (all binary) and
    path, the siblings from leaf to root; then the columns ``keep``.

    A leaf covers the values of ``fields``. Leaves of a source are in the order of
    their ids, nulls first; rows that share an id are in the order of their digests.
    Sources are in the order of their UTF-8 bytes, null first. A source's only row is
    its subroot, and a table's only source gives the root. An empty table gives no
    rows. Other columns are ignored.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))  # null before all others
    leaves = materialise(rows.select(tree.alias("tree"), F.struct(
        F.col(id_col).alias("id"), row_digest(*[F.col(f) for f in fields]).alias("leaf"),
        F.struct(F.lit(0).alias("_"), *[F.col(k) for k in keep]).alias("kept")).alias("row")))
    ranked = global_rank(leaves, "tree", "row", "place")
    sizes = materialise(ranked.groupBy("tree").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first")))
    leaves = ranked.join(small(sizes), "tree").select("tree", "n", (F.col("place") - F.col("first")).alias("place"),
                                               F.col("row.leaf").alias("digest"), "row")
    nodes, subroots, depth = _levels(leaves)
    proofs = _whole_paths(nodes, depth)

    subroots = global_rank(subroots, "tree", "digest", "place")
    count = subroots.count()
    tops = subroots.select(F.lit("").alias("tree"), F.lit(count).cast("long").alias("n"), (F.col("place") - 1).alias("place"),
                           "digest", F.struct(F.col("tree").alias("source"), F.col("digest").alias("subroot")).alias("row"))
    nodes, root, depth = _levels(tops)
    above = (_whole_paths(nodes, depth).select("row.*", F.col("path").alias("rest"))
             .join(F.broadcast(root.select(F.col("digest").alias("root"))), how="cross"))  # one row
    return (proofs.join(small(materialise(above)), proofs["tree"] == above["source"])
            .select(F.col("row.id").alias(id_col), F.col("row.leaf").alias("leaf"), "subroot", "root",
                    F.concat("path", "rest").alias("path"), *[F.col(f"row.kept.{k}").alias(k) for k in keep]))
