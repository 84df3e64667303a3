"""The manifest and its proofs against trees built in plain Python."""

import hashlib

from pyspark.sql import functions as F

from orderlens.llm.manifest import folded, merkle_proofs, row_digest

SCHEMA = "doc_id long, source string, text string, leaf string, tree int"
FIELDS = ["doc_id", "source", "text"]


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes):
    """Nodes are (digest, leaves); returns the root and each leaf's siblings."""
    proof = {}
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 3):
            run = nodes[i:i + 3]
            for j, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    proof.setdefault(leaf, []).extend(d for k, (d, _) in enumerate(run) if k != j)
            above.append((digest(*[d for d, _ in run]), [x for _, leaves in run for x in leaves]))
        nodes = above
    return nodes[0][0], proof


def test_proofs_equal_trees_built_in_python(spark):
    # Sources of 1, 2, 3, 4, 10 and 28 rows, one of them null, one of them empty text.
    sizes = {None: 4, "": 2, "é": 1, "b": 28, "a": 10, "zz": 3}
    rows = [(n, source, None if n % 5 == 0 else f"text {n}\n" * (n % 3)) for n, source in
            enumerate(s for s, size in sizes.items() for _ in range(size))]
    found = merkle_proofs(spark.createDataFrame([(*r, "other", 1) for r in rows], SCHEMA), FIELDS, keep=("tree",))
    found = {r["doc_id"]: r for r in found.collect()}
    subroots, own = [], {}
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        mine = [r for r in rows if r[1] == source]
        root, proof = climb([(leaf_of(r), [r[0]]) for r in mine])
        subroots.append((root, [r[0] for r in mine]))
        own |= {r[0]: (root, proof.get(r[0], [])) for r in mine}
    root, above = climb(subroots)
    assert len(found) == len(rows)
    for row in rows:
        got, (subroot, path) = found[row[0]], own[row[0]]
        siblings = "".join((s["left"] + s["right"]).hex() for s in got["path"])
        assert (got["leaf"].hex(), got["subroot"].hex(), got["root"].hex()) == (leaf_of(row), subroot, root)
        assert siblings == "".join(path + above.get(row[0], []))
        assert got["tree"] == 1


def test_only_the_published_row_leads_to_the_root(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("a\nb").alias("text"))
    altered = docs.withColumn("altered", row_digest(F.col("doc_id"), F.col("source"), F.lit("ab")))
    found = merkle_proofs(altered, FIELDS, keep=("altered",)).select(
        (folded(F.col("leaf"), F.col("path")) == F.col("root")).alias("own"),
        (folded(F.col("altered"), F.col("path")) == F.col("root")).alias("other")).collect()
    assert [tuple(r) for r in found] == [(True, False)] * 40


def test_repeated_null_and_missing_rows(spark):
    row = (None, None, None, None, None)
    twice = merkle_proofs(spark.createDataFrame([row, row, (1, None, "x", None, None)], SCHEMA), FIELDS).collect()
    assert len(twice) == 3 and len({r["root"] for r in twice}) == 1
    only = merkle_proofs(spark.createDataFrame([row], SCHEMA), FIELDS).first()
    assert only["leaf"] == only["subroot"] == only["root"] and only["path"] == []
    assert merkle_proofs(spark.createDataFrame([], SCHEMA), FIELDS).count() == 0
