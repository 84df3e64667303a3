"""Mixing of sources to target weights by pivotal rounding.

Each source gets a share of all words by its weight, and each of its documents
the same number of copies, a whole part and a fraction. Fractions are rounded in
pairs: words move at random from one document of a pair to the other until one
of them is taken or left, which keeps the pair's expected number of words. What
is left over of each small group goes on to the next level of a tree, so a
source of any size is rounded in parallel, and its words come within one
document of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.rows import materialise, with_row_id

WORD = r"[^\x20\x09-\x0D]+"
GROUP = 64  # documents that one step of the tree rounds


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """(source, source_size, documents, target): every source's share of all
    words. ``weights`` repeat over the sources in code point order, null last. A
    target stops at ``most`` times its source's size, and the others share the
    excess by weight."""
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("documents"))
    # One row per source from here on.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    each = each.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    room = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    each = each.withColumn("full", F.col("cap") * rest <= room * F.col("weight"))
    left = (F.sum("source_size").over(everything)
            - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0)).over(everything))
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    return each.select("source", "source_size", "documents", F.when(F.col("full"), F.col("cap").cast("double"))
                       .otherwise(left * F.col("weight") / open_weight).alias("target"))


def _chance(*of: Column | str) -> Column:
    """A number from 0 to 1 that depends on the arguments alone."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) / F.lit(float(2**53))


def _pair(state: Column, x: Column, seed: int) -> Column:
    """Round one of two documents: the one carried so far and ``x``."""
    a = state["carry"]
    words_a, words_b = a["part"] * a["size"], x["part"] * x["size"]
    to_a = F.least((1 - a["part"]) * a["size"], words_b)  # words that can move to either
    to_b = F.least(words_a, (1 - x["part"]) * x["size"])
    gain = _chance(a["id"], x["id"], F.lit(seed)) * (to_a + to_b) < to_b
    fills_a, fills_b = (1 - a["part"]) * a["size"] <= words_b, (1 - x["part"]) * x["size"] <= words_a
    unit = lambda u, part: F.struct(u["id"].alias("id"), u["size"].alias("size"), part.alias("part"))
    step = lambda done, copies, carry: F.struct(
        carry.alias("carry"),
        F.concat(state["done"], F.array(F.struct(done["id"].alias("id"), F.lit(copies).alias("extra")))).alias("done"))
    return (F.when(a["id"].isNull(), F.struct(unit(x, x["part"]).alias("carry"), state["done"].alias("done")))
            .when(gain & fills_a, step(a, 1, unit(x, (words_b - to_a) / x["size"])))
            .when(gain, step(x, 0, unit(a, (words_a + to_a) / a["size"])))
            .when(fills_b, step(x, 1, unit(a, (words_a - to_b) / a["size"])))
            .otherwise(step(a, 0, unit(x, (words_b + to_b) / x["size"]))))


def _rounded(units: DataFrame, most_documents: int, seed: int) -> DataFrame:
    """(id, extra): whether each of ``units`` (source, documents, id, size, part)
    gets one more copy."""
    decided, level, groups = [], 0, most_documents
    none = F.expr("named_struct('carry', named_struct('id', CAST(NULL AS BIGINT), 'size', CAST(NULL AS BIGINT), "
                  "'part', CAST(NULL AS DOUBLE)), 'done', CAST(array() AS array<struct<id: bigint, extra: int>>))")
    while groups > 1 or not decided:
        level, groups = level + 1, -(-groups // GROUP)
        own = F.pmod(F.xxhash64("id", F.lit(seed + level)), F.ceil(F.col("documents") / GROUP**level))
        folded = (units.groupBy("source", "documents", own.alias("group"))
                  .agg(F.array_sort(F.collect_list(F.struct("id", "size", "part"))).alias("units"))
                  .select("source", "documents",
                          F.aggregate("units", none, lambda s, x: _pair(s, x, seed)).alias("state")))
        folded = materialise(folded)
        decided.append(folded.select(F.explode("state.done").alias("d")).select("d.id", "d.extra"))
        units = folded.select("source", "documents", "state.carry.*")
    last = units.select("id", (_chance("id", F.lit(seed)) < F.col("part")).cast("int").alias("extra"))
    for part in decided:
        last = last.unionByName(part)
    return last


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: its id, size in words, source_size, target (its
    source's), copies that the mix takes of it, and taken (their words).

    A null text has size 0 and null is a source of its own. A document without
    words is taken as often as the whole part of its source's copies says. Rows
    that share an id, or have none, are documents of their own. The same input
    and ``seed`` give the same mix. Other columns are ignored.
    """
    keyed = with_row_id(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"),
                                    F.col(source_col).alias("source")), "_id")
    sizes = materialise(keyed.select("_id", F.col("_row").alias("id"), "source",
                                     F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = materialise(source_targets(sizes, weights, most))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    planned = (sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
               .drop("_source").withColumn("whole", F.floor(share)).withColumn("part", share - F.floor(share)))
    most_documents = targets.agg(F.max("documents")).first()[0] or 0
    extra = _rounded(planned.where("part > 0 AND size > 0"), most_documents, seed)
    copies = (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("long")
    return (planned.join(extra, "id", "left").withColumn("copies", copies)
            .select(F.col("_id").alias(id_col), "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
