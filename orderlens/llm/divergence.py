"""Quality rules on how far a text's letters and words are from its language.

Each document gets a histogram of character classes and one of common words.
Their Jensen-Shannon distances to the language's own histograms, summed over all
its documents, tell prose from lists, shouting and strewn symbols. A short text
is judged by the plain rules alone, since chance alone moves it far away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.rows import materialise

WORD = r"[^\x20\x09-\x0D]+"
#: What is taken out of a text, one class after the other; the rest is symbols.
CLASSES = ("[a-z]+", r"[\x20\x09-\x0D]+", r"[^\x00-\x7F]+", "[A-Z]+", "[0-9]+", r"[.,;:?'\"()-]+")
#: Very common words of English, German, French and Spanish.
COMMON = ("the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "on", "with",
          "der", "die", "und", "den", "von", "zu", "das", "mit", "nicht", "ein", "ist", "auf",
          "le", "les", "et", "des", "un", "du", "une", "que", "est", "pour", "qui", "dans",
          "el", "los", "y", "las", "por", "con", "para", "se", "no", "su", "al", "como")


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once for each row."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, size: int = 8) -> Column:
    """Words that lie in a window of ``size`` words found twice or more."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    grams = bound(hashes, lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - (size - 1)), lambda i: F.struct(F.xxhash64(F.slice(h, i, F.lit(size))).alias("h"), i.alias("i"))))

    def covered(g):
        """Of all windows sorted by hash, those next to an equal one."""
        again = F.filter(g, lambda x, k: (x["h"] == F.get(g, k - 1)["h"]) | (x["h"] == F.get(g, k + 1)["h"]))
        at = F.array_sort(F.transform(again, lambda x: x["i"]))
        return bound(at, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(size)), F.lit(size))),
            F.lit(0), lambda a, x: a + x))

    found = bound(grams, lambda g: F.when(
        F.size(F.array_distinct(F.transform(g, lambda x: x["h"]))) < F.size(g), bound(F.array_sort(g), covered)).otherwise(0))
    return F.when(F.size(words) > size, found).otherwise(0)


def _class_counts(text: Column) -> Column:
    left, sizes = text, [F.length(text)]
    for pattern in CLASSES:
        left = F.regexp_replace(left, pattern, "")
        sizes.append(F.length(left))
    return F.array(*[a - b for a, b in zip(sizes, sizes[1:])], sizes[-1])


def _common_counts(words: Column) -> Column:
    """How often each common word stands in the text, and all other words."""
    common = F.filter(F.transform(words, F.lower), lambda w: w.isin(*COMMON))
    return bound(common, lambda c: F.concat(
        F.transform(F.array(*map(F.lit, COMMON)), lambda w: F.size(F.filter(c, lambda x: x == w))),
        F.array(F.size(words) - F.size(c))))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two histograms given as counts."""
    share = lambda x: bound(F.aggregate(x, F.lit(0.0), lambda a, n: a + n), lambda s: F.transform(x, lambda n: n / s))
    part = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)
    terms = F.zip_with(share(p), share(q), lambda a, b: (part(a, (a + b) / 2) + part(b, (a + b) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def judge_quality(docs: DataFrame, min_words: int = 20, max_repeated_percent: int = 30,
                  guard_words: int = 60, max_class_distance: float = 0.17, max_word_distance: float = 0.35,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document with its counts, base_failed, the two distances and
    kept.

    base_failed: fewer than ``min_words`` words, or over ``max_repeated_percent``
    of them in repeated windows. A text of ``guard_words`` or more must also be
    near its language in both histograms. A null text counts as empty, and null
    is a language like any other. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    counted = bound(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words"), _common_counts(w).alias("common")))
    features = materialise(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
        .select("id", "lang", counted.alias("w"), _class_counts(text).alias("classes"),
                F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
        .select("id", "lang", "w.*", "n_symbols", "n_dup_lines", "classes"))
    # Strewn symbols would blur the languages' own histograms; if all documents
    # of a language have them, they belong to it.
    plain = F.col("n_symbols") * 50 <= F.col("word_chars")
    sums = lambda c, n: F.array(*[F.coalesce(F.sum(F.when(plain, F.col(c)[i])), F.sum(F.col(c)[i]))
                                  for i in range(n)]).alias(f"of_{c}")
    languages = features.groupBy(F.col("lang").alias("of_lang")).agg(
        sums("classes", len(CLASSES) + 1), sums("common", len(COMMON) + 1))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated_percent)
    near = (F.col("class_distance") <= max_class_distance) & (F.col("word_distance") <= max_word_distance)
    return (features.join(languages, F.col("lang").eqNullSafe(F.col("of_lang")))
            .withColumn("class_distance", F.when(F.col("n_words") > 0, js_distance(F.col("classes"), F.col("of_classes"))))
            .withColumn("word_distance", F.when(F.col("n_words") > 0, js_distance(F.col("common"), F.col("of_common"))))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & ((F.col("n_words") < guard_words) | near))
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "class_distance", "word_distance"))
