"""Every pipeline stage on odd input: text ids, nulls, repeated rows, columns named
like those that the stages add, and no rows at all. All texts are made up."""

import pytest

from corpus_pipeline import STAGES

SCHEMA = ("doc_id string, text string, lang string, source string, n_chars long, _row int, copies string, lang_pred int, "
          "n_pseudonyms string, _new int, doc string, `a.b` int")
OWN = (7, "c", 8, "n", 9, "d", 10)
SENTENCES = {"en": "the cat and the dog sat on the mat while it was raining", "de": "der Hund und die Katze sind heute nicht hier gewesen"}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(f"d{i}", f"{SENTENCES[lang]} {i} {i * 7} {i * 13} {i * 31}", lang, f"s{i % 2}") for i in range(12) for lang in SENTENCES]
    rows += [("x", None, "en", None), (None, "", None, "s0"), (None, SENTENCES["en"], None, None), (None, SENTENCES["en"], None, None)]
    return spark.createDataFrame([(*r, len(r[1] or ""), *OWN) for r in rows], SCHEMA)


@pytest.mark.parametrize("name, stage", STAGES[:-1])
def test_stage_keeps_all_columns(spark, docs, name, stage):
    out = stage(spark, docs, "")
    assert out.dtypes == docs.dtypes
    rows = [tuple(r) for r in out.collect()]
    assert rows and all(r[5:] == OWN for r in rows)
    assert {r[0] for r in rows} <= {r.doc_id for r in docs.collect()}
    assert stage(spark, docs.limit(0), "").count() == 0


def test_stages_decide(spark, docs):
    stages = dict(STAGES)
    assert {r.lang for r in stages["language identification"](spark, docs, "").collect()} == {"en", "de"}
    same = [r for r in stages["n-gram similarity"](spark, docs, "").collect() if r.text == SENTENCES["en"]]
    assert len(same) == 1


def test_packing_of_odd_rows(spark, docs):
    packed = dict(STAGES)["packing"]
    assert packed(spark, docs, "").selectExpr("count(DISTINCT sequence_id, offset)").first()[0] >= docs.count()
    assert packed(spark, docs.limit(0), "").count() == 0
