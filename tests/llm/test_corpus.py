"""Corpus operators against brute force, on small rows made up for the tests."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import keep_one_of_similar
from orderlens.llm.chat_repair import repair_conversations
from orderlens.llm.divergence import judge_quality
from orderlens.llm.embedding_dedup import near_duplicate_vectors
from orderlens.llm.language_id import fit_language_model, identify_languages
from orderlens.llm.mixing import mix_sources
from orderlens.llm.ngram_join import similar_documents
from orderlens.llm.packing import cutting_patterns, pack_documents
from orderlens.llm.pseudonyms import pseudonymise
from orderlens.llm.substring_dedup import remove_repeated_passages
from orderlens.llm.tokens import Tokens

VOCABULARIES = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(VOCABULARIES, "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, lang string, source string, _row string, id string"


def words(n, seed=0):
    rng = np.random.default_rng(seed)
    return " ".join(f"w{x}" for x in rng.integers(0, 500, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, odd texts, null ids and repeated
    ids, beside columns named like the operators' own."""
    passage = words(30, 99)
    texts = [words(200), words(200), words(200) + " more", words(60, 1) + "\n" + passage, passage + " " + words(80, 2),
             None, "", " \n\t ", "one two", "One TWO", "ü　ß", words(5000, 3), passage + " " + passage]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (3, "a repeated id", "en", "s1", "x", "y"), (None, "no id", "en", "s1", "x", "y")], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def in_order(docs):
    return sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))


def test_passages_that_stand_earlier_go(docs, empty):
    unique = docs.where("doc_id <> 3")
    got = {r.doc_id: r for r in remove_repeated_passages(unique).collect()}
    seen = set()
    for row in in_order(unique):
        own = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        gone = [False] * len(own)
        for i in range(len(own) - 19):
            window = tuple(own[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        result = got[row.doc_id]
        assert (result.n_words, result.n_removed) == (len(own), sum(gone))
        assert result.kept_text == " ".join(w for w, g in zip(own, gone) if not g)
        assert sum(x.length for x in result.removed) == sum(gone)
    assert remove_repeated_passages(docs).count() == docs.count()
    assert remove_repeated_passages(empty).count() == 0


def test_similar_documents_form_groups(docs, empty):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs.where("doc_id <> 3")).collect()}
    assert [got[i][1] for i in (0, 1, 2, 8, 9, 5, 6)] == [0, 0, 0, 8, 8, 5, 6]
    assert [got[i][0] for i in (0, 5, 6, 7, 8)] == [197, 0, 0, 0, 1]
    assert similar_documents(docs).count() == docs.count()
    assert similar_documents(empty).count() == 0


def test_pipeline_keeps_one_of_texts_that_share_four_fifths(spark):
    """Two changed words of 100 leave 86 of 106 5-word shingles, but only 89 of
    105 4-word ones; with three, 81 of 111 are left."""
    text = [f"w{i}" for i in range(100)]
    near, far = [*text], [*text]
    near[30] = near[50] = "x"
    far[20] = far[60] = far[80] = "y"
    rows = [(i, " ".join(t)) for i, t in enumerate((text, near, far))]
    kept = keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_vectors_link_by_cosine(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((60, 16))
    rows = np.concatenate([base, base + rng.standard_normal(base.shape) * 0.1, base[:5]])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    data = [(i, [float(x) for x in v] if v is not None and None not in v else v) for i, v in enumerate([*rows.tolist(), *odd])]
    got = near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>"), block=20).collect()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    found = {r.vec_id: r for r in got}
    assert len(found) == len(data)
    assert all(found[i].n_links <= n for i, n in enumerate(links))
    assert sum(found[i].n_links for i in range(len(rows))) >= 0.98 * links.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(rows), len(data)))


def test_token_ids_are_the_tokenizers(docs):
    own, other = Tokens(RANKS), Tokenizer.from_file(os.path.join(VOCABULARIES, "byte_bpe_50k.json"))
    texts = [r.text for r in docs.collect()] + ["  a  b\n\n c ", "don't 's\t\tq", "x 　 y", "日本 語", "é  ",
                                              "one<|endoftext|>two  <|endoftext|>\n", "<|endoftext|>", "<|endoftext"]
    ids, bounds = own.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == other.encode(text or "", add_special_tokens=False).ids


def test_packing_places_every_token_once(docs, empty):
    got = pack_documents(docs, RANKS, size=64).toPandas()
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert (sequence.length.cumsum() - sequence.length == sequence.offset).all() and sequence.length.sum() <= 64
    single = got[got.doc_id == 11].sort_values("start")
    assert single.length.sum() == single.doc_tokens.iloc[0] and (single.length.cumsum() - single.length == single.start).all()
    assert pack_documents(empty, RANKS).count() == 0


def test_patterns_hold_the_demand():
    widths, demand = np.arange(1, 17), np.random.default_rng(0).integers(1, 90, 16)
    patterns = cutting_patterns(widths, demand, 16)
    assert (sum(p * n for p, n in patterns) == demand).all() and all(p @ widths <= 16 for p, _ in patterns)
    least = max((widths * demand).sum() / 16, demand[widths > 8].sum())  # two wide pieces never share a sequence
    assert sum(n for _, n in patterns) <= 1.02 * least + 2


def test_mix_comes_near_its_targets(docs, empty):
    got = mix_sources(docs).toPandas()
    assert len(got) == docs.count() and (got.taken <= 3 * got["size"]).all()
    assert abs(got.drop_duplicates(["source_size", "target"]).target.sum() - got["size"].sum()) < 1e-6 * got["size"].sum() + 1
    assert abs(got.taken.sum() - got["size"].sum()) <= 4 * got["size"].max()
    assert mix_sources(empty).count() == 0


def test_pseudonyms_keep_the_format(spark):
    # Invented data: test card numbers, documentation addresses, no real person.
    text = "card 4111 1111 1111 1111 or 4111-1111-1111-1111, not 4111111111111112; ip 192.0.2.1, 999.1.1.1; born 1985-02-03, 2023-02-30; a.b@example.com"
    rows = spark.createDataFrame([(1, text), (2, text), (3, None), (4, "plain")], "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonymise(rows, "key").collect()}
    new = got[1].text
    assert new == got[2].text and got[1].n_pseudonyms == 5
    assert re.sub(r"\d+", "9", new.rsplit("; ", 1)[0]) == re.sub(r"\d+", "9", text.rsplit("; ", 1)[0])
    first, second = re.findall(r"\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}", new)
    assert first.replace(" ", "") == second.replace("-", "") != "4111" * 4
    assert all(x in new for x in ("4111111111111112", "999.1.1.1", "2023-02-30", "@example.com")) and "192.0.2.1" not in new
    assert (got[3].text, got[3].n_pseudonyms, got[4].text) == (None, 0, "plain")


def test_cards_beside_other_numbers(spark):
    # Invented data: test card numbers, documentation addresses, no real person.
    card = r"4111[ -]?1111[ -]?1111[ -]?1111"
    texts = ["4111 1111 1111 1111 12/27", "4111111111111111 737", "4111111111111111 3 times", "no 12 4111 1111 1111 1111",
             "7 4111-1111-1111-1111 8 9", "4111111111111111 192.0.2.1", "4111111111111111 2023-02-03", "4111111111111111 12@example.com",
             "4111 1111 1111 1111 5500 0000 0000 0004", "1 2 3 " * 3000 + "4111111111111111"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonymise(rows, "key").collect()}
    for i, text in enumerate(texts):
        assert not re.search(card, got[i].text) and len(got[i].text) >= len(text) - 6
    assert [got[i].n_pseudonyms for i in range(9)] == [1, 1, 1, 1, 1, 2, 2, 2, 2]
    assert got[0].text.endswith(" 12/27") and got[1].text.endswith(" 737") and got[2].text.endswith(" 3 times")
    assert not any(x in got[i].text for i, x in ((5, "192.0.2.1"), (6, "2023-02-03"), (7, " 12@"), (8, "5500 0000")))


def test_quality_counts(docs, empty):
    got = {r.doc_id: r for r in judge_quality(docs.where("doc_id <> 3")).collect()}
    assert (got[12].n_words, got[12].n_repeat_words, got[12].base_failed, got[12].kept) == (60, 60, True, False)
    assert (got[5].n_words, got[5].word_chars, got[5].base_failed) == (0, 0, True)
    assert judge_quality(empty).count() == 0


def test_languages(spark, docs):
    # Made-up sentences.
    train = [(i, t, l) for i, (t, l) in enumerate([("the cat and the dog sat on the mat", "en"), ("der Hund und die Katze sind nicht hier", "de")] * 5)]
    model = fit_language_model(spark.createDataFrame(train, "doc_id long, text string, lang string"),
                               os.path.join(VOCABULARIES, "piece_bpe_32k.model"))
    rows = spark.createDataFrame([(1, "the dog and the cat"), (2, "die Katze und der Hund"), (3, None), (4, "12 !")], "doc_id long, text string")
    assert [r.lang_pred for r in identify_languages(rows, model).orderBy("doc_id").collect()] == ["en", "de", "und", "und"]
    assert identify_languages(docs, model).count() == docs.count()


def test_conversations_get_a_legal_order(spark):
    # Made-up chat turns.
    rows = [(1, i, ["user", "assistant", "user"][i % 3], str(i)) for i in range(30)]
    rows += [(2, 0, "user", "a"), (2, 1, "user", "b"), (3, 0, None, None), (None, 0, "system", "s")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert whole[2].rendered == "<|user|>\na\nb\n" and whole[2].cost == 1
    assert not re.search(r"<\|(\w+)\|>[^<]*<\|\1\|>", whole[1].rendered)
    parts = repair_conversations(turns, stretch=4).orderBy("part").collect()
    assert "".join(r.rendered for r in parts if r.conv_id == 1) == whole[1].rendered
    assert sum(r.cost for r in parts) == sum(r.cost for r in whole.values())
