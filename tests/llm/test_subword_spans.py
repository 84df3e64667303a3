"""Subword ids and spans against the sentencepiece library."""

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2 as model_format

from orderlens.llm.subword_spans import SpanEncoder, decode_ids, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "   ", "a  b ", "\tcafé\n\n  ends here", "ＡＢ ﬁ １½ é", "▁ own mark▁x", "日本 語🙂🙂", "x" * 5000,
         "word " * 20000, "\x00 nul"]


@pytest.fixture(scope="module")
def mapped(tmp_path_factory):
    """The model with a character map and other rules for white space."""
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=True, remove_extra_whitespaces=True,
                                                  escape_whitespaces=True).serialized_model_proto()
    with open(MODEL, "rb") as file:
        model = model_format.ModelProto.FromString(file.read())
    model.normalizer_spec.CopyFrom(model_format.ModelProto.FromString(rules).normalizer_spec)
    path = tmp_path_factory.mktemp("models") / "mapped.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def check(path, text):
    """Ids and spans equal those of the library."""
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    ids, starts, ends, _ = SpanEncoder(path).encode([text.encode()])
    want = library.encode(text, return_type="proto").pieces
    assert [(p.id, p.begin, p.end) for p in want] == list(zip(ids.tolist(), starts.tolist(), ends.tolist()))


@pytest.mark.parametrize("text", [t for t in TEXTS if t])
def test_spans_equal_the_library(text, mapped):
    check(MODEL, text)
    check(mapped, text)


@settings(max_examples=60, deadline=None)
@given(text=st.text(st.sampled_from(" \n▁aAé①ﬁが゙ｶﾞ️́zthe"), max_size=30))
def test_any_text_equals_the_library(text, mapped):
    check(MODEL, text)
    check(mapped, text)


def test_tables_round_trip(spark):
    docs = spark.createDataFrame([(i % 5 or None, t, 7, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, ids int, _id string")
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    found = decode_ids(encode_texts(docs, MODEL), MODEL).collect()
    want = [library.encode(t or "") for t in TEXTS]
    assert sorted((r["ids"], r["decoded"]) for r in found) == sorted((ids, library.decode(ids)) for ids in want)
    assert encode_texts(docs.limit(0), MODEL).count() == 0


def test_spans_cover_the_text(spark):
    docs = spark.createDataFrame([(1, "Über uns: 日本")], "doc_id int, text string")
    row, text = encode_texts(docs, MODEL).first(), "Über uns: 日本".encode()
    assert b"".join(text[a:b] for a, b in zip(row["starts"], row["ends"])) == text


def test_bytes_that_are_not_text():
    ids, starts, ends, _ = SpanEncoder(MODEL).encode([b"ab\xff\xe2\x82 c"])
    assert ids.tolist() == sentencepiece.SentencePieceProcessor(model_file=MODEL).encode("ab��� c")
    assert ends[-1] == 7
