"""From raw documents to packed training sequences.

Every stage takes (spark, docs, folder) and works on all documents that the one
before it kept: texts in no language go, one document of each group of similar
ones stays, personal data gets pseudonyms, sources are mixed to their weights,
and the rest is packed. All but the last stage return the columns of their input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.language_id import fit_language_model, identify_languages
from orderlens.llm.mixing import mix_sources
from orderlens.llm.ngram_join import similar_documents
from orderlens.llm.packing import pack_documents
from orderlens.llm.pseudonyms import pseudonymise
from orderlens.llm.queries import pseudonym_key, vocabulary_file
from orderlens.llm.rows import with_row_id
from orderlens.session import checkpoint_dir


def _whole(docs: DataFrame, *read: str) -> DataFrame:
    """``docs`` with all columns in one, ``doc``, so that no name can clash with
    those that a stage adds, beside the columns that the stage reads."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *read)


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a language and label the others with theirs. Null and
    empty texts have none."""
    model = fit_language_model(docs, vocabulary_file("piece_bpe_32k.model"))
    found = identify_languages(_whole(docs, "text"), model, id_col="doc").where("lang_pred <> 'und'")
    return found.select(*[F.col("lang_pred").alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share 80 % of their 5-word shingles, keep the first. Texts
    without words resemble none; of rows with one id, or none, the content tells
    which is first."""
    keyed = with_row_id(_whole(docs, "doc_id", "text"), "doc_id")
    first = similar_documents(keyed, size=5, percent=80, id_col="_row").where("_row = component_id").select("_row")
    return keyed.join(first, "_row", "left_semi").select("doc.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms for personal data; the key is a setting of the session. Null
    texts stay null."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    found = pseudonymise(_whole(docs, "text"), pseudonym_key(spark))
    return found.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources get their shares; rows without
    a source are a source of their own."""
    keyed = with_row_id(_whole(docs, "doc_id", "text", "source"), "doc_id")
    copies = mix_sources(keyed, id_col="_row").where("copies > 0").select("_row", F.col("copies").cast("int"))
    return (keyed.join(copies, "_row").select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .select("doc.*"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in sequences of 1,024."""
    return pack_documents(docs, vocabulary_file("byte_bpe_50k.tiktoken"), size=1024)


STAGES = [
    ("language identification", keep_languages),
    ("n-gram similarity", keep_one_of_similar),
    ("pseudonyms", replace_personal_data),
    ("source mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each stage's result is written
    to the shared checkpoint folder, so a lost executor costs no earlier stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
