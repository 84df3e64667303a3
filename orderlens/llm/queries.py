"""The corpus operators applied to whole tables of a folder, with production
settings. Each function takes (spark, folder)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.attention_lm import score_texts
from orderlens.llm.chat_repair import repair_conversations
from orderlens.llm.divergence import judge_quality
from orderlens.llm.embedding_dedup import near_duplicate_vectors
from orderlens.llm.language_id import fit_language_model, identify_languages
from orderlens.llm.lexical_search import search_documents
from orderlens.llm.manifest import as_text, folded, merkle_proofs, row_digest, siblings
from orderlens.llm.mixing import mix_sources
from orderlens.llm.ngram_join import similar_documents
from orderlens.llm.packing import pack_documents
from orderlens.llm.pseudonyms import pseudonymise
from orderlens.llm.substring_dedup import remove_repeated_passages
from orderlens.llm.subword_spans import decode_ids, encode_texts


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """A file of the folder with public vocabularies that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """The fold of a document, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that pseudonyms depend on, from the setting orderlens.pseudonym.key.
    Without one, a key is drawn and forgotten: pseudonyms of one run are linked with each
    other, but not with those of other runs, and nobody can turn them back."""
    return spark.conf.get("orderlens.pseudonym.key", None) or secrets.token_hex(32)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, those removed as part of an earlier passage of
    20 words, and a digest of the text that is left."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, plain counts, and whether it is kept for its likeness to
    its language."""
    return judge_quality(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its language by a model that has seen three of four folds."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    model = fit_language_model(docs.where(~held_out), vocabulary_file("piece_bpe_32k.model"))
    labels = docs.select("doc_id", "text").withColumn("key", F.struct("doc_id", held_out.alias("held_out")))
    return identify_languages(labels, model, id_col="key").select("key.*", "lang_pred", "score")


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return pseudonymise(_table(spark, folder, "documents"), pseudonym_key(spark))


def ngram_similarity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the size of its set of 4-word shingles and the group of
    documents that Jaccard similarities of 85 % or more connect it with."""
    return similar_documents(_table(spark, folder, "documents"), size=4, percent=85)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document, its place in a training sequence of 1,024 ids."""
    return pack_documents(_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"), size=1024)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words a mix of the sources takes that
    weighs them 5, 2 and 1 in turn and repeats none more than three times."""
    return mix_sources(_table(spark, folder, "documents"), weights=(5, 2, 1), most=3).drop("copies")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding, how many others have a cosine of 0.95 or more with it, and
    the group that such links connect."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), least_cosine=0.95)


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation with its roles brought into a legal order, rendered."""
    return repair_conversations(_table(spark, folder, "conversations"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its log10 probability by word counts and by a causal
    attention model, both learned from six of seven folds."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.coalesce(fold(7) == 2, F.lit(False)))
    return score_texts(docs, vocabulary_file("byte_bpe_50k.tiktoken"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its digests in the manifest and those of its proof. As a trial of
    the proofs, every second document is checked as it would be without its line
    breaks; ``verified`` tells whether it still is the one in the manifest."""
    docs = _table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = [F.replace("text", F.lit("\n"), F.lit("")) if f == "text" else F.col(f) for f in fields]
    presented = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, row_digest(*altered))
    proofs = merkle_proofs(docs.withColumn("presented", presented), fields, keep=("presented",))
    found = proofs.withColumn("found", folded(F.coalesce("presented", "leaf"), F.col("path")))
    return found.select("doc_id", as_text(F.col("leaf")).alias("leaf"), as_text(F.col("subroot")).alias("subroot"),
                        as_text(F.col("root")).alias("root"),
                        F.sha2(as_text(siblings(F.col("path"))).cast("binary"), 256).alias("proof_sha256"),
                        as_text(F.col("found")).alias("folded_root"), (F.col("found") == F.col("root")).alias("verified"))


def subword_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, digests of its subword ids and of the text they decode to."""
    model = vocabulary_file("piece_bpe_32k.model")
    ids = encode_texts(_table(spark, folder, "documents"), model).select("doc_id", "ids")
    return decode_ids(ids, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)
