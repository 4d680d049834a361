"""Jobs over the landed ``documents`` and ``embeddings`` tables, one per operator of this package."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcast.llm import (bpe, fill_in_middle, hidden_markov, language, lexical_search, mixing, near_duplicates,
                          order_fingerprint, repeated_passages, token_files, toxicity, vector_search)
from heatcast.session import run_dir, table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def fold(parts: int, held: int) -> Column:
    """True for the documents that models may not learn from; false where the id is null."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == held, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out third."""
    docs = read(spark, data_dir, "documents")
    model = language.train(docs.where(~fold(3, 1)))
    found = language.detect_languages(docs, model)
    return found.select("doc_id", fold(3, 1).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside the held-out third."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.train(docs.where(~fold(3, 1)), read(spark, data_dir, "labels"))
    return toxicity.score_documents(docs, model).select("doc_id", fold(3, 1).alias("held_out"), "score", "predicted")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from the documents outside the held-out seventh."""
    docs = read(spark, data_dir, "documents")
    scored = hidden_markov.learn_and_score(spark, docs, docs.where(~fold(7, 2)))
    return scored.select("doc_id", fold(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and decoded text, for the vocabulary ``word_bpe_49k.json``."""
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    return bpe.encode_digests(read(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    return vector_search.search(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix as large as the corpus takes of every document; sources weigh 5, 2 and 1 in turn."""
    return mixing.taken_words(read(spark, data_dir, "documents"), (5, 2, 1))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-sensitive fingerprints of every document and its edited text, and their likeness."""
    return order_fingerprint.compare_with_edited(read(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 hundredths of their three-word shingles, linked transitively."""
    found = near_duplicates.near_duplicates(read(spark, data_dir, "documents"), size=3, percent=85)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that also start earlier in the corpus."""
    return repeated_passages.repeated_bytes(read(spark, data_dir, "documents"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for the text of every benchmark item."""
    return lexical_search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def middles_filled_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its middle moved to the end: form, lengths and digests of the output and the restored text."""
    turned = fill_in_middle.fill_in_middle(read(spark, data_dir, "documents"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return turned.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                         F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))


def token_file_contents(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None,
                        end_id: int = 2) -> DataFrame:
    """Place, length and checksum of every document in token files written with the vocabulary ``byte_bpe_50k.json``."""
    vocabulary = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = run_dir(spark, "token-files")
    token_files.write_tokens(read(spark, data_dir, "documents"), vocabulary, path, end_id)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
