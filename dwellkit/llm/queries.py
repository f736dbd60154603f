"""The operators with production settings, applied to whole tables: ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.llm import (centroids, chat, embedding_dedup, filter_audit, fingerprints, html_text,
                          lattice_lm, mixing, ngram_join, packing, token_counts, token_files, toxicity)
from dwellkit.llm.arrow import keep_batches_small
from dwellkit.llm.encoders import tokenizer_file
from dwellkit.session import read_table, run_dir

BYTE_VOCABULARY, WORD_VOCABULARY = "byte_bpe_50k.json", "word_bpe_49k.json"
UNIT_VOCABULARY = "piece_bpe_32k.model"
CONTEXT = 2048


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents, to be sent to Python in small batches."""
    keep_batches_small(spark)
    return read_table(spark, source_dir, "documents")


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones outside a held-out fold."""
    return toxicity.classify(documents(spark, source_dir),
                             read_table(spark, source_dir, "labels"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampling weight, probability and choice for every document, by source, language and topic."""
    return mixing.mix(documents(spark, source_dir)).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "weight", "probability", "selected",
        "copies")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return ngram_join.jaccard_components(documents(spark, source_dir))


def near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates that every embedding belongs to."""
    return embedding_dedup.near_duplicates(read_table(spark, source_dir, "embeddings"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = packing.pack_documents(documents(spark, source_dir),
                                    tokenizer_file(BYTE_VOCABULARY), end_id=1, tokens=CONTEXT)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    keep_batches_small(spark)
    return html_text.extract_text(read_table(spark, source_dir, "pages"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds the context length."""
    counts = token_counts.count_prefixes(documents(spark, source_dir),
                                         tokenizer_file(WORD_VOCABULARY))
    return counts.select("doc_id", "n_bytes", "n_tokens",
                         (F.col("n_tokens") > CONTEXT).alias("over_limit"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document, beside an edited version and the next document."""
    return fingerprints.compare_with_edits(documents(spark, source_dir))


def stored_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token ids of all documents as files, and read back where each one lies."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, source_dir), path,
                                  tokenizer_file(WORD_VOCABULARY), end_id=2)
    return token_files.with_id_checksums(token_files.read_token_files(spark, path))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document under the subword lattice and a plain word model."""
    return lattice_lm.score_documents(documents(spark, source_dir),
                                      tokenizer_file(UNIT_VOCABULARY), toxicity.held_out(folds=7))


def clustered_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every embedding, and how far it lies from the cluster's centre."""
    return centroids.cluster(read_table(spark, source_dir, "embeddings"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Write all conversations as training windows, and read turns and targets back from the files."""
    keep_batches_small(conversations.sparkSession)
    path = run_dir(conversations.sparkSession, "chat-windows")
    chat.format_conversations(conversations, tokenizer_file(UNIT_VOCABULARY), CONTEXT).write.parquet(path)
    return chat.read_back(conversations.sparkSession.read.parquet(path))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each of the five document filters removes, per language, for every order and step."""
    return filter_audit.audit(documents(spark, source_dir), read_table(spark, source_dir, "labels"))
