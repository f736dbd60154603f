"""From raw documents to packed training sequences, one stage after another.

Every stage works on all that the one before it kept.  Its result is written
as Parquet in the shared folder and read again, so a lost executor costs at
most the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellkit.llm import mixing, ngram_join, packing, toxicity
from dwellkit.llm.arrow import keep_batches_small
from dwellkit.llm.encoders import tokenizer_file
from dwellkit.llm.queries import BYTE_VOCABULARY, CONTEXT
from dwellkit.session import read_table, run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model accepts."""
    keep_batches_small(spark)
    return toxicity.clean(docs, read_table(spark, source_dir, "labels"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return ngram_join.first_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target shares."""
    return mixing.sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of the context length."""
    return packing.pack_documents(docs, tokenizer_file(BYTE_VOCABULARY), end_id=1, tokens=CONTEXT)


STAGES = [
    ("remove_toxic", remove_toxic),
    ("remove_near_copies", remove_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the packed pieces."""
    docs, folder = read_table(spark, source_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
