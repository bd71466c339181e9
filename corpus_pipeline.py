"""The corpus pipeline: documents in, clean tokenised documents out.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)``
and returns what it keeps of ``docs``; ``run`` stores each result and reads
it again for the next step, so a lost executor costs at most one step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbook_analytics.llm import decontamination, line_dedup, sentencepiece, simhash, toxicity
from logbook_analytics.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model, learned from the labelled ones, finds toxic."""
    model = toxicity.learn(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that an earlier document holds; ``n_chars`` follows the text."""
    kept = line_dedup.dedup_lines(docs).drop("n_removed")
    return kept.withColumn("n_chars", F.char_length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first(docs, shingle_words=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids``, which decode to ``text``."""
    return docs.withColumn("token_ids", sentencepiece.encode("text", "doc_id", sentencepiece.default_model()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; results go to the session's checkpoint folder."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder before running the pipeline")
    folder = f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
