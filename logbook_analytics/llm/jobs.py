"""Jobs over a data folder: ``job(spark, data_dir) -> DataFrame``, one for each operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (
    decontamination, lexical_search, line_dedup, main_text, ppm, repeated_bytes, resampling, sentencepiece, simhash, toxicity,
    url_filter)

# Hosts with one of these labels are known to carry advertising or spam.
SPAM_LABELS = ["ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm"]
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, token_ids, n_tokens, decoded``: every document in tokens, and the text they decode to."""
    tokens = sentencepiece.encode_and_decode("text", "doc_id", sentencepiece.default_model())
    encoded = read_table(spark, data_dir, "documents").select("doc_id", tokens.alias("both"))
    return encoded.select("doc_id", "both.token_ids", F.size("both.token_ids").alias("n_tokens"), "both.decoded")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, at most two differing bits."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url may be used: by rule, else by the list of spam hosts."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.judge_urls(pages, url_filter.hosts_with_labels(pages, SPAM_LABELS), URL_RULES)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document, or itself, already holds."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document; a tenth, picked by the id's checksum, is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = ppm.score(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_pages(read_table(spark, data_dir, "pages"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold passages of the benchmark."""
    return decontamination.overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected severity of every document, with a model learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.grade_documents(docs, toxicity.learn(docs, read_table(spark, data_dir, "labels")))


def unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the passages of 200 bytes or more that occur again, as a digest."""
    cut = repeated_bytes.remove_repeated(read_table(spark, data_dir, "documents"), width=200)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return cut.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the tenth of them drawn by it."""
    return resampling.importance_ranks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=20)
