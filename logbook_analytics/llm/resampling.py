"""Drawing training documents that resemble a target text collection.

Every run of up to ``max_words`` words is a feature, and features are counted
in a fixed number of hash buckets, once over the corpus and once over the
target.  A bucket's gain is the logarithm of how much more frequent it is in
the target.  A document weighs as much as its features on average, and adding
Gumbel noise to the weights before taking the highest draws without
replacement, in proportion to the exponential of the weight (Xie et al.,
"Data Selection for Language Models via Importance Resampling", 2023).

Words are cut on bytes: one table lower-cases and blanks separators, ``split``
gives the words, and the checksum of a longer run goes on from that of the
run without its last word.  The corpus is read twice, for the counts and for
the weights; only the bucket counts pass through the driver.

Weights and scores are whole numbers, in thousandths, rounded down.
"""

from __future__ import annotations

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.lookup import bounded_broadcast
from .words import as_bytes, words

WEIGHED = "struct<n_words: bigint, n_features: bigint, weight: bigint>"


def run_checksums(found: list[bytes], max_words: int) -> list[int]:
    """The CRC-32 of every run of 1 to ``max_words`` consecutive words, joined by a space."""
    runs = list(map(crc32, found))
    checksums = list(runs)
    for n in range(1, max_words):
        runs = [crc32(b" " + word, run) for run, word in zip(runs, found[n:])]
        checksums += runs
    return checksums


def bucket_counts(texts: DataFrame, max_words: int, n_buckets: int) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket."""

    def count(batches):
        buckets = Counter()
        for batch in batches:
            checksums = Counter()
            for text in as_bytes(batch.column(0)):
                checksums.update(run_checksums(words(text), max_words))
            for checksum, n in checksums.items():
                buckets[checksum % n_buckets] += n
        if buckets:
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets.keys(), pa.int32()), pa.array(buckets.values(), pa.int64())], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(n_buckets, np.int64)
    for bucket, n in found:
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, the logarithm of its share in the target over that in the corpus; each bucket counts once more."""
    size, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * (all_corpus + size) / ((s + 1.0) * (all_target + size))))
        for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighed(text: Column | str, gain: np.ndarray, max_words: int) -> Column:
    """The number of words and features of a text and its features' mean gain, 0 without any."""

    @F.arrow_udf(WEIGHED)
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in as_bytes(texts):
            found = words(text)
            buckets = np.array(run_checksums(found, max_words), np.int64) % len(gain)
            rows.append((len(found), len(buckets), int(gain[buckets].sum()) // max(1, len(buckets))))
        return pa.StructArray.from_arrays(
            [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 3)], ["n_words", "n_features", "weight"])

    return weigh(text)


def gumbel(doc_id: Column | str, seed: int) -> Column:
    """Noise of the standard Gumbel distribution in thousandths, from a hash of the seed and the id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    number = F.conv(F.left(F.sha2(key, 256), F.lit(8)), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``place``, their position in the given order from 1.

    Rows are dealt to tasks by ranges of that order.  Each task numbers its
    own, and the sizes of the ranges before it, one number each, are added.
    """
    local = F.monotonically_increasing_id()
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", local).checkpoint(eager=True)
    part, at = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    dealt = dealt.withColumn("_part", part).withColumn("_at", at + 1)
    sizes = dealt.groupBy("_part").agg(F.max("_at").alias("n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    return dealt.join(bounded_broadcast(before), "_part").withColumn("place", F.col("_at") + F.col("_before")).drop(
        "_part", "_at", "_before")


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, max_words: int = 1,
                     n_buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every document.

    ``rank`` numbers the drawn documents, highest score first and ties by
    ``doc_id``; it is NULL for the others.  Drawn are ``percent`` of the
    documents with ``min_words`` words or more.  NULL and empty texts have no
    features and weight 0.  Repeated rows are ranked one by one.  An empty
    target leaves the choice to the corpus's rare features.  Columns besides
    ``doc_id`` and ``text`` are not read.
    """
    gain = gains(bucket_counts(docs, max_words, n_buckets), bucket_counts(target, max_words, n_buckets))
    scored = docs.select("doc_id", weighed("text", gain, max_words).alias("w")).select(
        "doc_id", "w.*", (F.col("w.weight") + gumbel("doc_id", seed)).alias("score"),
        (F.col("w.n_words") >= min_words).alias("eligible")).checkpoint(eager=True)
    n_drawn = percent * scored.where("eligible").count() // 100
    placed = numbered(scored, F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id"))
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") <= n_drawn, F.col("place")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The drawn rows of ``docs``; settings as for ``importance_ranks``.  ``doc_id`` has to tell rows apart."""
    drawn = importance_ranks(docs, target, **settings).where("rank IS NOT NULL").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi")
