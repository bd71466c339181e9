"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A document's fingerprint has a bit set when more than half of its shingles'
64-bit hashes have it set, so similar texts differ in few bits.  Pairs
within a few bits are found from distances to reference fingerprints
("pivots"), which are computed once per distinct fingerprint:

* The Hamming distance to a pivot changes by at most one for each differing
  bit.  The bits are dealt into ``max_bits + 2`` blocks, and each block has
  pivots that differ from a common origin only inside it.  Distances to a
  block's pivots, less the distance to the origin, depend on that block
  alone, so two fingerprints within ``max_bits`` have equal coordinates in
  at least two blocks.  Equal coordinates of two blocks are the join key.
* A joined pair is discarded when its distances to any further pivot differ
  by more than ``max_bits`` (the triangle inequality), and the Hamming
  distance of the rest is checked.

Exact copies share a fingerprint, which takes part once, however many
documents have it.
"""

from __future__ import annotations

from itertools import accumulate, combinations
from random import Random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components

BITS = 64
BLOCK_PIVOTS = 10
FURTHER_PIVOTS = 8


def simhash(text: str | None, shingle_words: int) -> int:
    """The unsigned fingerprint of one text; 0 when it has no words."""
    words = (text or "").encode().lower().split()  # of bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    size = min(shingle_words, len(words))
    line = memoryview(b" ".join(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b - 1], 42) for a, b in zip(starts, ends[size - 1:])]
    total = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[i:i + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a bigint with the fingerprint's bits; 0 for NULL and texts without words."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


def _literal(unsigned: int) -> Column:
    return F.lit(unsigned - (1 << BITS) if unsigned >> (BITS - 1) else unsigned).cast("bigint")


def _distance(pivot: int) -> Column:
    return F.bit_count(F.col("fp").bitwiseXOR(_literal(pivot)))


def pivot_table(fps: DataFrame, max_bits: int, seed: int = 1) -> DataFrame:
    """Distinct ``fp`` with its join keys (array ``keys``) and its distances ``d0, d1, ...`` to further pivots."""
    random = Random(seed)
    origin = random.getrandbits(BITS)
    n_blocks = max_bits + 2
    edges = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    coordinates = []
    for low, high in zip(edges, edges[1:]):
        pivots = [origin ^ (random.getrandbits(high - low) << low) for _ in range(BLOCK_PIVOTS)]
        coordinates.append([_distance(p) - _distance(origin) for p in pivots])
    keys = [F.xxhash64(F.lit(100 * a + b), *coordinates[a], *coordinates[b])
            for a, b in combinations(range(n_blocks), 2)]
    further = [_distance(random.getrandbits(BITS)).cast("tinyint").alias(f"d{i}") for i in range(FURTHER_PIVOTS)]
    return fps.select("fp", F.array(*keys).alias("keys"), *further)


def close_pairs(fps: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a < b`` of the distinct fingerprints ``fp`` that differ in at most ``max_bits`` bits."""
    keyed = pivot_table(fps, max_bits).withColumn("key", F.explode("keys")).drop("keys")
    a, b = keyed.alias("a"), keyed.alias("b")
    gaps = [F.abs(F.col(f"a.d{i}") - F.col(f"b.d{i}")) for i in range(FURTHER_PIVOTS)]
    return a.join(
        b,
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.fp") < F.col("b.fp"))
        & (F.greatest(*gaps) <= max_bits)
        & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits),
    ).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id, n_links`` for every document.

    ``component_id`` is the least ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits, ``n_links`` the number of other fingerprints
    linked to the document's own.  Documents without words (NULL, empty, only
    white space) all have fingerprint zero and are linked like any others.
    Columns of ``docs`` besides ``doc_id`` and ``text`` are not read.
    """
    hashed = docs.select("doc_id", fingerprint("text", shingle_words).alias("fp")).checkpoint(eager=True)
    classes = hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    pairs = close_pairs(classes.select("fp"), max_bits).checkpoint(eager=True)
    both = pairs.union(pairs.select("b", "a"))
    degrees = both.groupBy(F.col("a").alias("fp")).agg(F.count(F.lit(1)).alias("n_links"))
    grouped = connected_components(pairs).withColumnRenamed("node", "fp")
    labelled = classes.join(grouped, "fp", "left").join(degrees, "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    least = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = labelled.join(least, "component").select("fp", "component_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return hashed.join(found, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "n_links")


def keep_first(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the least ``doc_id``."""
    others = near_duplicates(docs, shingle_words, max_bits).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
