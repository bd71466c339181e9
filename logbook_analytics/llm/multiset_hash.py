"""Document fingerprints by a homomorphic multiset hash.

A paragraph (a line of the text) is hashed to a wide vector of small
numbers, and a document's fingerprint is the sum of its paragraphs' vectors,
each lane modulo a power of two.  Hence the order of paragraphs does not
matter, and a paragraph can be added to a fingerprint or taken away without
the rest of the text (Bellare and Micciancio, "A New Paradigm for
Collision-Free Hashing", 1997).

A vector has two parts, both of 30-bit lanes.  The exact lanes hold hashes of
the whole paragraph and tell documents apart.  The likeness lanes count, for
each of 128 hash bits, the paragraph's pieces that have it set; a
piece is a word with the one after it, so an edit changes two pieces only.
Such counts keep the angle between two documents' piece counts, so
fingerprints of similar documents are alike.

Everything runs as DataFrame expressions.  Texts are cut into pieces and
summed up by an ordinary hash aggregation, which adds up each document
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = r"(?=(\S{1,24}(?:\s+\S{1,24})?))\S{1,24}"  # goes on after the first word
EXACT_WORDS = 2  # of exact lanes
HASHES = 2  # of 64 bits for each piece: 128 likeness lanes
WORDS = 32 * HASHES  # of likeness lanes
# A word has two lanes, from bits 0 and 32.  The two bits above each are kept clear, so no sum runs over.
LANE_BITS = 30
ONES, LANES_MASK = 0x0000_0001_0000_0001, 0x3FFF_FFFF_3FFF_FFFF


def _long(value: int) -> Column:
    return F.lit(value).cast("bigint")


def fingerprints(docs: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and ``fingerprint``, an ``array<bigint>``, from the column ``text``.

    Rows with equal keys are parts of one document: their paragraphs are
    added together.  Blank lines do not count, so NULL, empty and blank texts
    have fingerprint zero.
    """
    paragraphs = docs.select(*keys, F.explode_outer(F.split("text", "\n")).alias("_p")).select(
        *keys, *[F.when(F.col("_p") != "", F.xxhash64("_p", F.lit(i))).alias(f"_whole{i}") for i in range(EXACT_WORDS)],
        F.regexp_extract_all("_p", F.lit(PIECE), F.lit(1)).alias("_pieces"))
    pieces = paragraphs.select(*keys, "_whole0", "_whole1", F.posexplode_outer("_pieces").alias("_at", "_piece")).select(
        *keys, *[F.when(F.coalesce("_at", F.lit(0)) == 0, F.col(f"_whole{i}")).alias(f"_whole{i}") for i in range(EXACT_WORDS)],
        *[F.when(F.col("_piece").isNotNull(), F.xxhash64("_piece", F.lit(k))).alias(f"_hash{k}") for k in range(HASHES)])

    def total(number: Column, name: str) -> Column:
        return F.coalesce(F.sum(number), F.lit(0)).alias(name)

    # Sums have 32 bits for each lane, more than any text has pieces.
    sums = [total(F.shiftrightunsigned(f"_whole{i}", 32 * j).bitwiseAND(_long(LANES_MASK >> 32)), f"_exact{i}{j}")
            for i in range(EXACT_WORDS) for j in range(2)]
    sums += [total(F.shiftrightunsigned(f"_hash{k}", j).bitwiseAND(_long(ONES)), f"_lanes{k}_{j}")
             for k in range(HASHES) for j in range(32)]
    summed = pieces.groupBy(*keys).agg(F.count("_hash0").alias("_size"), *sums)

    low = lambda name: F.col(name).bitwiseAND(_long(LANES_MASK >> 32))
    return summed.select(*keys, F.array(
        *[low(f"_exact{i}0").bitwiseOR(F.shiftleft(low(f"_exact{i}1"), 32)) for i in range(EXACT_WORDS)],
        low("_size"),
        *[F.col(f"_lanes{k}_{j}").bitwiseAND(_long(LANES_MASK)) for k in range(HASHES) for j in range(32)],
    ).alias("fingerprint"))


def _within_lanes(words: Column) -> Column:
    return F.transform(words, lambda x: x.bitwiseAND(_long(LANES_MASK)))


def add(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of both."""
    return _within_lanes(F.zip_with(a, b, lambda x, y: x + y))


def remove(a: Column, b: Column) -> Column:
    """The fingerprint ``a`` without the paragraphs of ``b``, all of which ``a`` has to hold."""
    above = _long(ONES << LANE_BITS)  # one more than each lane can hold, so none goes below zero
    return _within_lanes(F.zip_with(a, b, lambda x, y: x + above - y))


def to_text(fingerprint: Column) -> Column:
    """The fingerprint as lower-case hexadecimal digits, 16 for each number."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def _centred(fingerprint: Column) -> Column:
    """Per likeness lane, how many more pieces have the hash bit set than not, as doubles."""
    half, full = 1 << (LANE_BITS - 1), 1 << LANE_BITS
    size = F.get(fingerprint, F.lit(EXACT_WORDS))
    lane = lambda word, k: F.shiftrightunsigned(word, 32 * k).bitwiseAND(_long(full - 1))
    centre = lambda x: (F.pmod(2 * x - size + half, _long(full)) - half).cast("double")
    words = F.slice(fingerprint, EXACT_WORDS + 2, WORDS)
    return F.flatten(F.transform(words, lambda w: F.array(*[centre(lane(w, k)) for k in range(2)])))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the estimated cosine between the piece counts.

    Equal fingerprints give 1.  The estimate's standard error is below 0.09.
    """
    x, y = _centred(a), _centred(b)
    size = F.sqrt(_dot(x, x) * _dot(y, y))
    cosine = F.when(size > 0, _dot(x, y) / size).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))
