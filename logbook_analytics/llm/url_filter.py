"""URL filtering by host with a Bloom filter cascade, and by rules.

A Bloom filter answers "listed" for every listed key and for a few others.
Over a known universe of keys those few can be listed in turn: level 1
encodes the listed keys, level 2 the unlisted keys that level 1 lets
through, level 3 the listed keys that level 2 lets through, and so on until
a level lets nothing through.  The first level that lacks a key then tells
exactly whether the key is listed (Larisch et al., "CRLite", 2017).  The
cascade takes a few bits for each listed key, so the urls are judged where
they are, without joining them to the list.

Everything runs as DataFrame expressions.  A level's bits are an array of
64-bit words, which reach the rows as a scalar subquery.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS_PER_KEY = 10  # for each key of a level, of which about 1 in 100 others gets through
HASHES = 7
MAX_LEVEL_BITS = 1 << 28  # 32 MB of bits a level


def host_of(url: Column | str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _positions(key: Column, level: int, n_bits: int) -> list[Column]:
    """The bits of a key in one level: two hashes, combined in ``HASHES`` ways."""
    first = F.pmod(F.xxhash64(key, F.lit(2 * level)), F.lit(n_bits).cast("bigint"))
    step = F.pmod(F.xxhash64(key, F.lit(2 * level + 1)), F.lit(n_bits).cast("bigint"))
    return [F.pmod(first + F.lit(i) * step, F.lit(n_bits).cast("bigint")) for i in range(HASHES)]


def _encode(keys: DataFrame, level: int, n_bits: int) -> DataFrame:
    """One row with the level's bits, ``n_bits / 64`` words in an array."""
    words = (
        keys.select(F.explode(F.array(*_positions(F.col("key"), level, n_bits))).alias("bit"))
        .groupBy(F.shiftright("bit", 6).cast("int").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits"))
    )
    empty = keys.sparkSession.range(n_bits // 64).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("bigint").alias("bits"))
    full = words.union(empty).groupBy("word").agg(F.expr("bit_or(bits)").alias("bits"))
    return full.agg(F.expr("transform(array_sort(collect_list(struct(word, bits))), x -> x.bits)").alias("bits"))


class Cascade:
    """Exact membership of the keys of a universe, as a column expression."""

    def __init__(self, levels: list[tuple[int, DataFrame]]):
        self.levels = levels

    def _holds(self, key: Column, level: int) -> Column:
        n_bits, bits = self.levels[level]
        words = bits.scalar()
        found = F.lit(True)
        for at in _positions(key, level, n_bits):
            word = F.get(words, F.shiftright(at, 6).cast("int"))
            found = found & (F.getbit(word, at.bitwiseAND(F.lit(63)).cast("int")) == 1)
        return found

    def contains(self, key: Column) -> Column:
        """True for listed keys, false for the universe's others.  A key outside the universe may get either."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(~self._holds(key, level), F.lit(level % 2 == 1)).otherwise(answer)
        return answer


def build_cascade(universe: DataFrame, listed: DataFrame) -> Cascade:
    """The cascade for the distinct, non-null ``key`` values ``listed`` among those of ``universe``.

    Listed keys that the universe lacks are left out.  A level larger than
    ``MAX_LEVEL_BITS`` raises ``ValueError``: split the keys by a hash then,
    and build one cascade for each part.
    """
    universe = universe.select("key").where("key IS NOT NULL").distinct()
    inside = universe.join(listed.select("key").distinct(), "key", "left_semi").checkpoint(eager=True)
    outside = universe.join(inside, "key", "left_anti").checkpoint(eager=True)
    levels: list[tuple[int, DataFrame]] = []
    while (n := inside.count()) > 0:
        n_bits = 64 * max(1, math.ceil(n * BITS_PER_KEY / 64))
        if n_bits > MAX_LEVEL_BITS:
            raise ValueError(f"{n} keys need more than {MAX_LEVEL_BITS} bits; build a cascade for each part of the keys")
        levels.append((n_bits, _encode(inside, len(levels), n_bits).checkpoint(eager=True)))
        through = outside.where(Cascade(levels)._holds(F.col("key"), len(levels) - 1)).checkpoint(eager=True)
        inside, outside = through, inside
    return Cascade(levels)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, else NULL.

    A rule ``(verdict, host, path)`` fits its host and all hosts below it,
    when the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(start))
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def hosts_with_labels(pages: DataFrame, labels: list[str]) -> DataFrame:
    """The hosts of ``pages`` of which one label (a part between dots) is in ``labels``, as ``key``."""
    hosts = pages.select(host_of("url").alias("key")).distinct()
    return hosts.where(F.arrays_overlap(F.split("key", r"\."), F.array(*map(F.lit, labels))))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict, listed`` for every row of ``pages``.

    ``listed`` holds the blocked hosts as ``key``.  A fitting rule decides;
    without one, listed hosts are blocked and others allowed.  A NULL url or
    one without ``://`` has an empty host and path and is judged as such.
    """
    parts = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    cascade = build_cascade(parts.select(F.col("host").alias("key")), listed)
    judged = parts.withColumn("listed", cascade.contains(F.col("host"))).withColumn(
        "match", matching_rule(F.col("host"), F.col("path"), rules))
    by_list = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    return judged.select("page_id", "host", "path", F.col("match.rule").alias("rule"),
                         F.coalesce("match.verdict", by_list).alias("verdict"), "listed")
