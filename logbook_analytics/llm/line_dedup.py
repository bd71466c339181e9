"""Removing lines that repeat across documents, exactly or with one edit of a character or a word.

Characters are compared by the deletion-neighbourhood method: each line stands
for itself and for every variant with one character deleted, and two lines
within one edit (a character inserted, deleted or replaced) share a variant.
Variants are joined by hashed keys, the edit distance of joined lines is
checked, and the earliest line stays.

A variant's key adds up the hashes of its characters and its length, so
deleting any of several equal characters gives one key and a line has at
most as many keys as distinct characters.

Copies of longer lines differ by whole words.  A word's place in a line is
known by all words before it and all words after it.  Two lines are within
one word of each other when such a frame around a word of the one is also
found around a word, or a gap between words, of the other.  All lines that
share a frame are within one word of each other, so only the earliest of
them has to be known, however many they are.

Only lines that can have a partner are taken that far: one edit leaves the
first or the last half of a line as it was, so a line that shares neither
half with another has none.  Halves are counted in words where a line has
enough of them, else in characters.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.lookup import bounded_broadcast


# Lines that occur more often are looked up in a table that every task has.
FREQUENT = 1000


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, line_no`` (from 0) and ``line`` for every line that is not blank; ``digest`` tells texts apart."""
    return docs.select("doc_id", F.xxhash64("text").alias("digest"), F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(
        F.col("line").rlike(r"\S"))


def _id(line: Column) -> Column:
    """96 bits that tell lines apart."""
    return F.struct(F.xxhash64(line).alias("a"), F.hash(line).alias("b"))


def _words(line: Column) -> Column:
    return F.split(F.trim(line), r"\s+")


def _shared(keyed: DataFrame, key: Column) -> DataFrame:
    """The rows of ``keyed`` whose key occurs again, stored.  They are few, so the keys are counted alone first."""
    keyed = keyed.withColumn("_key", key)
    again = bounded_broadcast(keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_key"))
    return keyed.join(again, "_key").drop("_key").checkpoint(eager=True)


def _halves(line: Column) -> Column:
    """Keys of the halves that an edited line may share: its first and its last characters, at both roundings."""
    n = F.char_length(line)
    sizes = [F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")]
    keys = [F.xxhash64(F.lit(i), m, part(line, m)) for m in sizes for i, part in enumerate((F.left, F.right))]
    return F.array_distinct(F.array(*keys))


def _word_halves(words: Column) -> Column:
    """The same for the first and the last words."""
    n = F.size(words)
    sizes = [F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")]
    keys = [F.xxhash64(F.lit(i), m, F.slice(words, start, m)) for m in sizes for i, start in ((2, F.lit(1)), (3, n - m + 1))]
    return F.array_distinct(F.array(*keys))


def _frames(lines: DataFrame) -> DataFrame:
    """``id, first, frame``: keys of what stands around each word and each gap of ``id, first, words``."""
    # A mark before the first word, so that every gap follows something.
    placed = lines.select("id", "first", F.size("words").alias("after"),
                          F.posexplode(F.concat(F.array(F.lit("")), "words")).alias("at", "word"))
    placed = placed.withColumn("after", F.col("after") - F.col("at"))
    # Sums of 40-bit hashes of the words with their places, counted from either end; no line is long enough to overflow.
    worth = lambda place, i: F.shiftrightunsigned(F.xxhash64("word", place, F.lit(i)), 24)
    line = Window.partitionBy("id").orderBy("at")
    until = [F.sum(worth("at", i)).over(line.rowsBetween(Window.unboundedPreceding, 0)) for i in range(2)]
    since = [F.sum(worth("after", i)).over(line.rowsBetween(Window.unboundedPreceding, 0)) for i in range(2)]
    whole = [F.sum(worth("after", i)).over(Window.partitionBy("id")) for i in range(2)]
    summed = placed.select("id", "first", "at", "after", *[worth("at", i).alias(f"own{i}") for i in range(2)],
                           *[c.alias(f"until{i}") for i, c in enumerate(until)],
                           *[(w - s).alias(f"rest{i}") for i, (w, s) in enumerate(zip(whole, since))])
    rest = [F.col("after"), F.col("rest0"), F.col("rest1")]
    around_word = [F.col("at"), *[F.col(f"until{i}") - F.col(f"own{i}") for i in range(2)], *rest]
    behind_word = [F.col("at") + 1, F.col("until0"), F.col("until1"), *rest]
    key = lambda parts: F.struct(F.xxhash64(*parts).alias("a"), F.hash(*parts).alias("b"))
    return summed.select("id", "first", F.explode(F.array(key(around_word), key(behind_word))).alias("frame"))


def _variants(line: Column) -> Column:
    """Hashed keys of the line and of the line without any one of its characters."""
    worth = lambda c: F.shiftrightunsigned(F.xxhash64(c), 32)  # 32 bits, so that no sum of a line overflows
    letters = F.split(line, "")
    total = F.aggregate(letters, F.lit(0).cast("bigint"), lambda s, c: s + worth(c))
    n = F.char_length(line)
    distinct = F.array_distinct(letters)
    # What a lambda refers to is worked out for each element, so the line's own values are handed over as elements.
    whole = F.array_repeat(F.struct((n - 1).alias("n"), total.alias("total")), F.size(distinct))
    shorter = F.zip_with(distinct, whole, lambda c, w: F.xxhash64(w.n, w.total - worth(c)))
    return F.array_append(shorter, F.xxhash64(n, total))


def repeated_lines(docs: DataFrame, min_near_chars: int = 20, min_near_words: int = 8) -> DataFrame:
    """``doc_id, digest, line_no`` of every line that repeats an earlier one.

    Documents count in the order of ``doc_id`` (NULL first), then of ``digest``, a hash of the text; equal rows are one document.  A line repeats an earlier
    one when both are equal or, if it has ``min_near_chars`` characters or
    more, when one edit turns the one into the other: in a shorter line an
    edit changes what it says.  An edit inserts, deletes or replaces one
    character or, if both lines also have ``min_near_words`` words or more,
    one word.  Blank lines never count as repeated.
    """
    lines = _lines(docs)
    at = F.struct("doc_id", "digest", "line_no")
    long = F.char_length("line") >= min_near_chars
    # One edited character changes the number of words by one at most, so both lines have halves of one kind.
    n_words, none = F.size("words"), F.array().cast("array<bigint>")
    halves = F.concat(F.when(n_words <= min_near_words, _halves(F.col("line"))).otherwise(none),
                      F.when(n_words >= min_near_words, _word_halves(F.col("words"))).otherwise(none))
    # Stored flat, as nested fields take more room.
    index = lines.withColumn("words", _words(F.col("line"))).select(
        _id(F.col("line")).a.alias("a"), _id(F.col("line")).b.alias("b"), "doc_id", "digest", "line_no", F.when(long, halves).alias("halves")).checkpoint(eager=True)
    index = index.select(F.struct("a", "b").alias("id"), at.alias("at"), "halves")
    firsts = index.groupBy("id").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))

    # Lines that share a half with another line, at their first place.
    halves = index.select("id", F.explode("halves").alias("half"))
    # 64 bits of the lines' ids are enough here and keep the many rows short.
    shared = halves.groupBy("half").agg(F.min("id.a").alias("low"), F.max("id.a").alias("high")).where("low != high")
    partnered = halves.join(shared.select("half"), "half", "left_semi").select("id").distinct().withColumn("partnered", F.lit(True))
    # Most lines are neither repeated nor like another one, so what is left is small and all lines are brought together once.
    firsts = firsts.join(partnered, "id", "left").where("n > 1 OR partnered").checkpoint(eager=True)
    places = bounded_broadcast(firsts.where("partnered").select("id", F.inline(F.array("first"))))
    here = F.col("l.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("l.digest") == F.col("p.digest")) & (F.col("l.line_no") == F.col("p.line_no"))
    candidates = lines.alias("l").join(places.alias("p"), here).select(
        "id", F.struct("l.doc_id", "l.digest", "l.line_no").alias("first"), "line", _variants(F.col("line")).alias("variants")).checkpoint(eager=True)
    keyed = _shared(candidates.select("id", "first", "line", F.explode("variants").alias("key")), F.col("key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    near_by_character = a.join(
        b,
        (F.col("a.key") == F.col("b.key"))
        & (F.col("b.first") < F.col("a.first"))
        & (F.levenshtein(F.col("a.line"), F.col("b.line"), 1) >= 0),
        "left_semi",
    ).select("id")

    worded = candidates.select("id", "first", _words(F.col("line")).alias("words")).where(n_words >= min_near_words)
    frames = _shared(_frames(worded), F.col("frame.a"))
    earliest = bounded_broadcast(frames.groupBy("frame").agg(F.min("first").alias("earliest")))
    near_by_word = frames.join(earliest, "frame").where("earliest < first").select("id")
    near = near_by_character.union(near_by_word).distinct().withColumn("near", F.lit(True))

    known = firsts.drop("partnered").join(near, "id", "left").where("n > 1 OR near").checkpoint(eager=True)
    frequent = bounded_broadcast(known.where(F.col("n") > FREQUENT))
    places = index.select("id", "at")
    found = places.join(frequent, "id").union(
        places.join(frequent.select("id"), "id", "left_anti").join(known.where(F.col("n") <= FREQUENT), "id"))
    return found.where("near OR at != first").select("at.*")


def dedup_lines(docs: DataFrame, min_near_chars: int = 20, min_near_words: int = 8) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``, and their number as ``n_removed``.

    Every document stays, with an empty text when all its lines are
    repeated; a NULL text stays NULL.  Other columns stay as they are, but
    for one that is itself named ``n_removed``.
    """
    gone = repeated_lines(docs, min_near_chars, min_near_words).groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).agg(
        F.collect_set("line_no").alias("_gone"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_digest"))
    joined = docs.drop("n_removed").join(gone.hint("shuffle_hash"), same, "left")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "n_removed"]
    return joined.select(*columns, F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed"))
