"""Removing long passages that occur more than once in a corpus, byte for byte.

All suffixes of all texts are sorted, but only as deep as the threshold
length: suffixes that are still equal there start repeated windows.  The sort
is a most-significant-digit radix sort over Spark.  Each pass splits the
groups by one more digit, and what is alone in its group leaves the sort.

A digit is a run of bytes, known by its hash, because equality is all that
counts.  The digits are chosen so that few suffixes need a row of their own:

1. A window's first digit is its anchor, the run of ``ANCHOR`` bytes with the
   least hash in it.  Equal windows have equal anchors at equal places.  The
   windows of a text that share an anchor follow each other and form a family.
2. The second digit is all the text that a family covers.  Families that are
   equal there repeat as a whole, whatever their number: a copied document or
   page takes part once.
3. Where different families share an anchor, for example at the edges of a
   copied passage, the windows are sorted one by one by all their bytes.

Texts are read four times: twice for the families, which takes less than
storing them all, for the windows of the third pass, and to cut out what repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.lookup import bounded_broadcast

ANCHOR = 32  # bytes
CHUNK = 1 << 16  # window starts that are hashed at a time
FAMILIES_A_TASK = 20_000  # with one anchor
WINDOWS_A_TASK = 2_000_000
PLACE_BITS = 20  # a chunk and its last window have fewer places

VALUES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


class Runs:
    """Hashes of any runs of some bytes (Karp and Rabin, 1987)."""

    powers = unpowers = np.zeros(0, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(Runs.powers) < n:
            Runs.powers, Runs.unpowers = _powers(BASE, n), _powers(UNBASE, n)
        self.sums = np.zeros(n, np.uint64)
        worth = VALUES[data]
        worth *= Runs.powers[:n - 1]
        np.cumsum(worth, out=self.sums[1:])

    def hashed(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * Runs.unpowers[starts])


def sliding_least(numbers: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` numbers in a row."""
    n, least, span = len(numbers) - width + 1, numbers, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[:n], least[width - span:width - span + n])


class Families(NamedTuple):
    """Windows in a row with one anchor: the first window's start, their number, and the two digits."""

    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    whole: np.ndarray


def _pieces(ends: np.ndarray, width: int) -> Iterator[tuple[int, int, list[int]]]:
    """Where to cut the texts that end at ``ends``: start and end of each piece, and the ends of its texts.

    Short texts go together.  A long one is cut by itself, always at the same
    places, with an overlap, so that every window lies in one piece.
    """
    begin, start, inside = 0, 0, []
    for end in ends.tolist():
        if end - begin > CHUNK and inside:
            yield begin, start, inside
            begin, inside = start, []
        if end - start > CHUNK:
            for first in range(start, end - width + 1, CHUNK):
                last = min(first + CHUNK + width - 1, end)
                yield first, last, [last]
            begin = end
        else:
            inside.append(end)
        start = end
    if inside:
        yield begin, start, inside


def families(data: np.ndarray, ends: np.ndarray, width: int) -> Iterator[tuple[Families, Runs, int]]:
    """The families of the texts that lie in ``data`` up to each of ``ends``, a piece at a time.

    With each piece come the hashes of its bytes and its first place.
    """
    low = np.uint64((1 << PLACE_BITS) - 1)
    for first, last, inside in _pieces(ends, width):
        n = last - first - width + 1
        if n <= 0:
            continue
        part = data[first:last]
        edges = np.array([0, *(end - first for end in inside)])
        crosses = np.zeros(len(part) + 1, np.int64)  # from where on a window would leave its text
        np.add.at(crosses, np.maximum(edges[:-1], edges[1:] - width + 1), 1)
        np.add.at(crosses, edges[1:], -1)
        starts = np.flatnonzero(np.cumsum(crosses)[:n] == 0)
        if not len(starts):
            continue
        runs = Runs(part)
        count = len(part) - ANCHOR + 1
        hashes = runs.hashed(slice(0, count), slice(ANCHOR, ANCHOR + count))
        # Equal hashes order by place, so every window has one anchor.
        anchors = (sliding_least(hashes & ~low | np.arange(count, dtype=np.uint64), width - ANCHOR + 1) & low)[starts]
        heads = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)]))
        size = np.diff(np.append(heads, len(starts)))
        start, anchor = starts[heads], anchors[heads].astype(np.int64)
        covered = runs.hashed(start, start + size + width - 1)
        whole = _mixed(covered ^ ((anchor - start) * 1024 + size).astype(np.uint64))
        yield Families(start, size, hashes[anchor], whole), runs, first


def _laid_out(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text ends."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets[1:] - offsets[0]


def _signed(numbers: np.ndarray) -> pa.Array:
    return pa.array(numbers.view(np.int64))


def _placed(batch: pa.RecordBatch, ends: np.ndarray, at: np.ndarray) -> list[pa.Array]:
    """``doc_id, digest`` of the text at each place, and the place counted from the text's start."""
    text = np.searchsorted(ends, at, "right")
    begin = np.concatenate([[0], ends])[text]
    return [batch.column(0).take(pa.array(text)), batch.column(1).take(pa.array(text)), pa.array((at - begin).astype(np.int32))]


def _schema(texts: DataFrame, rest: str) -> str:
    return f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, digest bigint, {rest}"


def _find_families(texts: DataFrame, width: int) -> DataFrame:
    """``doc_id, digest, start, size, anchor, whole`` for every family of ``doc_id, digest, text``."""

    def find(batches):
        for batch in batches:
            data, ends = _laid_out(batch.column(2))
            for found, _, first in families(data, ends, width):
                yield pa.RecordBatch.from_arrays(
                    [*_placed(batch, ends, found.start + first), pa.array(found.size.astype(np.int32)),
                     _signed(found.anchor), _signed(found.whole)],
                    ["doc_id", "digest", "start", "size", "anchor", "whole"])

    return texts.mapInArrow(find, _schema(texts, "start int, size int, anchor bigint, whole bigint"))


def _find_windows(texts: DataFrame, width: int) -> DataFrame:
    """The windows of some families: ``doc_id, digest, start``, lists ``at`` and ``window``, ``lone`` and ``deal``.

    The column ``wanted`` lists ``whole, lone, parts`` of the families.  The
    windows of a family are dealt into ``parts`` by their hash.
    """

    def find(batches):
        for batch in batches:
            data, ends = _laid_out(batch.column(2))
            wanted = batch.column(3).flatten()
            names, first_of = np.unique(wanted.field(0).to_numpy(), return_index=True)
            lone, parts = (wanted.field(i).to_numpy(zero_copy_only=False)[first_of] for i in (1, 2))
            for found, runs, first in families(data, ends, width):
                whole = found.whole.view(np.int64)
                name = np.minimum(np.searchsorted(names, whole), len(names) - 1)
                some = np.flatnonzero(names[name] == whole)
                if not len(some):
                    continue
                size, name = found.size[some], name[some]
                family = np.repeat(np.arange(len(some)), size)
                at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                start = found.start[some][family] + at
                window = runs.hashed(start, start + width)
                part = window % parts[name][family].astype(np.uint64)
                order = np.lexsort((at, part, family))
                family, part = family[order], part[order]
                heads = np.flatnonzero(np.concatenate([[True], (family[1:] != family[:-1]) | (part[1:] != part[:-1])]))
                cuts = pa.array(np.append(heads, len(order)).astype(np.int32))
                of = family[heads]
                yield pa.RecordBatch.from_arrays(
                    [*_placed(batch, ends, found.start[some][of] + first),
                     pa.ListArray.from_arrays(cuts, pa.array(at[order].astype(np.int16))),
                     pa.ListArray.from_arrays(cuts, _signed(window[order])),
                     pa.array(lone[name][of]), _signed(found.anchor[some][of] + part[heads])],
                    ["doc_id", "digest", "start", "at", "window", "lone", "deal"])

    return texts.mapInArrow(find, _schema(
        texts, "start int, at array<smallint>, window array<bigint>, lone boolean, deal bigint"))


def _equal_windows(windows: DataFrame) -> DataFrame:
    """``doc_id, digest, start, size`` of the windows in a row that have an equal in their partition and are ``lone``."""

    def find(batches):
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held).combine_chunks()
        doc_id, digest, start, at, window, lone = (rows.column(c).combine_chunks() for c in range(6))
        sizes = np.diff(at.offsets.to_numpy())
        row = np.repeat(np.arange(len(sizes)), sizes)
        hashes = window.flatten().to_numpy()
        order = np.argsort(hashes)
        same = hashes[order[1:]] == hashes[order[:-1]]
        equal = np.zeros(len(hashes), bool)
        equal[order[1:][same]] = equal[order[:-1][same]] = True
        found = np.flatnonzero(equal & lone.to_numpy(zero_copy_only=False)[row])
        if not len(found):
            return
        row, place = row[found], start.to_numpy()[row[found]] + at.flatten().to_numpy()[found]
        heads = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)]))
        of = pa.array(row[heads])
        yield pa.RecordBatch.from_arrays(
            [doc_id.take(of), digest.take(of), pa.array(place[heads].astype(np.int32)),
             pa.array(np.diff(np.append(heads, len(row))).astype(np.int32))], ["doc_id", "digest", "start", "size"])

    return windows.mapInArrow(find, _schema(windows, "start int, size int"))


def repeated_windows(texts: DataFrame, width: int) -> DataFrame:
    """``doc_id, digest, start, size``: ``size`` repeated windows in a row from byte ``start`` on.

    ``texts`` has ``doc_id``, ``digest`` (a hash of the row) and ``text``.
    """
    one = F.count(F.lit(1))
    # First pass: anchors that occur again.  They are even when all their families are equal.
    anchors = _find_families(texts, width).groupBy("anchor").agg(
        one.alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high")).where("n > 1")
    shared = bounded_broadcast(anchors.select("anchor", (F.col("low") == F.col("high")).alias("even")))
    held = _find_families(texts, width).join(shared, "anchor").checkpoint(eager=True)

    # Second pass: families that are equal as a whole.
    mixed = held.where("NOT even")
    kinds = mixed.groupBy("anchor", "whole").agg(
        one.alias("n"), F.max("size").alias("size"), F.min("digest").alias("digest")).checkpoint(eager=True)
    whole = mixed.join(kinds.where("n > 1").select("anchor", "whole"), ["anchor", "whole"])
    ranges = ["doc_id", "digest", "start", "size"]
    found = held.where("even").select(ranges).union(whole.select(ranges))

    # Third pass: windows.  One family of each kind takes part; those of a frequent anchor are dealt to several tasks.
    crowds = kinds.groupBy("anchor").agg(F.ceil(one / FAMILIES_A_TASK).alias("parts"))
    wanted = kinds.join(crowds, "anchor").groupBy("digest").agg(
        F.collect_list(F.struct("whole", (F.col("n") == 1).alias("lone"), "parts")).alias("wanted"))
    n_windows = kinds.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    windows = _find_windows(texts.join(bounded_broadcast(wanted), "digest").select("doc_id", "digest", "text", "wanted"), width)
    return found.union(_equal_windows(windows.repartition(1 + n_windows // WINDOWS_A_TASK, "deal")))


CUT = "struct<kept: binary, removed: array<struct<start: int, end: int>>>"


def _cut(text: bytes, start: np.ndarray, end: np.ndarray) -> tuple[bytes, list[tuple[int, int]]]:
    """The text without the bytes from each start to its end, and what was removed as runs that don't touch."""
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate(end[order])
    apart = np.flatnonzero(start[1:] > end[:-1])
    removed = list(zip(start[np.append(0, apart + 1)].tolist(), end[np.append(apart, len(end) - 1)].tolist()))
    edges = [0, *(edge for run in removed for edge in run), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), removed


def without_ranges(text: Column | str, starts: Column | str, sizes: Column | str, width: int) -> Column:
    """The text without the windows of ``width`` bytes that lie in the ranges, and the runs of removed bytes."""

    @F.arrow_udf(CUT)
    def cut(texts: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
        rows = []
        for text, start, size in zip(texts.cast(pa.large_string()).cast(pa.large_binary()), starts, sizes):
            if start.is_valid:
                first = start.values.to_numpy()
                kept, removed = _cut(text.as_py(), first, first + size.values.to_numpy() + width - 1)
                rows.append({"kept": kept, "removed": [{"start": a, "end": b} for a, b in removed]})
            else:
                rows.append(None)
        run = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("removed", pa.list_(run))]))

    return cut(text, starts, sizes)


def remove_repeated(docs: DataFrame, width: int = 200) -> DataFrame:
    """``doc_id, text, kept, removed`` for every document.

    A byte is removed when it lies in a string of ``width`` bytes that also
    starts anywhere else, in the same document or another one.  ``kept`` holds
    the remaining bytes in order (a cut may fall inside a character) and
    ``removed`` the removed runs from ``start`` up to ``end``, in bytes.  All
    copies go: to keep one, take out exact duplicates first.

    NULL and empty texts keep zero bytes.  Repeated rows are copies of each
    other, whatever their ``doc_id``.  Columns besides ``doc_id`` and ``text``
    are not read.
    """
    if width <= ANCHOR:
        raise ValueError(f"width has to be over {ANCHOR} bytes")
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("digest"), "text")
    found = repeated_windows(texts.where(F.octet_length("text") >= width), width)
    cuts = found.groupBy("doc_id", "digest").agg(F.collect_list(F.struct("start", "size")).alias("cuts"))
    a, b = texts.alias("a"), cuts.alias("b").hint("shuffle_hash")
    joined = a.join(b, F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.digest") == F.col("b.digest")), "left")
    touched = F.when(F.col("cuts").isNotNull(), F.col("a.text"))
    cut = without_ranges(touched, F.col("cuts.start"), F.col("cuts.size"), width)
    return joined.select("a.doc_id", "a.text", cut.alias("cut")).select(
        "doc_id", "text",
        F.coalesce("cut.kept", F.encode("text", "UTF-8"), F.lit(b"")).alias("kept"),
        F.coalesce("cut.removed", F.array().cast("array<struct<start:int,end:int>>")).alias("removed"))
