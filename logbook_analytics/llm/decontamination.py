"""Finding benchmark passages in training documents with spaced seeds.

A spaced seed is a mask that looks at some positions of a run of words and
ignores the others, so it still matches where a word at an ignored position
was replaced (Ma, Tromp and Li, "PatternHunter", 2002).  The hashes of all
masked runs of the benchmark are joined with those of the documents, and
around each hit both texts are laid side by side and the words that agree
are counted.

Benchmarks are small beside the corpus, so their hashes go to every task
that reads documents, in blocks of a fixed number of words; a larger
benchmark takes more blocks, not more memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Masks over up to ten words: 1 is compared, 0 ignored.  Together they meet every passage of 12 words with two
# of them replaced, of 15 with three, and of any length with every fifth word replaced.
SEEDS = ("111111", "1101100101", "1010011011", "110101101", "111100101")
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
FACTORS = np.random.default_rng(7).integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)
UNKNOWN = -1
BLOCK_WORDS = 500_000


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, ASCII letters in lower case, without ASCII punctuation."""
    return (text or "").encode().lower().translate(None, PUNCTUATION).split()


def seed_hashes(ids: np.ndarray, seed: str) -> np.ndarray:
    """A hash of the compared words for each place where the mask fits; 0 where one of them is unknown."""
    places = len(ids) - len(seed) + 1
    if places <= 0:
        return np.zeros(0, np.uint64)
    total, known = np.full(places, len(seed), np.uint64), np.ones(places, bool)
    for i, compared in enumerate(seed):
        if compared == "1":
            part = ids[i:i + places]
            known &= part != UNKNOWN
            total = (total ^ (part + 1).astype(np.uint64)) * FACTORS[i]
            total ^= total >> np.uint64(29)
    return np.where(known, total | np.uint64(1), np.uint64(0))


def best_run(same: np.ndarray) -> tuple[int, int]:
    """Start and end of the run in which agreeing words most outweigh the others, three to one."""
    sums = np.concatenate([[0], np.cumsum(np.where(same, 1, -3))])
    lows = np.minimum.accumulate(sums)
    end = int(np.argmax(sums - lows))
    return int(np.flatnonzero(sums[:end + 1] == lows[end])[-1]), end


class Passages:
    """The words of some benchmark items and where their masked runs begin."""

    def __init__(self, items: list[tuple[int, list[bytes]]]):
        self.names = [name for name, _ in items]
        self.number: dict[bytes, int] = {}
        self.items = [np.array([self.number.setdefault(w, len(self.number)) for w in ws], np.int64) for _, ws in items]
        self.tables = []
        for seed in SEEDS:
            runs = [seed_hashes(ids, seed) for ids in self.items]
            hashes = np.concatenate([*runs, np.zeros(0, np.uint64)])
            item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
            place = np.concatenate([*(np.arange(len(r)) for r in runs), np.zeros(0, np.int64)]).astype(np.int64)
            order = np.argsort(hashes, kind="stable")
            self.tables.append((hashes[order], item[order], place[order]))

    def overlaps(self, words: list[bytes], min_words: int, min_same: float):
        """Yields ``item, start, end, same`` of the overlaps with a document's words."""
        get = self.number.get
        ids = np.array([get(w, UNKNOWN) for w in words], np.int64)
        lined_up = set()
        for seed, (hashes, item, place) in zip(SEEDS, self.tables):
            found = seed_hashes(ids, seed)
            at = np.flatnonzero(found)
            low = np.searchsorted(hashes, found[at], "left")
            high = np.searchsorted(hashes, found[at], "right")
            for i in np.flatnonzero(high > low):
                lined_up.update((int(item[k]), int(at[i] - place[k])) for k in range(low[i], high[i]))
        for i, shift in sorted(lined_up):
            passage = self.items[i]
            first, last = max(0, -shift), min(len(passage), len(ids) - shift)
            same = passage[first:last] == ids[first + shift:last + shift]
            start, end = best_run(same)
            agreed = int(same[start:end].sum())
            if end - start >= min_words and agreed >= min_same * (end - start):
                yield self.names[i], first + shift + start, first + shift + end, agreed


def overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 12, min_same: float = 0.8) -> DataFrame:
    """``doc_id, item_id, start_word, end_word, n_same``: benchmark passages found in documents.

    A passage counts when at least ``min_words`` words in a row, counted from
    0 without punctuation, agree in a share of ``min_same`` or more.  An item
    shorter than ``min_words`` and texts that are NULL or empty give nothing.
    """
    spark = docs.sparkSession
    sizes = benchmark.select("item_id", "text", F.size(F.split("text", r"\s+")).alias("n"))
    kind, item = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {kind}, item_id {item}, start_word int, end_word int, n_same int"

    def search(shared):
        def found(batches):
            for batch in batches:
                rows = [(d.as_py(), *hit) for d, t in zip(batch.column(0), batch.column(1))
                        for hit in shared.value.overlaps(tokens(t.as_py()), min_words, min_same)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), (batch.schema.field(0).type, None, pa.int32(), pa.int32(), pa.int32()))],
                        ["doc_id", "item_id", "start_word", "end_word", "n_same"])
        return docs.select("doc_id", "text").mapInArrow(found, schema)

    result = spark.createDataFrame([], schema)
    block: list[tuple[int, list[bytes]]] = []
    held = 0
    for row in sizes.where(F.col("n") >= min_words).toLocalIterator():
        block.append((row["item_id"], tokens(row["text"])))
        held += row["n"]
        if held >= BLOCK_WORDS:
            result, block, held = result.union(search(spark.sparkContext.broadcast(Passages(block)))), [], 0
    if block:
        result = result.union(search(spark.sparkContext.broadcast(Passages(block))))
    return result.distinct()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = 12, min_same: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    found = overlaps(docs, benchmark, min_words, min_same).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
