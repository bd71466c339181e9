"""Ranked lexical search for a fixed set of queries over a corpus of any size.

The search runs the other way round: the inverted index is built over the
queries' terms and sent to every task, and documents stream through it.  Each
task keeps a heap of its best documents for each query, and the heaps are
merged.  The corpus is never indexed, shuffled or sorted.

Documents are scored by BM25 in whole numbers, so that the result does not
depend on the order of additions.  The counts behind it (documents, terms,
documents with a term) are gathered over the whole corpus first.

Queries are taken in blocks of bounded size; a larger set takes more passes,
not more memory.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import as_bytes, words

# Cells (terms times queries) of one block's index.
MAX_CELLS = 1 << 24
ALL_DOCS, ALL_TERMS = -1, -2
# Heaps are merged in so many groups for each query, then those groups.
MERGE_GROUPS = 1024
SATURATION = 12  # tenths: the k1 of BM25
LENGTH_SHARE = 25  # per cent: the b of BM25


class Queries:
    """The inverted index of some queries: how often each uses each term."""

    def __init__(self, texts: list[tuple[object, Counter]]):
        self.names = [name for name, _ in texts]
        self.number: dict[bytes, int] = {}
        for _, counts in texts:
            for term in counts:
                self.number.setdefault(term, len(self.number))
        self.uses = np.zeros((len(self.number), len(texts)), np.int64)
        for i, (_, counts) in enumerate(texts):
            for term, n in counts.items():
                self.uses[self.number[term], i] = n

    def terms_of(self, found: list[bytes]) -> tuple[list[int], list[int]]:
        """The index terms among a document's words, and how often each occurs."""
        counts = Counter(found)
        shared = self.number.keys() & counts.keys()
        return [self.number[t] for t in shared], [counts[t] for t in shared]


def blocks(queries: DataFrame) -> Iterator[Queries]:
    """The index in blocks.  Texts with one ``item_id`` are one query; a repeated row counts once."""
    block: list[tuple[object, Counter]] = []
    terms: set[bytes] = set()
    rows = queries.select("item_id", F.encode("text", "UTF-8").alias("text")).distinct().orderBy("item_id")
    for name, text in rows.toLocalIterator():
        counts = Counter(words(text and bytes(text)))
        if block and block[-1][0] == name:
            block[-1][1].update(counts)
        else:
            if block and len(terms | counts.keys()) * (len(block) + 1) > MAX_CELLS:
                yield Queries(block)
                block, terms = [], set()
            block.append((name, counts))
        terms |= counts.keys()
    if block:
        yield Queries(block)


def corpus_counts(docs: DataFrame, shared) -> dict[int, int]:
    """Documents with each index term, by its number; under ``ALL_DOCS`` and ``ALL_TERMS`` the totals."""

    def count(batches):
        total = Counter()
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                found = words(text)
                if found:
                    total[ALL_DOCS] += 1
                    total[ALL_TERMS] += len(found)
                    total.update(shared.value.terms_of(found)[0])
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array(total.keys(), pa.int32()), pa.array(total.values(), pa.int64())], ["term", "n"])

    found = docs.select("text").mapInArrow(count, "term int, n bigint").groupBy("term").agg(F.sum("n")).collect()
    return dict(map(tuple, found))


def _best(docs: DataFrame, shared, counts: dict[int, int], k: int, item_type: str) -> DataFrame:
    """Every task's ``k`` best documents for each query of a block."""
    n_docs, n_terms = counts.get(ALL_DOCS, 0), counts.get(ALL_TERMS, 0)
    weight = np.array([math.floor(1000 * math.log((2.0 * n_docs + 2) / (2.0 * counts.get(t, 0) + 1)))
                       for t in range(len(shared.value.number))], np.int64)

    def search(batches):
        queries = shared.value
        heaps: list[list] = [[] for _ in queries.names]
        bar = np.ones(len(heaps), np.int64)  # the least score that may enter
        for batch in batches:
            for doc_id, text in zip(batch.column(0), as_bytes(batch.column(1))):
                found = words(text)
                terms, times = queries.terms_of(found)
                if not terms:
                    continue
                length = 100 - LENGTH_SHARE + LENGTH_SHARE * len(found) * n_docs // n_terms
                tf = np.array(times, np.int64)
                gain = weight[terms] * (1_000_000_000 * tf // (1000 * tf + SATURATION * length))
                scores = gain @ queries.uses[terms]
                entering = np.flatnonzero(scores >= bar)
                if not len(entering):
                    continue
                name = doc_id.as_py()
                last = -math.inf if name is None else -name  # of equal scores the least id is best
                for i in entering.tolist():
                    entry = (int(scores[i]), last)
                    if len(heaps[i]) < k:
                        heapq.heappush(heaps[i], entry)
                    else:
                        heapq.heappushpop(heaps[i], entry)
                    if len(heaps[i]) == k:
                        bar[i] = heaps[i][0][0]
        rows = [(name, None if last == -math.inf else -last, score)
                for name, heap in zip(queries.names, heaps) for score, last in heap]
        if rows:
            names, ids, scores = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string() if item_type == "string" else pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(scores, pa.int64())], ["item_id", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        search, f"item_id {'string' if item_type == 'string' else 'bigint'}, doc_id bigint, score bigint")


def _ranked(rows: DataFrame, k: int, *groups) -> DataFrame:
    order = Window.partitionBy("item_id", *groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each query, from rank 1.

    ``docs`` has ``doc_id`` (a whole number) and ``text``, ``queries`` has
    ``item_id`` and ``text``; other columns are not read.  Only documents with
    a score above 0 are found; equal scores rank by ``doc_id``, a NULL id
    last.  NULL and empty texts match nothing.  A repeated document is ranked
    as often as it occurs.
    """
    spark = docs.sparkSession
    item_type = queries.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id bigint, score bigint")
    for block in blocks(queries):
        shared = spark.sparkContext.broadcast(block)
        best = _best(docs, shared, corpus_counts(docs, shared), k, item_type)
        merged = _ranked(_ranked(best, k, F.pmod(F.hash("doc_id"), F.lit(MERGE_GROUPS))), k)
        found = merged.select(F.col("item_id").cast(item_type), "rank", "doc_id", "score").checkpoint(eager=True)
        shared.unpersist()
        result = result.union(found)
    return result
