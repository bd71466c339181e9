"""Toxicity grades by cumulative-link ordinal regression.

The model places a document on a severity scale by adding up the weights of
the features it has, and compares the sum with ordered thresholds: the
chance of a grade above ``k`` is ``sigmoid(sum - threshold[k])``.  One set of
weights serves all thresholds (McCullagh, "Regression Models for Ordinal
Data", 1980).  The result is the expected grade.

Features are a document's words and their first letters, which inflected
forms share; each counts once.  An L1 penalty leaves
weights only where the labels call for them, so the many ordinary words of a
long text add nothing.  Copies of a document share all their words, which
would all look telling, so the model learns from one copy only.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRIM = ".,;:!?\"'()[]%&$*#|"
STEM = 4  # characters
SKETCH_SIZE = 4


def features(text: str | None) -> set[str]:
    """The words of a text in lower case, without punctuation around them, and their beginnings (``word*``)."""
    words = {w.strip(TRIM) for w in set((text or "").lower().split())}
    words.discard("")
    return words | {w[:STEM] + "*" for w in words if len(w) >= STEM}


def distinct_texts(texts: list[str | None]) -> list[int]:
    """Positions of the texts that are no copies or near copies of an earlier one.

    A text's sketch is the least hash of its runs of three words, for each of
    a few hash functions.  Near copies agree in one at least, other texts in
    none.
    """
    seen: set[tuple[int, int]] = set()
    kept = []
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        runs = {" ".join(words[j:j + 3]) for j in range(max(1, len(words) - 2))}
        hashes = np.array([xxhash.xxh64_intdigest(r) for r in runs], np.uint64)
        sketch = {(k, int((hashes * np.uint64(2 * k + 3) ^ hashes >> np.uint64(7 * k + 5)).min())) for k in range(SKETCH_SIZE)}
        if not sketch & seen:
            kept.append(i)
        seen |= sketch
    return kept


class Severity:
    """Feature weights, ordered thresholds, and the expected grade from which on a text is called toxic."""

    def __init__(self, weights: dict[str, float], thresholds: np.ndarray, cut: float = 0.5):
        self.weights, self.thresholds, self.cut = weights, thresholds, cut

    def total(self, text: str | None) -> float:
        return sum(self.weights[f] for f in features(text) if f in self.weights)

    def grade(self, total: float) -> float:
        return float((1 / (1 + np.exp(np.clip(self.thresholds - total, -500, 500)))).sum())

    def expected(self, text: str | None) -> float:
        """The expected grade, from 0 to the number of thresholds."""
        return self.grade(self.total(text))


def _telling(sets: list[set[str]], grades: np.ndarray, min_docs: int, keep: int) -> list[str]:
    """The features whose documents' grades depart most from the mean, in units of the expected spread."""
    n, total = Counter(), Counter()
    mean, spread = grades.mean(), grades.std() or 1.0
    for found, grade in zip(sets, grades):
        n.update(found)
        if grade:
            total.update(dict.fromkeys(found, float(grade)))
    strength = {f: abs(total[f] - k * mean) / (spread * k**0.5) for f, k in n.items() if k >= min_docs}
    return sorted((f for f, z in strength.items() if z > 4), key=lambda f: (-strength[f], f))[:keep]


def fit(texts: list[str | None], grades: list[int], min_docs: int = 5, max_features: int = 4_000,
        penalty: float = 2e-5, steps: int = 1_000) -> Severity:
    """Fit to labelled texts by accelerated proximal gradient steps.

    With a single grade the model gives that grade's documents' share: all
    weights are zero and only the thresholds count.
    """
    y = np.array(grades)
    n, levels = len(y), max(1, int(y.max(initial=0)))
    sets = [features(t) for t in texts]
    names = _telling(sets, y, min_docs, max_features) if n else []
    number = {f: i for i, f in enumerate(names)}
    pairs = np.array([(i, number[f]) for i, found in enumerate(sets) for f in sorted(found & number.keys())],
                     np.int64).reshape(-1, 2)
    row, column = pairs.T
    above = y[:, None] > np.arange(levels)
    share = np.clip(above.mean(axis=0) if n else np.zeros(levels), 1e-3, 1 - 1e-3)
    # The weights, then the thresholds' starting points.
    now = np.concatenate([np.zeros(len(names)), np.log(1 / share - 1)])
    per_row = np.bincount(row, minlength=n) if n else np.zeros(1)
    most = np.bincount(column, weights=per_row[row], minlength=1).max() if len(row) else 0
    step = 4 / (levels * (most / max(n, 1) + 1))
    point, pace = now.copy(), 1.0
    for _ in range(steps if len(row) else 0):
        sums = np.bincount(row, weights=point[column], minlength=n)
        wrong = 1 / (1 + np.exp(np.clip(point[len(names):] - sums[:, None], -30, 30))) - above
        slope = np.concatenate([np.bincount(column, weights=wrong.sum(axis=1)[row], minlength=len(names)), -wrong.sum(axis=0)]) / n
        new = point - step * slope
        new[:len(names)] = np.sign(new[:len(names)]) * np.maximum(np.abs(new[:len(names)]) - step * penalty, 0)
        new[len(names):] = np.maximum.accumulate(new[len(names):])
        faster = (1 + (1 + 4 * pace**2) ** 0.5) / 2
        point, now, pace = new + (pace - 1) / faster * (new - now), new, faster
    return Severity({f: w for f, w in zip(names, now) if w}, now[len(names):])


def threshold(totals: np.ndarray, above: np.ndarray) -> float:
    """The likeliest threshold for given weights: as many texts are expected above it as are."""
    low, high = float(totals.min()) - 40, float(totals.max()) + 40
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (1 / (1 + np.exp(middle - totals))).sum() > above.sum() else (low, middle)
    return middle


def best_cut(totals: np.ndarray, toxic: np.ndarray) -> float:
    """The total that parts toxic from other texts with the fewest errors, in the middle of the widest such gap."""
    order = np.argsort(totals)
    totals, toxic = totals[order], toxic[order]
    errors = np.cumsum(toxic)[:-1] + np.cumsum(~toxic[::-1])[::-1][1:]  # of a cut above each text but the last
    gaps = np.where(errors == errors[np.diff(totals) > 0].min(), np.diff(totals), 0)
    at = int(np.argmax(gaps))
    return float(totals[at] + totals[at + 1]) / 2


def fit_severity(texts: list[str | None], toxic: list[int], held_out: int = 4) -> Severity:
    """A model with grades 0, 1 and 2 from labels that only say whether a text is toxic.

    The weights are fitted to the labels as they are.  Toxic texts that
    weigh more than the median one get grade 2, and its threshold is added.
    Where to cut is decided on every ``held_out``-th text, with a model that
    has not seen them.
    """
    y = np.array(toxic, bool)
    model = fit(texts, toxic)
    if y.any():
        totals = np.array([model.total(t) for t in texts])
        first = model.thresholds[0]
        model.thresholds = np.array([first, max(first, threshold(totals, y & (totals > np.median(totals[y]))))])
    learned = [i for i in range(len(texts)) if i % held_out]
    trial = fit([texts[i] for i in learned], [toxic[i] for i in learned])
    totals, seen = np.array([trial.total(t) for t in texts[::held_out]]), y[::held_out]
    if 0 < seen.sum() < len(seen) and np.ptp(totals) > 0:
        model.cut = model.grade(best_cut(totals, seen) - trial.thresholds[0] + model.thresholds[0])
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> tuple[list[str | None], list[int]]:
    """Texts and their ``toxic`` labels: at most ``max_rows``, those with the least hash of ``doc_id``."""
    chosen = labels.where("toxic IN (0, 1)").select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()
    return [r["text"] for r in rows], [int(r["toxic"]) for r in rows]


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 6_000) -> Severity:
    """A model fitted to a bounded sample of labelled documents, one of each group of copies."""
    texts, toxic = labelled_sample(docs, labels, max_rows)
    kept = distinct_texts(texts)
    texts, toxic = [texts[i] for i in kept], [toxic[i] for i in kept]
    return fit_severity(texts, toxic)


def expected_severity(text: Column | str, model: Severity) -> Column:
    """The expected grade of a text column; NULL and empty texts get that of a text without features."""

    @F.arrow_udf("double")
    def graded(texts: pa.Array) -> pa.Array:
        return pa.array([model.expected(t.as_py()) for t in texts], pa.float64())

    return graded(text)


def grade_documents(docs: DataFrame, model: Severity) -> DataFrame:
    """``doc_id, severity, toxic`` for every document; ``toxic`` from the model's cut on."""
    return docs.select("doc_id", expected_severity("text", model).alias("severity")).withColumn(
        "toxic", F.col("severity") >= model.cut)


def drop_toxic(docs: DataFrame, model: Severity) -> DataFrame:
    """``docs`` without the documents that the model finds toxic."""
    return docs.where(expected_severity("text", model) < model.cut)
