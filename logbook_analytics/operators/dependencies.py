"""Which fields of an observation determine others, and how often records break the rule.

The exceptions from "X determines Y" are the records outside the most
frequent Y of each X (Kivinen and Mannila, "Approximate Inference of
Functional Dependencies from Relations", 1995).

Records that share a field's value are brought together once for each field.
There the rules with this field in their determinant are judged, by sorting
numbers that stand for combinations of values.  A value that very many
records share is not brought together.  Two determining values are judged
where the rarer one's records are.  If both are frequent, each dependent
value is counted where its own records are, and only the greatest count
leaves the task.  Records are counted in parts, and the counts added up, only
where the dependent value is frequent too: such combinations are few.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import OBS_COLUMNS
from .cleaning import CLEAN_LOGBOOK_SQL, clean_logbook
from .feed import base_records

FIELDS = OBS_COLUMNS[1:]
# Two determining fields are judged where the first of them in this order brings records together, unless its
# value is frequent: fields with many values come first.
BY_SPREAD = ["VoyageFrom", "VoyageTo", "ProbTair", "Year", "Remarks", "Day", "Nationality", "Month"]
DETERMINANTS = [*[(f,) for f in BY_SPREAD], *combinations(BY_SPREAD, 2)]
RULES = [(x, y) for x in DETERMINANTS for y in FIELDS if y not in x]
NUMBER = {rule: i for i, rule in enumerate(RULES)}
# A value is frequent if more records than this, or than this share of them, have it.
FREQUENT, FREQUENT_SHARE = 2_000_000, 0.02
ROWS_PER_TASK = 250_000
JUDGED, COUNTED = ["rule", "a", "b", "n", "most"], ["rule", "a", "b", "value", "n"]


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where runs of equal numbers begin."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


def _encoded(table: pa.Table, frequent: dict[str, list[int]]) -> tuple[dict[str, np.ndarray], ...]:
    """Per field: its distinct values, their places for each row, and which rows have a frequent value."""
    distinct, codes, hot = {}, {}, {}
    for f in FIELDS:
        encoded = table[f].combine_chunks().dictionary_encode()
        distinct[f], codes[f] = encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)
        hot[f] = np.isin(distinct[f], frequent[f])[codes[f]]
    return distinct, codes, hot


def _combinations(distinct: dict[str, np.ndarray], codes: dict[str, np.ndarray], x: tuple[str, ...], dependents: list[str],
                  rows: np.ndarray) -> Iterator[tuple]:
    """For each rule from ``x`` to one of ``dependents``, among ``rows`` (at least one): its number, and for each combination of values
    a row with its determining values, its dependent value, how many rows have it, and where the next determining values begin."""
    key = codes[x[0]][rows] if len(x) == 1 else codes[x[0]][rows] * len(distinct[x[1]]) + codes[x[1]][rows]
    order = np.argsort(key)
    begin = _starts(key[order])
    group = np.repeat(np.arange(len(begin)), np.diff(begin, append=len(key)))
    rows = rows[order]
    for y in dependents:
        both = np.sort(group * len(distinct[y]) + codes[y][rows])
        runs = _starts(both)
        of, value = np.divmod(both[runs], len(distinct[y]))
        yield NUMBER[x, y], rows[begin[of]], distinct[y][value], np.diff(runs, append=len(both)), _starts(of)


def _batch(names: list[str], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _gathered(batches: Iterator[pa.RecordBatch], most: int | None = None) -> Iterator[pa.Table]:
    """The batches as tables of at least ``most`` rows, or as one."""
    held, n = [], 0
    for batch in batches:
        held, n = [*held, batch], n + batch.num_rows
        if most and n >= most:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def _judged(frequent: dict[str, list[int]]):
    """A function that gives ``rule, a, b, n, most`` for records that lie together by their value of ``field``.

    ``n`` records are judged, of which ``most`` keep the rule.  Where the determining values are frequent, ``a, b`` name them
    and ``most`` is for the best dependent value here; else ``a, b`` are NULL and ``most`` is final.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches):
            distinct, codes, hot = _encoded(table, frequent)
            fields = table["field"].to_numpy()
            here = {f: fields == i for i, f in enumerate(FIELDS)}
            final = []
            for x in DETERMINANTS:
                dependents = [y for y in FIELDS if y not in x]
                for i, field in enumerate(x):  # the second field's records are used where the first one's value is frequent
                    rows = np.flatnonzero(here[field] & hot[x[0]] if i else here[field])
                    if len(rows):
                        final += [(rule, None, None, len(rows), int(np.maximum.reduceat(n, begin).sum()))
                                  for rule, _, _, n, begin in _combinations(distinct, codes, x, dependents, rows)]
                both_hot = hot[x[0]] & hot[x[-1]]
                for y in dependents:
                    rows = np.flatnonzero(here[y] & both_hot)
                    if len(rows):
                        for rule, row, _, n, begin in _combinations(distinct, codes, x, [y], rows):
                            a, b = (distinct[f][codes[f][row[begin]]] for f in (x[0], x[-1]))
                            yield _batch(JUDGED, np.full(len(begin), rule), a, b, np.add.reduceat(n, begin), np.maximum.reduceat(n, begin))
            if final:
                yield _batch(JUDGED, *zip(*final))

    return judge


def _counted(frequent: dict[str, list[int]]):
    """A function that gives ``rule, a, b, value, n``: how many records have the determining values ``a, b`` and the dependent ``value``, all frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches, FREQUENT):
            distinct, codes, hot = _encoded(table, frequent)
            for x, y in RULES:
                rows = np.flatnonzero(hot[x[0]] & hot[x[-1]] & hot[y])
                if len(rows):
                    for rule, row, value, n, _ in _combinations(distinct, codes, x, [y], rows):
                        a, b = (distinct[f][codes[f][row]] for f in (x[0], x[-1]))
                        yield _batch(COUNTED, np.full(len(n), rule), a, b, value, n)

    return count


def field_dependencies(obs: DataFrame) -> DataFrame:
    """``determinant, dependent, n_exceptions, error`` for one or two determining fields and every other field.

    Fields are compared as cleaned, one record per RecID; NULL equals NULL.
    """
    # A 64-bit hash stands for a value, so that long remarks are not copied for each field.
    hashed = clean_logbook(obs).select("RecID", *[F.xxhash64(f).alias(f) for f in FIELDS])
    by_field = F.posexplode(F.array(*FIELDS)).alias("field", "value")
    n_rows = obs.count()
    shared = hashed.select(by_field).groupBy("field", "value").count().where(
        F.col("count") > min(FREQUENT, int(n_rows * FREQUENT_SHARE))).collect()  # at most 1 / FREQUENT_SHARE or n_rows / FREQUENT a field
    frequent = {f: [r["value"] for r in shared if r["field"] == i] for i, f in enumerate(FIELDS)}

    records = base_records(hashed).select(FIELDS)
    is_frequent = F.lit(False)
    for i, f in enumerate(FIELDS):
        is_frequent = is_frequent | ((F.col("field") == i) & F.col("value").isin(frequent[f]))
    together = records.select(*FIELDS, by_field).where(~is_frequent).repartition(
        1 + len(FIELDS) * n_rows // ROWS_PER_TASK, "field", "value").drop("value")
    judged = together.mapInArrow(_judged(frequent), ", ".join(f"{c} bigint" for c in JUDGED))
    counts = records.mapInArrow(_counted(frequent), ", ".join(f"{c} bigint" for c in COUNTED)).groupBy(
        "rule", "a", "b", "value").agg(F.sum("n").alias("n")).select("rule", "a", "b", "n", F.col("n").alias("most"))
    kept = F.when(F.col("a").isNull(), F.sum("most")).otherwise(F.max("most"))
    rules = judged.union(counts).groupBy("rule", "a", "b").agg(F.sum("n").alias("n"), kept.alias("kept")).groupBy("rule").agg(
        F.sum("n").alias("n"), (F.sum("n") - F.sum("kept")).alias("n_exceptions"))

    names = [F.struct(F.lit(",".join(sorted(x, key=FIELDS.index))).alias("determinant"), F.lit(y).alias("dependent")) for x, y in RULES]
    return rules.select(F.array(*names)[F.col("rule").cast("int")].alias("r"), "n_exceptions", (F.col("n_exceptions") / F.col("n")).alias("error")).select(
        "r.determinant", "r.dependent", "n_exceptions", "error")


def _rule_sql(determinant: tuple[str, ...], dependent: str) -> str:
    x = ", ".join(determinant)
    return (f"SELECT '{','.join(determinant)}' AS determinant, '{dependent}' AS dependent, "
            f"CAST(sum(n) - sum(most) AS BIGINT) AS n_exceptions, (sum(n) - sum(most)) / sum(n) AS error FROM ("
            f"SELECT sum(n) AS n, max(n) AS most FROM (SELECT {x}, {dependent}, count(*) AS n FROM records GROUP BY ALL) GROUP BY {x})")


# The same result as DuckDB SQL, one statement for each rule.
FIELD_DEPENDENCIES_SQL = f"WITH records AS MATERIALIZED (SELECT DISTINCT ON (RecID) * FROM ({CLEAN_LOGBOOK_SQL}))\n" + "\nUNION ALL\n".join(
    _rule_sql(x, y) for n in (1, 2) for x in combinations(FIELDS, n) for y in FIELDS if y not in x)
