"""Top-k selection with deterministic tie-breaking.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: every task keeps its own k best rows and only
those k-per-task rows meet in the final merge, so nothing is sorted or
range-shuffled.  Ranks are numbered after the cut, over at most k rows.

A top-k per group uses a ranking window with a ``rank <= k`` filter, which
Spark turns into a per-task group limit before the shuffle.  It is applied to
aggregated counts, so each group holds one row per distinct key, never raw
observations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(count_col: str, keys: Sequence[str]) -> list[Column]:
    return [F.col(count_col).desc(), *[F.col(k).asc() for k in keys]]


def top_k(counts: DataFrame, keys: Sequence[str], k: int = 10, count_col: str = "n_obs",
          rank_col: str | None = "rank") -> DataFrame:
    """The k rows with the largest count, ties broken by the keys ascending.

    With ``rank_col`` set, rows are numbered 1..k in that order.
    """
    order = _order(count_col, keys)
    best = counts.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    # The window sees at most k rows: the output of the limit.
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *keys, count_col)


def top_k_per_group(counts: DataFrame, group: Sequence[str], keys: Sequence[str], k: int,
                    count_col: str = "n_obs", rank_col: str = "rank") -> DataFrame:
    """Per group, the k rows with the largest count, ties by keys ascending."""
    window = Window.partitionBy(*group).orderBy(*_order(count_col, keys))
    return (
        counts.withColumn(rank_col, F.row_number().over(window).cast("int"))
        .where(F.col(rank_col) <= k)
        .select(*group, rank_col, *keys, count_col)
    )


def best_per_group(counts: DataFrame, group: Sequence[str], keys: Sequence[str],
                   count_col: str = "n_obs") -> DataFrame:
    """Per group, the one row with the largest count, ties by keys ascending.

    A plain hash aggregate over ``min(struct(-count, keys...))``: partial
    results are merged map-side, so no group is ever gathered in one place.
    """
    best = F.min(F.struct((-F.col(count_col)).alias("neg"), *[F.col(k) for k in keys])).alias("best")
    return counts.groupBy(*group).agg(best).select(
        *group, *[F.col(f"best.{k}").alias(k) for k in keys], (-F.col("best.neg")).alias(count_col)
    )


def first_n(values: DataFrame, column: str, n: int = 5, pos_col: str = "pos",
            nulls_last: bool = False) -> DataFrame:
    """The n smallest values in binary order, numbered from 1."""
    order = F.col(column).asc_nulls_last() if nulls_last else F.col(column).asc()
    best = values.orderBy(order).limit(n)
    return best.select(F.row_number().over(Window.orderBy(order)).cast("int").alias(pos_col), column)
