"""Yearly air temperature, adjusted for where and when the ships sailed.

A reading is modelled as the sum of the effects of its year, month, departure
and destination.  The effects minimise the squared errors plus the squares of
all effects but the years' (ridge regression), so a year's effect tells how
warm it was apart from its mix of months and routes.

The normal equations have one row per effect and one entry for each pair of
effects that occur together.  Spark adds them up in one pass over the
readings; their size follows the number of places, not of readings.  They are
solved by conjugate gradients with DataFrame steps, of which only sums reach
the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_finite_double, parse_int
from ..functions.text import known
from .feed import base_records
from .lookup import MAX_BROADCAST_ROWS

TOLERANCE = 1e-11


def route_readings(obs: DataFrame) -> DataFrame:
    """``year, month, origin, destination, temp`` of each record that has them all."""
    return base_records(obs.select("RecID", "Year", "Month", "VoyageFrom", "VoyageTo", "ProbTair")).select(
        parse_int("Year").alias("year"), parse_int("Month").alias("month"), known("VoyageFrom").alias("origin"),
        known("VoyageTo").alias("destination"), parse_finite_double("ProbTair").alias("temp")).dropna()


def solve(entries: DataFrame, sides: DataFrame) -> DataFrame:
    """``effect, x`` with ``sum(entries.n * x) = sides.b`` for every effect, by conjugate gradients.

    ``entries`` (``effect, other, n``) is symmetric and positive definite;
    ``sides`` holds ``effect, b`` and the diagonal entry ``d``.
    """
    now = sides.select("effect", "d", F.lit(0.0).alias("x"), F.col("b").alias("r"),
                       (F.col("b") / F.col("d")).alias("p")).checkpoint(eager=True)
    small = now.count() <= MAX_BROADCAST_ROWS
    first = None
    while True:
        steps = now.select(F.col("effect").alias("other"), "p")
        products = entries.join(F.broadcast(steps) if small else steps, "other").groupBy("effect").agg(
            F.sum(F.col("n") * F.col("p")).alias("ap"))
        now = now.join(products, "effect").checkpoint(eager=True)
        rr, ra, aa, pap = now.agg(*map(F.expr, ("sum(r * r / d)", "sum(r * ap / d)", "sum(ap * ap / d)", "sum(p * ap)"))).first()
        first = first or rr
        if not rr or rr <= TOLERANCE**2 * first:
            return now.select("effect", "x")
        a = rr / pap
        b = max(0.0, rr - 2 * a * ra + a * a * aa) / rr
        r = F.col("r") - a * F.col("ap")
        now = now.select("effect", "d", (F.col("x") + a * F.col("p")).alias("x"), r.alias("r"),
                         (r / F.col("d") + b * F.col("p")).alias("p"))


def adjusted_yearly_temperature(obs: DataFrame) -> DataFrame:
    """``year, n_readings, mean_temp, adjusted_temp`` for every year with readings.

    ``adjusted_temp`` is the year's effect, moved so that its mean over all
    readings is their mean temperature.
    """
    cells = route_readings(obs).groupBy("year", "month", "origin", "destination").agg(
        F.count(F.lit(1)).alias("n"), F.sum("temp").alias("total")).checkpoint(eager=True)
    n_all, total = cells.agg(F.sum("n"), F.sum("total")).first()
    mean = total / n_all if n_all else 0.0
    names = F.array(*[F.concat(F.lit(f"{c} "), F.col(c).cast("string")) for c in ("year", "month", "origin", "destination")])
    # A constant added to all temperatures only moves the years' effects, so the mean is taken out first.
    named = cells.select(F.explode(names).alias("effect"), names.alias("others"), "n", (F.col("total") - mean * F.col("n")).alias("b"))
    penalty = F.when(F.startswith("effect", F.lit("year ")), 0).otherwise(1)
    sides = named.groupBy("effect").agg(F.sum("b").alias("b"), F.sum("n").alias("n")).select(
        "effect", "b", (F.col("n") + penalty).alias("d"))
    entries = named.select("effect", F.explode("others").alias("other"), "n").groupBy("effect", "other").agg(
        F.sum("n").alias("n")).select(
        "effect", "other", (F.col("n") + F.when(F.col("effect") == F.col("other"), penalty).otherwise(0)).alias("n"))
    effects = solve(entries.checkpoint(eager=True), sides)
    years = cells.groupBy("year").agg(F.sum("n").alias("n_readings"), (F.sum("total") / F.sum("n")).alias("mean_temp"))
    found = years.join(effects, F.concat(F.lit("year "), F.col("year").cast("string")) == F.col("effect")).checkpoint(eager=True)
    shift = found.agg(F.sum(F.col("n_readings") * F.col("x"))).first()[0]
    return found.select("year", "n_readings", "mean_temp", (F.col("x") + (mean - (shift or 0.0) / (n_all or 1))).alias("adjusted_temp"))
