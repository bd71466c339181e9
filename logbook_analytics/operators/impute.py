"""Filling in missing air temperatures from records where it is known.

The model is additive and fitted with aggregations only: a record's
temperature is predicted as its month's mean plus shrunken mean residuals of
its (month, departure), (month, destination) and (month, nationality)
groups, fitted one after another on what the previous terms leave.  Each
group's correction is ``sum(residual) / (count + strength)``, so a group with
few readings stays near the month mean and noise is not learned.

Every statistic comes from one aggregate over labelled records, and the
statistics tables (one row per group) are stored, counted and joined back
by key, broadcast when they are within a row bound.  A record is a
distinct RecID: its rows are identical copies.

Held-out evaluation splits labelled records 80/20 by a hash of RecID, which
is random with respect to the data, repeatable and needs no coordination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_finite_double, parse_int
from ..functions.text import known
from .lookup import bounded_broadcast

# Groups whose residual means refine the month mean, in fitting order.
GROUPS = [("month_key", "origin"), ("month_key", "destination"), ("month_key", "nationality")]
_ABSENT = "∅"


def _key(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(_ABSENT))


def temperature_records(obs: DataFrame) -> DataFrame:
    """One row per RecID with model features and its temperature (NULL if unknown)."""
    return obs.dropDuplicates(["RecID"]).select(
        "RecID",
        _key(parse_int("Month")).alias("month_key"),
        _key(known("VoyageFrom")).alias("origin"),
        _key(known("VoyageTo")).alias("destination"),
        _key(known("Nationality")).alias("nationality"),
        parse_finite_double("ProbTair").alias("temp"),
    )


def holdout_flag(recid: Column, percent_test: int = 20) -> Column:
    """True for about ``percent_test`` percent of records, chosen by hash."""
    return F.pmod(F.xxhash64(recid), F.lit(100)) < percent_test


class TemperatureModel:
    """Fitted statistics: overall mean, month means and group corrections."""

    def __init__(self, overall: float, months: DataFrame, corrections: list[DataFrame]):
        self.overall = overall
        self.months = months
        self.corrections = corrections

    def baseline(self, records: DataFrame) -> DataFrame:
        """Records with ``base``: their month's training mean, else the overall mean."""
        month_mean = F.when(F.col("month_key") != _ABSENT, F.col("month_mean"))
        overall = F.lit(self.overall).cast("double")
        return (
            records.join(self.months, "month_key", "left")
            .withColumn("base", F.coalesce(month_mean, overall))
            .withColumn("model_base", F.coalesce(F.col("month_mean"), overall))
        )

    def predict(self, records: DataFrame) -> DataFrame:
        """Records with ``base`` and ``predicted_temp``."""
        scored = self.baseline(records)
        total = F.col("model_base")
        for (a, b), table in zip(GROUPS, self.corrections):
            name = f"d_{b}"
            scored = scored.join(table, [a, b], "left")
            total = total + F.coalesce(F.col(name), F.lit(0.0))
        return scored.withColumn("predicted_temp", total)


def fit_temperature_model(labelled: DataFrame, strength: float = 20.0) -> TemperatureModel:
    """Fit the additive shrunken-means model on records with a known temperature.

    The records are read once, for their number and sum of temperatures per
    combination of features; every term is fitted from that stored table.
    """
    features = ["month_key", *[b for _, b in GROUPS]]
    cells = labelled.groupBy(*features).agg(
        F.count(F.lit(1)).alias("n"), F.sum("temp").alias("total")).checkpoint(eager=True)
    # The overall mean is one number; it is the fallback for unseen or missing months.
    overall = cells.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()[0]
    months = bounded_broadcast(cells.groupBy("month_key").agg((F.sum("total") / F.sum("n")).alias("month_mean")))
    current = cells.join(months, "month_key").withColumn("resid", F.col("total") - F.col("n") * F.col("month_mean"))
    corrections = []
    for a, b in GROUPS:
        name = f"d_{b}"
        table = bounded_broadcast(
            current.groupBy(a, b).agg((F.sum("resid") / (F.sum("n") + F.lit(strength))).alias(name)))
        corrections.append(table)
        current = current.join(table, [a, b]).withColumn("resid", F.col("resid") - F.col("n") * F.col(name)).drop(name)
    return TemperatureModel(overall, months, corrections)


def impute_missing_temperature(obs: DataFrame) -> DataFrame:
    """``RecID, predicted_temp`` for every record without a usable temperature."""
    records = temperature_records(obs)
    model = fit_temperature_model(records.where(F.col("temp").isNotNull()))
    unlabelled = records.where(F.col("temp").isNull())
    return model.predict(unlabelled).select("RecID", "predicted_temp")


def imputation_holdout_error(obs: DataFrame, percent_test: int = 20) -> DataFrame:
    """Held-out RMSE of the model and of the month-mean baseline, one row.

    The model is fitted on the training records only; both predictors are
    scored on the same held-out records.
    """
    labelled = temperature_records(obs).where(F.col("temp").isNotNull())
    test_flag = holdout_flag(F.col("RecID"), percent_test)
    train, test = labelled.where(~test_flag), labelled.where(test_flag)
    model = fit_temperature_model(train)
    scored = model.predict(test)

    def sq(c: str) -> Column:
        return (F.col(c) - F.col("temp")) * (F.col(c) - F.col("temp"))

    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(sq("predicted_temp"))).alias("rmse_model"),
        F.sqrt(F.avg(sq("base"))).alias("rmse_month_mean"),
    ).withColumn("ratio", F.col("rmse_model") / F.col("rmse_month_mean"))
