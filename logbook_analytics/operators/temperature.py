"""Air temperature: monthly means, anomalies, outliers and coverage.

A reading is a row whose month (or year, or route) and temperature are both
known.  Means are sums over counts from hash aggregates with partial steps.
Where a reading must be compared with its month's normal, the per-month
statistics (one row per distinct month value) are joined back on the month;
adaptive execution sees their real size at run time and broadcasts them, so
the readings are never shuffled by a key with only a dozen values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning_sql import CLEAN_OBS_CTE
from ..functions.numbers import parse_finite_double, parse_int
from ..functions.text import known
from .lookup import bounded_broadcast
from .topk import top_k


def _one():
    return F.lit(1)


def monthly_readings(obs: DataFrame) -> DataFrame:
    """``month, temp`` for every row with both known."""
    return obs.select(
        parse_int("Month").alias("month"), parse_finite_double("ProbTair").alias("temp")
    ).dropna()


def monthly_temperature_totals(obs: DataFrame) -> DataFrame:
    """``month, temp_sum, n_readings`` for every month value, NULL month included.

    Months whose rows have no temperature stay, with 0.0 and 0.
    """
    month = parse_int("Month")
    reading = F.when(month.isNotNull(), parse_finite_double("ProbTair"))
    return obs.groupBy(month.alias("month")).agg(
        F.coalesce(F.sum(reading), F.lit(0.0)).alias("temp_sum"),
        F.count(reading).alias("n_readings"),
    )


def monthly_mean_temperature(obs: DataFrame) -> DataFrame:
    """``month, mean_temp`` for months with at least one reading."""
    return monthly_readings(obs).groupBy("month").agg(F.avg("temp").alias("mean_temp"))


def hottest_month(obs: DataFrame) -> DataFrame:
    """The month with the greatest unrounded mean; the lower month on a tie."""
    return top_k(monthly_mean_temperature(obs), ["month"], k=1, count_col="mean_temp", rank_col=None)


def monthly_mean_temperature_by_year(obs: DataFrame) -> DataFrame:
    """``year, month, mean_temp, n_readings``."""
    return (
        obs.select(
            parse_int("Year").alias("year"),
            parse_int("Month").alias("month"),
            parse_finite_double("ProbTair").alias("temp"),
        )
        .dropna()
        .groupBy("year", "month")
        .agg(F.avg("temp").alias("mean_temp"), F.count(_one()).alias("n_readings"))
    )


def yearly_temperature_anomaly(obs: DataFrame) -> DataFrame:
    """Per year, the mean of (reading minus its month's all-year mean).

    The mean anomaly of a year equals the sum over its months of
    ``sum_ym - n_ym * normal_m`` divided by its readings, so the readings are
    aggregated once per (year, month) and only that small table meets the
    monthly normals.
    """
    per_year_month = (
        obs.select(
            parse_int("Year").alias("year"),
            parse_int("Month").alias("month"),
            parse_finite_double("ProbTair").alias("temp"),
        )
        .dropna()
        .groupBy("year", "month")
        .agg(F.sum("temp").alias("s"), F.count(_one()).alias("n"))
    )
    normals = per_year_month.groupBy("month").agg((F.sum("s") / F.sum("n")).alias("normal"))
    return (
        per_year_month.join(normals, "month")
        .groupBy("year")
        .agg(
            (F.sum(F.col("s") - F.col("n") * F.col("normal")) / F.sum("n")).alias("mean_anomaly"),
            F.sum("n").cast("bigint").alias("n_readings"),
        )
    )


def route_mean_temperature(obs: DataFrame) -> DataFrame:
    """``origin, destination, mean_temp, n_readings`` per route with readings."""
    return (
        obs.select(
            known("VoyageFrom").alias("origin"),
            known("VoyageTo").alias("destination"),
            parse_finite_double("ProbTair").alias("temp"),
        )
        .dropna()
        .groupBy("origin", "destination")
        .agg(F.avg("temp").alias("mean_temp"), F.count(_one()).alias("n_readings"))
    )


def nationality_monthly_temperature(obs: DataFrame) -> DataFrame:
    """``nationality, month, n_readings, mean_temp``."""
    return (
        obs.select(
            known("Nationality").alias("nationality"),
            parse_int("Month").alias("month"),
            parse_finite_double("ProbTair").alias("temp"),
        )
        .dropna()
        .groupBy("nationality", "month")
        .agg(F.count(_one()).alias("n_readings"), F.avg("temp").alias("mean_temp"))
    )


def temperature_outliers(obs: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` population deviations from their month's mean.

    One row per outlier row, repeats each time: ``RecID, month, temp, z``.
    """
    readings = obs.select(
        "RecID", parse_int("Month").alias("month"), parse_finite_double("ProbTair").alias("temp")
    ).where(F.col("month").isNotNull() & F.col("temp").isNotNull())
    stats = bounded_broadcast(
        readings.groupBy("month").agg(F.avg("temp").alias("m"), F.stddev_pop("temp").alias("s"))
    )
    z = (F.col("temp") - F.col("m")) / F.col("s")
    return (
        readings.join(stats, "month")
        .where((F.col("s") > 0) & (F.abs(F.col("temp") - F.col("m")) > threshold * F.col("s")))
        .select("RecID", "month", "temp", z.alias("z"))
    )


def missing_temperature_share_per_year(obs: DataFrame) -> DataFrame:
    """Per known year: rows, rows without a usable temperature, and their share."""
    temp = parse_finite_double("ProbTair")
    return (
        obs.select(parse_int("Year").alias("year"), temp.isNull().alias("missing"))
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count(_one()).alias("n_obs"),
            F.count(F.when(F.col("missing"), _one())).alias("n_missing"),
        )
        .withColumn("share", F.col("n_missing") / F.col("n_obs"))
    )


# DuckDB statements ------------------------------------------------------------
# The same results as DuckDB SQL over views named after the tables; the test
# suite runs each statement and compares its rows with the query above.

MONTHLY_TEMPERATURE_TOTALS_SQL = CLEAN_OBS_CTE + """
SELECT month,
       coalesce(sum(CASE WHEN month IS NOT NULL THEN temp END), 0.0) AS temp_sum,
       count(CASE WHEN month IS NOT NULL THEN temp END) AS n_readings
FROM clean GROUP BY month
"""

MONTHLY_MEAN_TEMPERATURE_SQL = CLEAN_OBS_CTE + """
SELECT month, avg(temp) AS mean_temp FROM clean
WHERE month IS NOT NULL AND temp IS NOT NULL GROUP BY month
"""

HOTTEST_MONTH_SQL = CLEAN_OBS_CTE + """
SELECT month, avg(temp) AS mean_temp FROM clean
WHERE month IS NOT NULL AND temp IS NOT NULL GROUP BY month
ORDER BY mean_temp DESC, month LIMIT 1
"""

MONTHLY_MEAN_TEMPERATURE_BY_YEAR_SQL = CLEAN_OBS_CTE + """
SELECT year, month, avg(temp) AS mean_temp, count(*) AS n_readings FROM clean
WHERE year IS NOT NULL AND month IS NOT NULL AND temp IS NOT NULL GROUP BY year, month
"""

YEARLY_TEMPERATURE_ANOMALY_SQL = CLEAN_OBS_CTE + """
, readings AS (
  SELECT year, month, temp FROM clean
  WHERE year IS NOT NULL AND month IS NOT NULL AND temp IS NOT NULL
), normals AS (SELECT month, avg(temp) AS normal FROM readings GROUP BY month)
SELECT year, avg(temp - normal) AS mean_anomaly, count(*) AS n_readings
FROM readings JOIN normals USING (month) GROUP BY year
"""

ROUTE_MEAN_TEMPERATURE_SQL = CLEAN_OBS_CTE + """
SELECT origin, destination, avg(temp) AS mean_temp, count(*) AS n_readings FROM clean
WHERE origin IS NOT NULL AND destination IS NOT NULL AND temp IS NOT NULL
GROUP BY origin, destination
"""

NATIONALITY_MONTHLY_TEMPERATURE_SQL = CLEAN_OBS_CTE + """
SELECT nationality, month, count(*) AS n_readings, avg(temp) AS mean_temp FROM clean
WHERE nationality IS NOT NULL AND month IS NOT NULL AND temp IS NOT NULL GROUP BY nationality, month
"""

MISSING_TEMPERATURE_SHARE_PER_YEAR_SQL = CLEAN_OBS_CTE + """
SELECT year, count(*) AS n_obs, count(*) FILTER (WHERE temp IS NULL) AS n_missing,
       count(*) FILTER (WHERE temp IS NULL) / count(*) AS share
FROM clean WHERE year IS NOT NULL GROUP BY year
"""

TEMPERATURE_OUTLIERS_SQL = CLEAN_OBS_CTE + """
, readings AS (SELECT RecID, month, temp FROM clean WHERE month IS NOT NULL AND temp IS NOT NULL),
  stats AS (SELECT month, avg(temp) AS m, stddev_pop(temp) AS s FROM readings GROUP BY month)
SELECT RecID, month, temp, (temp - m) / s AS z FROM readings JOIN stats USING (month)
WHERE s > 0 AND abs(temp - m) > 3 * s
"""
