"""Cleaning and validating the raw observation table.

All operators here are narrow (no shuffle): projections and filters built from
Spark expressions, so they fuse with the scan under whole-stage code
generation and let Catalyst prune every column a query does not use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning_sql import CLEAN_OBS_CTE, DECIMAL_SHAPE_SQL, INT_SHAPE_SQL, OBS_COLUMNS_SQL, known_sql
from ..functions.numbers import is_decimal_text, is_int_text, parse_finite_double, parse_int
from ..functions.text import MISSING_MARKER, known, strip_spaces

# Columns whose values are cleaned; RecID and Remarks pass through unchanged.
CLEANED_COLUMNS = ["Nationality", "Year", "Month", "Day", "VoyageFrom", "VoyageTo", "ProbTair"]
TEXT_COLUMNS = ["Nationality", "VoyageFrom", "VoyageTo"]
INTEGER_COLUMNS = ["Year", "Month", "Day"]


class UnknownColumnError(ValueError):
    """Raised when a requested column name matches no column of the table."""


def resolve_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Map names to the table's spelling, ignoring ASCII case.

    An unknown name raises :class:`UnknownColumnError` naming it; there is no
    fallback to another column.
    """
    by_lower = {c.lower(): c for c in df.columns}
    resolved = []
    for name in names:
        actual = by_lower.get(name.lower())
        if actual is None:
            raise UnknownColumnError(f"unknown column {name!r}; table has {df.columns}")
        resolved.append(actual)
    return resolved


def select_columns(raw: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project columns by header name, in the order given, values unchanged."""
    return raw.select(*resolve_columns(raw, names))


def strip_spaces_columns(raw: DataFrame, columns: Sequence[str] = CLEANED_COLUMNS) -> DataFrame:
    """Delete every U+0020 from the given columns, keeping all rows and columns."""
    targets = set(columns)
    return raw.select(*[strip_spaces(c).alias(c) if c in targets else F.col(c) for c in raw.columns])


def drop_missing(raw: DataFrame, column: str = "VoyageFrom", marker: str = MISSING_MARKER) -> DataFrame:
    """Keep rows whose column is known after space removal; all columns as written."""
    (actual,) = resolve_columns(raw, [column])
    return raw.where(known(actual, marker).isNotNull())


def parse_numbers(raw: DataFrame) -> DataFrame:
    """``RecID`` with year and month as ``int`` and temperature as ``double``."""
    return raw.select(
        "RecID",
        parse_int("Year").alias("year"),
        parse_int("Month").alias("month"),
        parse_finite_double("ProbTair").alias("temp"),
    )


def clean_logbook(raw: DataFrame) -> DataFrame:
    """The cleaned observation table, one row per input row.

    Text columns lose every U+0020 and turn ``NA`` into NULL (the empty
    string stays a value); Year, Month and Day become integers and ProbTair a
    finite double, malformed values NULL.  RecID, Remarks and columns beyond
    the nine are unchanged.
    """
    return raw.select(
        "RecID",
        known("Nationality").alias("Nationality"),
        parse_int("Year").alias("Year"),
        parse_int("Month").alias("Month"),
        parse_int("Day").alias("Day"),
        known("VoyageFrom").alias("VoyageFrom"),
        known("VoyageTo").alias("VoyageTo"),
        parse_finite_double("ProbTair").alias("ProbTair"),
        "Remarks",
        *[c for c in raw.columns if c not in ("RecID", "Remarks", *CLEANED_COLUMNS)],
    )


def _problem_flags() -> list[tuple[str, F.Column]]:
    year, month, temp = known("Year"), known("Month"), known("ProbTair")
    short = F.lit(False)
    for c in ["RecID", *CLEANED_COLUMNS]:
        short = short | F.col(c).isNull()
    month_ok = is_int_text(month) & month.try_cast("int").between(1, 12)
    return [
        ("short_row", short),
        ("bad_year", year.isNotNull() & ~is_int_text(year)),
        ("bad_month", month.isNotNull() & ~F.coalesce(month_ok, F.lit(False))),
        ("bad_temperature", temp.isNotNull() & ~is_decimal_text(temp)),
    ]


def with_problems(raw: DataFrame, missing_fields: bool = True) -> DataFrame:
    """Raw rows plus ``reasons``: the problem codes joined by commas, or NULL.

    Without ``missing_fields``, a row that is merely short has no problem.
    """
    flags = [(code, flag) for code, flag in _problem_flags() if missing_fields or code != "short_row"]
    reasons = F.concat_ws(",", *[F.when(flag, F.lit(code)) for code, flag in flags])
    return raw.withColumn("reasons", F.nullif(reasons, F.lit("")))


def quarantine_bad_rows(raw: DataFrame) -> DataFrame:
    """Rows that are short or hold an unparsable year, month or temperature.

    Repeated bad rows appear each time, with their raw columns and reasons
    (``short_row``, ``bad_year``, ``bad_month``, ``bad_temperature``).
    """
    return with_problems(raw).where(F.col("reasons").isNotNull())


def good_rows(raw: DataFrame) -> DataFrame:
    """Rows that pass validation, cleaned."""
    return clean_logbook(with_problems(raw).where(F.col("reasons").isNull()).drop("reasons"))


def missing_value_profile(raw: DataFrame) -> DataFrame:
    """Per column except RecID: rows, NULLs, NA markers, empties, malformed.

    One pass: every count is a conditional sum in a single global aggregate
    (partial sums per task, one tiny final merge), then unpivoted.
    """
    columns = [c for c in raw.columns if c != "RecID"]
    sums = []
    for c in columns:
        cleaned = strip_spaces(c)
        other = cleaned.isNotNull() & (cleaned != MISSING_MARKER) & (cleaned != "")
        if c in ("Year", "Day"):
            malformed = other & ~is_int_text(cleaned)
        elif c == "Month":
            in_range = is_int_text(cleaned) & F.coalesce(cleaned.try_cast("int").between(1, 12), F.lit(False))
            malformed = other & ~in_range
        elif c == "ProbTair":
            malformed = other & ~is_decimal_text(cleaned)
        else:
            malformed = F.lit(False)
        for stat, cond in [
            ("n_null", cleaned.isNull()),
            ("n_na", cleaned == MISSING_MARKER),
            ("n_empty", cleaned == ""),
            ("n_malformed", malformed),
        ]:
            sums.append(F.count(F.when(cond, 1)).alias(f"{c}__{stat}"))
    totals = raw.agg(F.count(F.lit(1)).alias("n_rows"), *sums)
    stack = ", ".join(
        f"'{c}', `{c}__n_null`, `{c}__n_na`, `{c}__n_empty`, `{c}__n_malformed`" for c in columns
    )
    return totals.selectExpr(
        f"stack({len(columns)}, {stack}) as (column_name, n_null, n_na, n_empty, n_malformed)",
        "n_rows",
    ).select("column_name", "n_rows", "n_null", "n_na", "n_empty", "n_malformed")


# DuckDB statements ------------------------------------------------------------
# The same results as DuckDB SQL over views named after the tables; the test
# suite runs each statement and compares its rows with the query above.

CLEAN_LOGBOOK_SQL = CLEAN_OBS_CTE + """
SELECT RecID, nationality AS Nationality, year AS Year, month AS Month, day AS Day,
       origin AS VoyageFrom, destination AS VoyageTo, temp AS ProbTair, Remarks FROM clean
"""

PARSE_NUMBERS_SQL = CLEAN_OBS_CTE + "SELECT RecID, year, month, temp FROM clean"

SELECT_COLUMNS_SQL = "SELECT VoyageTo, Year, Nationality FROM logbook_obs"

STRIP_SPACES_SQL = """
SELECT RecID, replace(Nationality, ' ', '') AS Nationality, replace(Year, ' ', '') AS Year,
       replace(Month, ' ', '') AS Month, replace(Day, ' ', '') AS Day,
       replace(VoyageFrom, ' ', '') AS VoyageFrom, replace(VoyageTo, ' ', '') AS VoyageTo,
       replace(ProbTair, ' ', '') AS ProbTair, Remarks
FROM logbook_obs
"""

DROP_MISSING_SQL = f"SELECT * FROM logbook_obs WHERE {known_sql('VoyageFrom')} IS NOT NULL"

def _profile_row_sql(c: str) -> str:
    t = f"replace({c}, ' ', '')"
    other = f"({t} IS NOT NULL AND {t} <> 'NA' AND {t} <> '')"
    if c in ("Year", "Day"):
        bad = f"{other} AND NOT {INT_SHAPE_SQL.format(t=t)}"
    elif c == "Month":
        bad = (
            f"{other} AND NOT coalesce({INT_SHAPE_SQL.format(t=t)} AND "
            f"TRY_CAST({t} AS INTEGER) BETWEEN 1 AND 12, false)"
        )
    elif c == "ProbTair":
        bad = f"{other} AND NOT coalesce({DECIMAL_SHAPE_SQL.format(t=t)}, false)"
    else:
        bad = "false"
    return (
        f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {t} IS NULL) AS n_null, "
        f"count(*) FILTER (WHERE {t} = 'NA') AS n_na, count(*) FILTER (WHERE {t} = '') AS n_empty, "
        f"count(*) FILTER (WHERE {bad}) AS n_malformed FROM logbook_obs"
    )

MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_row_sql(c)
    for c in ["Nationality", "Year", "Month", "Day", "VoyageFrom", "VoyageTo", "ProbTair", "Remarks"]
)

def _quarantine_sql() -> str:
    t = {c: f"replace({c}, ' ', '')" for c in ["Year", "Month", "ProbTair"]}
    known = {c: f"nullif({t[c]}, 'NA')" for c in t}
    short = " OR ".join(
        f"{c} IS NULL"
        for c in ["RecID", "Nationality", "Year", "Month", "Day", "VoyageFrom", "VoyageTo", "ProbTair"]
    )
    bad_year = f"{known['Year']} IS NOT NULL AND NOT {INT_SHAPE_SQL.format(t=known['Year'])}"
    bad_month = (
        f"{known['Month']} IS NOT NULL AND NOT coalesce({INT_SHAPE_SQL.format(t=known['Month'])} AND "
        f"TRY_CAST({known['Month']} AS INTEGER) BETWEEN 1 AND 12, false)"
    )
    bad_temp = f"{known['ProbTair']} IS NOT NULL AND NOT coalesce({DECIMAL_SHAPE_SQL.format(t=known['ProbTair'])}, false)"
    reasons = (
        "concat_ws(',', "
        f"CASE WHEN {short} THEN 'short_row' END, CASE WHEN {bad_year} THEN 'bad_year' END, "
        f"CASE WHEN {bad_month} THEN 'bad_month' END, CASE WHEN {bad_temp} THEN 'bad_temperature' END)"
    )
    return f"SELECT * FROM (SELECT {OBS_COLUMNS_SQL}, nullif({reasons}, '') AS reasons FROM logbook_obs) WHERE reasons IS NOT NULL"

QUARANTINE_BAD_ROWS_SQL = _quarantine_sql()
