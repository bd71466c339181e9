"""Comparing query results as multisets of rows, with a tolerance for doubles."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ["logbook_obs", "logbook_lines", "logbook_feed", "logbook_deliveries"]


def duckdb_result(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a statement over the tables of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_normal(v) for v in row) for row in cur.fetchall()]


def spark_result(df) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a Spark DataFrame."""
    return df.columns, [tuple(_normal(v) for v in row) for row in df.collect()]


def _normal(value):
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, decimal.Decimal):
        return float(value)
    return value


def _key(row: tuple) -> tuple:
    return tuple(
        (0, 0, "") if v is None
        else (1, round(v, 6), "") if isinstance(v, (int, float)) and not isinstance(v, bool)
        else (2, 0, str(v))
        for v in row
    )


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9) -> str | None:
    """None when the two multisets agree, else a short description of the first difference."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(sorted(left, key=_key), sorted(right, key=_key)):
        if len(a) != len(b):
            return f"widths differ: {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{a} vs {b}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return f"{a} vs {b}"
            elif x != y:
                return f"{a} vs {b}"
    return None
