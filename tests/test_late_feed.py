"""Late feed rows agree with a plain scan in delivery order.

The feed files here are built by the test: a few small parquet files whose
arrival times go backwards now and then, including ties, a file whose rows
are all late and an empty file.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logbook_analytics.operators.feed import late_feed_rows
from logbook_analytics.sources.tables import FEED_COLUMNS

BASE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# Minutes after BASE of each row's arrival, file by file in delivery order.
FILES = {
    "feed-a.parquet": [0, 5, 3, 3, 9, 1, 9, 10],
    "feed-b.parquet": [2, 11, 11, 4, 12],
    "feed-c.parquet": [],
    "feed-d.parquet": [1, 1, 0],
    "feed-e.parquet": [30, 20, 25, 40, 39, 41],
}


def _write_feed(folder: str) -> None:
    rec = 0
    for name, minutes in FILES.items():
        rows = []
        for m in minutes:
            rec += 1
            rows.append({
                "RecID": str(rec), "arrived_at": BASE + dt.timedelta(minutes=m),
                "source": "ship", "Nationality": None, "Year": "1750", "Month": "1",
                "VoyageFrom": None, "VoyageTo": None, "ProbTair": None,
            })
        schema = pa.schema([
            ("RecID", pa.string()), ("arrived_at", pa.timestamp("us", tz="UTC")),
            *[(c, pa.string()) for c in FEED_COLUMNS[2:]],
        ])
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, name))


def _brute_force() -> dict[str, tuple[float, float]]:
    late = {}
    seen = None
    rec = 0
    for name in sorted(FILES):
        for m in FILES[name]:
            rec += 1
            arrived = BASE + dt.timedelta(minutes=m)
            if seen is not None and arrived < seen:
                late[str(rec)] = (seen.timestamp(), (seen - arrived).total_seconds())
            seen = arrived if seen is None else max(seen, arrived)
    return late


@pytest.mark.parametrize("block_rows", [1, 2, 3, 1 << 20])
def test_late_rows_match_a_scan(spark, scratch, block_rows):
    _write_feed(scratch)
    feed = spark.read.parquet(scratch)
    got = {
        # Naive datetimes from Spark are local time, as .timestamp() assumes.
        r["RecID"]: (r["seen_until"].timestamp(), r["late_by_seconds"])
        for r in late_feed_rows(feed, block_rows=block_rows).collect()
    }
    assert got == _brute_force()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("block_rows", [997, 1 << 20])
def test_late_rows_of_the_feed_table(spark, data_root, folder, block_rows):
    path = os.path.join(data_root, folder, "logbook_feed.parquet")
    rows = pq.read_table(path).to_pandas()
    seen = rows["arrived_at"].cummax().shift(1)
    late = rows[rows["arrived_at"] < seen]
    want = sorted(zip(late.index, ((seen[late.index] - late["arrived_at"]).dt.total_seconds()).round(6)))
    got = sorted(
        (r.row_index, round(r.late_by_seconds, 6))
        for r in late_feed_rows(spark.read.parquet(path), block_rows=block_rows)
        .select("row_index", "late_by_seconds")
        .collect()
    )
    assert got == want
