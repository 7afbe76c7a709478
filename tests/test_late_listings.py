"""Late ads against a brute-force running maximum in scrape order."""

from __future__ import annotations

import datetime as dt

from autovalue.operators import profiling
from autovalue.sources.tables import read_listings
from tests.conftest import assert_same_rows


def brute(rows, min_lag_days=1.0):
    seen = sorted({(i, p) for i, p in rows if p is not None})
    out, latest = [], None
    for i, p in seen:
        if latest is not None:
            lag = (latest - p) / dt.timedelta(days=1)
            if lag > min_lag_days:
                out.append((i, p, latest, lag))
        latest = p if latest is None else max(latest, p)
    return out


def test_small_rows(spark):
    t0 = dt.datetime(2024, 1, 10)
    rows = [(1, t0), (2, t0 + dt.timedelta(hours=1)), (3, t0 - dt.timedelta(days=3)), (3, t0 - dt.timedelta(days=3)),
            (4, None), (5, t0 + dt.timedelta(days=2)), (6, t0 + dt.timedelta(days=1, hours=12)),
            (7, t0 - dt.timedelta(days=30))]
    df = spark.createDataFrame(rows, "listing_id long, posted_at timestamp")
    for per_bucket in (1, 2, 100):
        got = profiling.late_listings(df, rows_per_bucket=per_bucket).collect()
        assert_same_rows(got, brute(rows))


def test_table(spark, tables_dir):
    raw = read_listings(spark, tables_dir)
    rows = [(r["listing_id"], r["posted_at"]) for r in raw.select("listing_id", "posted_at").collect()]
    got = profiling.late_listings(raw, rows_per_bucket=300).collect()
    assert len(got) > 0
    assert_same_rows(got, brute(rows))


def test_clustered_ids(spark):
    # Made-up posting times; most ids crowd into a narrow range, a few lie far away.
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, t0 + dt.timedelta(hours=i % 97) - dt.timedelta(days=(i % 13 == 0) * 5)) for i in range(1, 400)]
    rows += [(10**12 + i, t0 + dt.timedelta(days=i)) for i in range(5)]
    df = spark.createDataFrame(rows, "listing_id long, posted_at timestamp")
    for per_bucket in (7, 50, 1000):
        assert_same_rows(profiling.late_listings(df, rows_per_bucket=per_bucket).collect(), brute(rows))
