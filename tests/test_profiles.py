"""Approximate cardinalities stay within 5% of the exact counts on the tables."""

from __future__ import annotations

from autovalue.plans import listings


def test_approx_within_five_percent(spark, tables_dir):
    exact = listings.listing_cardinality(spark, tables_dir).first()
    approx = listings.approx_listing_cardinality(spark, tables_dir).first()
    assert approx["rows"] == exact["rows"]
    for c in ("names", "models", "companies"):
        if exact[c] == 0:
            assert approx[c] == 0
        else:
            assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
