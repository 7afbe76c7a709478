"""Physical plans: cleaning and scoring stay narrow, filters reach the scan, no Python in the hot path."""

from __future__ import annotations

from autovalue.operators import cleaning, scoring
from autovalue.operators.model import fit_price_model
from autovalue.plans.catalog import catalog_gaps
from autovalue.plans.listings import prepared_rows
from autovalue.sources.tables import read_listings, read_requests


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_reads_only_the_scan_and_never_shuffles(spark, tables_dir):
    plan = plan_of(prepared_rows(read_listings(spark, tables_dir)))
    assert "Exchange" not in plan and "Python" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_audit_prunes_columns(spark, tables_dir):
    tagged = cleaning.tag_listings(read_listings(spark, tables_dir))
    plan = plan_of(cleaning.drop_audit(tagged, ("invalid_year",)))
    scan = [line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line][0]
    assert "name" not in scan.split("ReadSchema")[-1] and "posted_at" not in scan.split("ReadSchema")[-1]


def test_scoring_broadcasts_lookups_and_keeps_requests_in_place(spark, tables_dir):
    train = prepared_rows(read_listings(spark, tables_dir))
    model = fit_price_model(train)
    plan = plan_of(scoring.score_requests(read_requests(spark, tables_dir), model))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "Python" not in plan


def test_catalog_gaps_derives_each_model_once(spark, tables_dir):
    plan = catalog_gaps(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
