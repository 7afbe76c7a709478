"""Cleaning rules, their order, the audit and strict versus drop mode, on hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from autovalue import params
from autovalue.errors import DataValidationError
from autovalue.operators import cleaning

RAW = "listing_id long, name string, company string, year string, Price string, kms_driven string, fuel_type string"


def raw(spark, rows):
    return spark.createDataFrame([(i + 1, "Tata Nano XE", "Tata", *r) for i, r in enumerate(rows)], RAW)


# Made-up listing fields for the test, one per rule and edge case.
CASES = [
    # year, Price, kms_driven, fuel_type, expected reason (None = kept)
    ("2014", "4,25,000", "28,000 kms", "Petrol", None),
    ("1800", "0", "500", "lpg", None),
    ("sale", "Ask For Price", None, None, "invalid_year"),
    ("2014.0", "80,000", "40 kms", "Petrol", "invalid_year"),
    (None, "80,000", "40 kms", "Petrol", "invalid_year"),
    ("2014", "Ask For Price", "40 kms", "Petrol", "ask_for_price"),
    ("2014", "80,000", "Petrol", None, "invalid_kms"),
    ("2014", "80,000", "45000kms", "Diesel", "invalid_kms"),
    ("2014", "80,000", "40 kms", None, "missing_fuel_type"),
    ("2014", "80,000", "40 kms", "LPG", "rare_fuel_type"),
    (" 2014", "80,000", "40 kms", "Petrol", "invalid_year"),
    ("-5", "80,000", "40 kms", "Petrol", "invalid_year"),
    ("2014\n", "80,000", "40 kms", "Petrol", "invalid_year"),
    ("٢٠١٤", "80,000", "40 kms", "Petrol", "invalid_year"),
    ("99999999999", "80,000", "40 kms", "Petrol", "invalid_year"),
    ("02014", "80,000", "40 kms", "Petrol", None),
    ("2014", "80,000", " 40 kms", "Petrol", "invalid_kms"),
    ("2014", "80,000", "12,000 km", "Petrol", None),
    ("2014", "80,000", "0 kms", "NA", "missing_fuel_type"),
    ("2014", "80,000", "0 kms", "LPG ", None),
]


def test_first_failing_rule(spark):
    tagged = cleaning.tag_listings(raw(spark, [c[:4] for c in CASES]), strict=False)
    got = {r["listing_id"]: r[cleaning.REASON] for r in tagged.collect()}
    assert [got[i + 1] for i in range(len(CASES))] == [c[4] for c in CASES]


def test_typed_values(spark):
    clean = cleaning.clean_listings(raw(spark, [CASES[0][:4], CASES[1][:4], CASES[17][:4]]))
    rows = sorted((r["year"], r["Price"], r["kms_driven"], r["fuel_type"]) for r in clean.collect())
    assert rows == [(1800, 0, 500, "lpg"), (2014, 80000, 12000, "Petrol"), (2014, 425000, 28000, "Petrol")]
    assert dict(clean.dtypes)["year"] == "int" and dict(clean.dtypes)["Price"] == "bigint"


@pytest.mark.parametrize("price", ["call me", None, "ask for price", "4.5 lakh"])
def test_strict_mode_fails_on_junk_price(spark, price):
    df = raw(spark, [("2014", price, "40 kms", "Petrol")])
    with pytest.raises(PySparkException):
        cleaning.clean_listings(df, strict=True).count()
    with pytest.raises(PySparkException):
        cleaning.clean_price(cleaning.clean_year(df), strict=True).select("listing_id").count()


def test_junk_price_behind_a_bad_year_does_not_fail(spark):
    df = raw(spark, [("sale", "call me", "40 kms", "Petrol"), ("2014", "80,000", "40 kms", "Petrol")])
    assert cleaning.clean_listings(df, strict=True).count() == 1


def test_drop_mode_reason(spark):
    df = raw(spark, [("2014", "call me", None, "Petrol"), ("2014", None, "40 kms", "Petrol")])
    assert [r[cleaning.REASON] for r in cleaning.rejected_listings(df).collect()] == ["invalid_price"] * 2


def test_na_tokens_are_exact(spark):
    rows = [(t, "80,000", "40 kms", "Petrol") for t in params.NA_TOKENS] + [("Null", "80,000", "40 kms", "Petrol"),
                                                                               (" NA", "1", "1", "Petrol")]
    out = cleaning.null_na_tokens(raw(spark, rows)).orderBy("listing_id").collect()
    assert [r["year"] for r in out] == [None] * len(params.NA_TOKENS) + ["Null", " NA"]


def test_require_columns_names_every_missing_column(spark):
    df = spark.createDataFrame([("a", "b")], "name string, price string")
    with pytest.raises(DataValidationError) as info:
        cleaning.require_columns(df)
    assert info.value.missing == ["company", "year", "Price", "kms_driven", "fuel_type"]
    assert cleaning.column_presence(["Price", "name"])[:4] == [
        ("name", True), ("company", False), ("year", False), ("Price", True)]


def test_audit_counts_add_up(spark):
    df = raw(spark, [c[:4] for c in CASES] * 3)
    tagged = cleaning.tag_listings(df, strict=False)
    audit = cleaning.drop_audit(tagged, params.DROP_MODE_REASONS).collect()
    assert [r["reason"] for r in audit] == list(params.DROP_MODE_REASONS)
    assert [r["step"] for r in audit] == [1, 2, 3, 4, 5, 6]
    kept = audit[0]["rows_kept"]
    assert audit[0]["rows_in"] == len(CASES) * 3 == kept + sum(r["rows_dropped"] for r in audit)
    assert kept == cleaning.typed_clean(tagged).count()
    by = {r["reason"]: r["rows_dropped"] for r in audit}
    assert by["invalid_price"] == 0 and by["invalid_year"] == 3 * 8


def test_single_filters_keep_order_and_extra_columns(spark):
    df = raw(spark, [CASES[0][:4]]).withColumn("extra", F.lit("x"))
    clean = cleaning.clean_listings(df)
    assert clean.columns == df.columns
    assert clean.first()["extra"] == "x"


def test_drop_rare_fuel_keeps_nulls_and_variants(spark):
    df = spark.createDataFrame([("LPG",), ("lpg",), ("LPG ",), (None,), ("CNG",)], "fuel_type string")
    assert sorted((r[0] or "") for r in cleaning.drop_rare_fuel(df).collect()) == ["", "CNG", "LPG ", "lpg"]


def test_cleaning_plan_is_one_narrow_stage(spark):
    df = raw(spark, [c[:4] for c in CASES])
    plan = cleaning.clean_listings(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan
