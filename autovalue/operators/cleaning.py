"""Rule-based cleaning of raw listings with a per-rule audit.

The rules run in a fixed order and each only sees the survivors of the
earlier ones.  Instead of chaining filters (whose order Catalyst may change),
one ``CASE`` expression names the first rule a row fails; the clean rows are
the ones with no reason.  The whole cleaning is therefore a single narrow
stage: no shuffle, no Python, and the reason column feeds the audit and the
quarantine table from the same expression.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autovalue import params
from autovalue.errors import DataValidationError
from autovalue.functions import text

REASON = "reject_reason"


def column_presence(columns: Sequence[str],
                    required: Sequence[str] = params.REQUIRED_COLUMNS) -> list[tuple[str, bool]]:
    """(column, present) for each required column, compared case-sensitively."""
    have = set(columns)
    return [(c, c in have) for c in required]


def require_columns(df: DataFrame, required: Sequence[str] = params.REQUIRED_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged, or raise naming every missing required column.

    Only the schema is inspected; no job is started.
    """
    missing = [c for c, ok in column_presence(df.columns, required) if not ok]
    if missing:
        raise DataValidationError(missing)
    return df


def null_na_tokens(df: DataFrame, columns: Iterable[str] = params.TEXT_COLUMNS,
                   tokens: Sequence[str] = params.NA_TOKENS) -> DataFrame:
    """Replace NA words by null in the given text columns; other columns unchanged."""
    cols = set(columns)
    return df.select(*[
        text.null_na(F.col(c), tokens).alias(c) if c in cols else F.col(c) for c in df.columns
    ])


def reject_reason(year: Column, price: Column, kms: Column, fuel: Column, *,
                  strict: bool = True,
                  sentinel: str = params.PRICE_SENTINEL,
                  excluded_fuels: Sequence[str] = params.EXCLUDED_FUELS) -> Column:
    """The first cleaning rule a row fails, or null for a clean row.

    In strict mode a row that reaches the price rule with a junk or null price
    raises instead, so the job fails; the error sits inside the ``CASE`` that
    the filter reads and therefore fires under any action.
    """
    if strict:
        bad_price = F.raise_error(F.format_string(
            "junk Price %s on a listing with a valid year (strict mode)", F.coalesce(price, F.lit("null"))))
    else:
        bad_price = F.lit("invalid_price")
    return (
        F.when(text.parse_year(year).isNull(), F.lit("invalid_year"))
        .when(price.eqNullSafe(sentinel), F.lit("ask_for_price"))
        .when(text.parse_price(price).isNull(), bad_price)
        .when(text.parse_kms(kms).isNull(), F.lit("invalid_kms"))
        .when(fuel.isNull(), F.lit("missing_fuel_type"))
        .when(fuel.isin(*excluded_fuels), F.lit("rare_fuel_type"))
    )


def tag_listings(raw: DataFrame, *, strict: bool = True, **rule_params) -> DataFrame:
    """NA words nulled, plus the ``reject_reason`` column; all values still text."""
    require_columns(raw)
    nulled = null_na_tokens(raw)
    reason = reject_reason(F.col("year"), F.col("Price"), F.col("kms_driven"), F.col("fuel_type"),
                           strict=strict, **rule_params)
    return nulled.withColumn(REASON, reason)


def typed_clean(tagged: DataFrame, pieces: int = params.TITLE_TOKENS) -> DataFrame:
    """Clean rows of a tagged table, typed: int year, bigint price and distance, truncated name."""
    typed = {
        "name": text.truncate_title(F.col("name"), pieces),
        "year": text.parse_year(F.col("year")),
        "Price": text.parse_price(F.col("Price")),
        "kms_driven": text.parse_kms(F.col("kms_driven")),
    }
    keep = [c for c in tagged.columns if c != REASON]
    return tagged.filter(F.col(REASON).isNull()).select(
        *[typed[c].alias(c) if c in typed else F.col(c) for c in keep]
    )


def clean_listings(raw: DataFrame, *, strict: bool = True, **rule_params) -> DataFrame:
    """All cleaning rules in order; duplicates, outliers and extra columns stay."""
    return typed_clean(tag_listings(raw, strict=strict, **rule_params))


def rejected_listings(raw: DataFrame, **rule_params) -> DataFrame:
    """Rows cleaning drops (drop mode), with their NA-nulled text and first failing rule."""
    return tag_listings(raw, strict=False, **rule_params).filter(F.col(REASON).isNotNull())


def clean_year(df: DataFrame) -> DataFrame:
    """Keep rows whose year is ASCII digits fitting an int, typed as int."""
    y = text.parse_year(F.col("year"))
    return df.filter(y.isNotNull()).withColumn("year", y)


def clean_price(df: DataFrame, *, strict: bool = True, sentinel: str = params.PRICE_SENTINEL) -> DataFrame:
    """Drop the price sentinel and parse the rest; junk or null prices fail in strict mode.

    The failure sits in the filter condition, so it fires whatever columns
    the consumer keeps.
    """
    p = F.col("Price")
    parsed = text.parse_price(p)
    otherwise = F.raise_error(F.format_string("junk Price %s (strict mode)", F.coalesce(p, F.lit("null")))) \
        if strict else F.lit(False)
    keep = F.when(p.eqNullSafe(sentinel), F.lit(False)).when(parsed.isNotNull(), F.lit(True)).otherwise(otherwise)
    return df.filter(keep).withColumn("Price", parsed)


def clean_kms(df: DataFrame) -> DataFrame:
    """Keep rows whose distance's first word is a whole number once commas go."""
    k = text.parse_kms(F.col("kms_driven"))
    return df.filter(k.isNotNull()).withColumn("kms_driven", k)


def drop_missing_fuel(df: DataFrame) -> DataFrame:
    return df.filter(F.col("fuel_type").isNotNull())


def truncate_name(df: DataFrame, pieces: int = params.TITLE_TOKENS) -> DataFrame:
    return df.withColumn("name", text.truncate_title(F.col("name"), pieces))


def drop_rare_fuel(df: DataFrame, excluded: Sequence[str] = params.EXCLUDED_FUELS) -> DataFrame:
    """Drop rows whose fuel is exactly on the exclusion list; nulls are kept."""
    return df.filter(F.coalesce(~F.col("fuel_type").isin(*excluded), F.lit(True)))


def drop_audit(tagged: DataFrame, reasons: Sequence[str]) -> DataFrame:
    """Rows in, rows kept and rows dropped per rule, in rule order, zeros included.

    One global aggregate (partial per task, then a single merge) followed by
    a generator that turns its one row into one row per rule.
    """
    r = F.col(REASON)
    counts = tagged.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(r.isNull()).alias("rows_kept"),
        *[F.count_if(r == name).alias(f"_d{i}") for i, name in enumerate(reasons)],
    )
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("reason"), F.col(f"_d{i}").alias("rows_dropped"))
        for i, name in enumerate(reasons)
    ])
    return counts.select(F.inline(rows), "rows_in", "rows_kept").select(
        F.col("step").cast("int"), "reason", F.col("rows_dropped").cast("bigint"),
        F.col("rows_in").cast("bigint"), F.col("rows_kept").cast("bigint"))
