"""Per-row checks of price requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from autovalue import params


def request_error(company: Column, model: Column, year: Column, kms: Column, fuel: Column,
                  vocabulary: Sequence[str], *,
                  min_year: int = params.MIN_YEAR, max_year: int = params.MAX_YEAR,
                  min_kms: int = params.MIN_KMS, max_kms: int = params.MAX_KMS) -> Column:
    """Name of the first failing check, or null when the request is valid.

    In order: company and model must be non-null and non-empty (blank text
    passes), year and distance must lie within inclusive bounds, and the
    fuel type must equal a vocabulary value exactly.
    """
    fuel_ok = fuel.isin(*vocabulary) if vocabulary else F.lit(False)
    return (
        F.when(company.isNull() | (company == ""), F.lit("company"))
        .when(model.isNull() | (model == ""), F.lit("model"))
        .when(year.isNull() | ~year.between(min_year, max_year), F.lit("year"))
        .when(kms.isNull() | ~kms.between(min_kms, max_kms), F.lit("kms_driven"))
        .when(fuel.isNull() | ~fuel_ok, F.lit("fuel_type"))
    )


def low_confidence(company: Column, brands: Sequence[str] = params.LOW_CONFIDENCE_BRANDS) -> Column:
    """True for an exact (case-sensitive, untrimmed) listed brand; false otherwise, null included."""
    return F.coalesce(company.isin(*brands), F.lit(False))
