"""The DuckDB statements of all jobs, by the jobs' names."""

from __future__ import annotations

from autovalue.plans import expected_sql, market_sql


def oracle_queries() -> dict[str, str]:
    return expected_sql.BY_QUERY | market_sql.BY_QUERY
