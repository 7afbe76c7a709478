"""Ordinary least squares from one distributed moment aggregate.

Executors compute means and population covariances of every feature and
label pair in one pass (partial aggregates merged in a tree); the driver then
solves a system whose size is the feature count only.  Working on centred
moments keeps the solve well conditioned whatever the feature scales.

When the features end in a one-hot group, ``moments_with_levels`` gets the
same moments far more cheaply: the indicators' cross products are group
counts and group sums, so one aggregate grouped by the category, over the
dense columns only, carries everything (a handful of sums per level instead
of a quadratic number of covariance buffers).

A complete one-hot group plus an intercept is collinear.  Among all
minimisers the one with the smallest coefficient norm (intercept excluded)
is returned: fit without the group's last indicator, then shift the group's
coefficients so they sum to zero and move the shift into the intercept.
Any other rank deficiency falls back to the pseudo-inverse.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearFit:
    intercept: float
    coefficients: tuple[float, ...]
    rows: int
    r2: float | None

    def linear(self, features: Sequence[Column]) -> Column:
        """``intercept + sum(coefficient * feature)`` as a column expression."""
        out = F.lit(self.intercept)
        for c, x in zip(self.coefficients, features):
            out = out + F.lit(c) * x
        return out


def moments(df: DataFrame, columns: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means and population covariance matrix of ``columns`` in one aggregate."""
    p = len(columns)
    exprs = [F.count(F.lit(1)).alias("n")]
    exprs += [F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)]
    exprs += [F.covar_pop(columns[i], columns[j]).alias(f"c{i}_{j}") for i in range(p) for j in range(i, p)]
    row = df.agg(*exprs).first()
    n = int(row["n"])
    mean = np.array([row[f"m{i}"] or 0.0 for i in range(p)], dtype=float)
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    return n, mean, cov


def level_sums(df: DataFrame, dense: Sequence[str], shifts: Sequence[float], category: str) -> list:
    """Counts, sums and sums of products of ``dense``, shifted by ``shifts``, for each value of ``category``.

    Shifts near the means keep the sums of products from cancelling.
    """
    k = len(dense)
    z = [(F.col(c) - F.lit(float(s))) for c, s in zip(dense, shifts)]
    exprs = [F.count(F.lit(1)).alias("n")]
    exprs += [F.sum(z[i]).alias(f"s{i}") for i in range(k)]
    exprs += [F.sum(z[i] * z[j]).alias(f"p{i}_{j}") for i in range(k) for j in range(i, k)]
    return df.groupBy(F.col(category).alias("_level")).agg(*exprs).collect()


def fit_within_levels(groups: list, k: int, shifts: Sequence[float], levels: Sequence[str]) -> LinearFit | None:
    """OLS of the last dense column on the others and a complete set of level indicators.

    Within a level the indicators are constant, so the dense slopes solve a
    small system of pooled within-level products, and each level's own
    intercept follows: the work grows with the number of levels, not its
    square.  None if a row has no level or the dense columns are collinear.
    """
    by_level = {g["_level"]: g for g in groups}
    if not by_level or set(by_level) != set(levels):
        return None
    n = np.array([float(by_level[v]["n"]) for v in levels])
    s = np.array([[by_level[v][f"s{i}"] or 0.0 for i in range(k)] for v in levels])
    products = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            products[i, j] = products[j, i] = sum(g[f"p{i}_{j}"] or 0.0 for g in groups)
    total = products - np.outer(s.sum(axis=0), s.sum(axis=0)) / n.sum()
    within = products - (s / n[:, None]).T @ s
    x = [i for i in range(k - 1) if total[i, i] > 0]
    if n.sum() < 2 or total[-1, -1] <= 0 or any(within[i, i] <= 1e-9 * total[i, i] for i in x):
        return None
    slope = np.zeros(k - 1)
    if x:
        scale = np.sqrt(np.diag(within)[x])
        solved, _, rank, _ = np.linalg.lstsq(within[np.ix_(x, x)] / np.outer(scale, scale), within[x, -1] / scale, rcond=None)
        if rank < len(x):
            return None
        slope[x] = solved / scale
    shift = np.asarray(shifts, dtype=float)
    own = (s[:, -1] - s[:, :-1] @ slope) / n + shift[-1] - shift[:-1] @ slope
    error = within[-1, -1] - slope @ within[:-1, -1]
    return LinearFit(float(own.mean()), tuple(float(c) for c in (*slope, *(own - own.mean()))), int(n.sum()),
                     float(1 - error / total[-1, -1]))


def moments_with_levels(groups: list, k: int, shifts: Sequence[float],
                        levels: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, means and covariance of the dense columns followed by one indicator per level.

    Rows whose category is not a level contribute to the dense moments with
    all indicators zero.
    """
    v = len(levels)
    n = sum(int(g["n"]) for g in groups)
    p = k + v
    mean, cov = np.zeros(p), np.zeros((p, p))
    if n == 0:
        return 0, mean, cov
    s_tot = np.zeros(k)
    p_tot = np.zeros((k, k))
    level_n = np.zeros(v)
    level_s = np.zeros((v, k))
    index = {lv: i for i, lv in enumerate(levels)}
    for g in groups:
        sv = np.array([g[f"s{i}"] or 0.0 for i in range(k)])
        s_tot += sv
        for i in range(k):
            for j in range(i, k):
                p_tot[i, j] += g[f"p{i}_{j}"] or 0.0
        at = index.get(g["_level"])
        if at is not None:
            level_n[at] += g["n"]
            level_s[at] += sv
    p_tot = np.triu(p_tot) + np.triu(p_tot, 1).T
    m = s_tot / n
    frac = level_n / n
    mean[:k] = m + np.asarray(shifts, dtype=float)
    mean[k:] = frac
    cov[:k, :k] = p_tot / n - np.outer(m, m)
    cross = level_s / n - np.outer(frac, m)
    cov[k:, :k] = cross
    cov[:k, k:] = cross.T
    cov[k:, k:] = np.diag(frac) - np.outer(frac, frac)
    return n, mean, cov


def solve_min_norm(cov: np.ndarray, cross: np.ndarray, one_hot: Sequence[int] = ()) -> np.ndarray:
    """Least-norm slope vector solving the centred normal equations ``cov @ b = cross``."""
    p = len(cross)
    beta = np.zeros(p)
    diag = np.diag(cov)
    active = [i for i in range(p) if diag[i] > 0]
    group = [i for i in one_hot]
    dropped = group[-1] if group else None
    reduced = [i for i in active if i != dropped]
    if reduced:
        scale = np.sqrt(diag[reduced])
        a = cov[np.ix_(reduced, reduced)] / np.outer(scale, scale)
        b = cross[reduced] / scale
        sol, _, rank, _ = np.linalg.lstsq(a, b, rcond=None)
        if rank < len(reduced):
            return np.linalg.pinv(cov) @ cross
        beta[reduced] = sol / scale
    if group:
        beta[group] -= beta[group].mean()
    return beta


def fit_least_squares(df: DataFrame, features: Sequence[str], label: str,
                      one_hot: Sequence[int] = ()) -> LinearFit:
    """OLS with intercept of ``label`` on ``features``; ``one_hot`` marks a complete indicator group."""
    n, mean, cov = moments(df, list(features) + [label])
    return fit_from_moments(n, mean, cov, one_hot)


def fit_from_moments(n: int, mean: np.ndarray, cov: np.ndarray, one_hot: Sequence[int] = ()) -> LinearFit:
    """OLS from the count, means and covariance of ``features + [label]`` (label last)."""
    p = len(mean) - 1
    sxx, sxy, syy = cov[:p, :p], cov[:p, p], cov[p, p]
    group = list(one_hot)
    if group and not _complete_group(mean, cov, group):
        group = []
    beta = solve_min_norm(sxx, sxy, group)
    intercept = float(mean[p] - beta @ mean[:p]) if n else 0.0
    return LinearFit(intercept, tuple(float(b) for b in beta), n, _r2_from_moments(n, beta, sxx, sxy, syy))


def _complete_group(mean: np.ndarray, cov: np.ndarray, group: Sequence[int]) -> bool:
    """True when the indicators sum to one on every row (mean 1, variance 0)."""
    idx = list(group)
    total_var = cov[np.ix_(idx, idx)].sum()
    return abs(mean[idx].sum() - 1.0) < 1e-9 and abs(total_var) < 1e-9


def _r2_from_moments(n: int, beta, sxx, sxy, syy) -> float | None:
    if n < 2:
        return None
    sse = syy - 2 * beta @ sxy + beta @ sxx @ beta
    if syy <= 0:
        return 1.0 if abs(sse) <= 1e-24 else 0.0
    return float(1.0 - sse / syy)
