"""Smoothed target encoding of category columns, plus the one-hot vocabulary.

For a category value seen ``n`` times with mean target ``mean``, the
encoding is ``(n * mean + m * g) / (n + m)``, where ``g`` is the mean target
over all training rows (null categories included) and ``m`` the smoothing
weight.  Unseen and null values encode as ``g``.

Fitting is one grouped aggregate with map-side partial aggregation, so a hot
category (a brand holding a third of all rows) costs one partial row per
task, not a skewed shuffle.  The fitted lookup has one row per category and
is materialised with a reliable checkpoint, so applying it never re-reads the
training data.  Applying it is a left join, broadcast only when the lookup's
row count, known from fitting, is under a bound.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autovalue import params
from autovalue.errors import NotFittedError
from autovalue.workspace import ensure_checkpoint_dir


@dataclass
class TargetEncoding:
    """Fitted encoder: a lookup ``(category, n, mean_price, encoded)`` and the global mean."""

    column: str
    smoothing: float
    global_mean: float | None
    lookup: DataFrame | None
    size: int = 0

    def _check(self):
        if self.lookup is None or self.global_mean is None:
            raise NotFittedError(f"the encoder for {self.column!r} is not fitted")

    def table(self) -> DataFrame:
        """The lookup with ``global_mean`` on every row."""
        self._check()
        return self.lookup.select("category", "n", "mean_price", "encoded",
                                  F.lit(self.global_mean).alias("global_mean"))

    def apply(self, df: DataFrame, source: str | None = None, out: str | None = None) -> DataFrame:
        """Add ``out`` (default ``<column>_encoded``): the value of the exactly equal category, else the global mean."""
        self._check()
        source = source or self.column
        out = out or f"{self.column}_encoded"
        key, val = f"_{out}_key", f"_{out}_val"
        lk = self.lookup.select(F.col("category").alias(key), F.col("encoded").alias(val))
        if self.size <= params.BROADCAST_MAX_ROWS:
            lk = F.broadcast(lk)
        joined = df.join(lk, df[source] == lk[key], "left")
        return joined.withColumn(out, F.coalesce(F.col(val), F.lit(self.global_mean))).drop(key, val)


def unfitted(column: str, smoothing: float = params.SMOOTHING) -> TargetEncoding:
    return TargetEncoding(column, smoothing, None, None)


def smoothed(n: Column, mean: Column, global_mean: Column | float, smoothing: Column | float) -> Column:
    return (n * mean + F.lit(smoothing) * F.lit(global_mean)) / (n + F.lit(smoothing))


def fit_target_encoding(train: DataFrame, column: str, target: str = "Price",
                        smoothing: float = params.SMOOTHING) -> TargetEncoding:
    """Fit one encoder: a global mean and one grouped aggregate."""
    return fit_encoders(train, [column], None, target, smoothing)[0][column]


@dataclass
class EncoderState:
    """Everything fitted from the category columns of the training rows."""

    encoders: dict[str, TargetEncoding]
    vocabulary: list[str]
    rows: int
    global_mean: float


def fit_encoders(train: DataFrame, columns: Sequence[str], vocabulary_column: str | None,
                 target: str = "Price", smoothing: float = params.SMOOTHING,
                 extra_sums: dict | None = None):
    """Fit target encoders for ``columns`` and the sorted vocabulary of ``vocabulary_column``.

    One pass: a grouping-sets aggregate computes the per-category counts and
    sums of every column, the vocabulary and the global total together.
    Returns ``(encoders, vocabulary, rows, global_mean)``; with
    ``extra_sums`` (name to column) a fifth item holds those columns' global
    sums from the same pass.
    """
    cols = list(columns) + ([vocabulary_column] if vocabulary_column else [])
    sets = [[c] for c in cols] + [[]]
    gid_of = {c: (1 << len(cols)) - 1 - (1 << (len(cols) - 1 - i)) for i, c in enumerate(cols)}
    everything = (1 << len(cols)) - 1
    extra = dict(extra_sums or {})
    # Whole prices are summed exactly: two junk prices can exceed a 64-bit sum.
    whole = isinstance(train.schema[target].dataType, T.IntegralType)
    amount = F.col(target).cast("decimal(38,0)") if whole else F.col(target)
    agg = (train.groupingSets(sets, *cols)
           .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("n"), F.sum(amount).alias("_total"),
                *[F.sum(c).alias(f"_x_{name}") for name, c in extra.items()]))
    # Materialise once (persist, then a reliable checkpoint read from the
    # cache), so the lookups never re-read the training rows and survive the
    # loss of the executors that computed them.
    ensure_checkpoint_dir(train.sparkSession)
    cached = agg.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    state = cached.checkpoint(eager=True)
    cached.unpersist()

    # One small job sizes every group of the state: the non-null categories
    # of each column, and the single global row.
    def key_of(gid: int):
        named = [c for c, g in gid_of.items() if g == gid]
        return F.col(named[0]).isNotNull() if named else F.lit(True)

    present = F.coalesce(*[F.when(F.col("_gid") == g, key_of(g)) for g in gid_of.values()], F.lit(True))
    sizes = {r["_gid"]: r["count"] for r in state.filter(present).groupBy("_gid").count().collect()}
    total_row = state.filter(F.col("_gid") == everything).first()
    rows = int(total_row["n"]) if total_row else 0
    global_mean = float(total_row["_total"]) / rows if rows else None

    encoders = {}
    for c in columns:
        gid = gid_of[c]
        lookup = (state.filter((F.col("_gid") == gid) & F.col(c).isNotNull())
                  .select(F.col(c).alias("category"), F.col("n").cast("bigint").alias("n"),
                          (F.col("_total").cast("double") / F.col("n")).alias("mean_price")))
        if global_mean is not None:
            lookup = lookup.withColumn("encoded", smoothed(F.col("n"), F.col("mean_price"), global_mean, smoothing))
        encoders[c] = TargetEncoding(c, smoothing, global_mean, lookup, int(sizes.get(gid, 0)))

    vocabulary: list[str] = []
    if vocabulary_column:
        gid = gid_of[vocabulary_column]
        values = state.filter((F.col("_gid") == gid) & F.col(vocabulary_column).isNotNull())
        vocabulary = sorted(r[0] for r in values.select(vocabulary_column).collect())
    if extra_sums is not None:
        sums = {name: (total_row[f"_x_{name}"] if total_row else None) for name in extra}
        return encoders, vocabulary, rows, global_mean, sums
    return encoders, vocabulary, rows, global_mean


def vocabulary_table(spark, vocabulary: Sequence[str], column: str = "fuel_type") -> DataFrame:
    """The vocabulary as ``(value, position)`` rows, 1-based in code-point order."""
    return spark.createDataFrame([(v, i + 1) for i, v in enumerate(vocabulary)], f"{column} string, position int")
