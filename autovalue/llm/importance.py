"""Draw the documents that look most like a target corpus, with some chance.

Runs of words are hashed to buckets.  A bucket's gain is the log ratio of its
smoothed share in the target to that in all documents; a document's weight is
the sum of its gains.  Gumbel noise from a hash of the id turns weights to
scores, so the highest scores are a weighted sample without replacement that
every run repeats.

The lowest score drawn is found without sorting all rows: a quantile sketch
brackets it, exact counts outside the bracket confirm it or widen it, and
only the rows in the bracket are sorted.  Those drawn are then ranked.

Null texts have no words.  Documents with too few words are scored but never
drawn.  Rows that tie in score are drawn by lower id, and full repeats of a row
in any order among themselves.  Without documents or a target, nothing fails:
an empty table gives no rows, and an empty target evens out all gains.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autovalue.llm.storage import stored
from autovalue.llm.text_arrays import chunks
from autovalue.operators.ranking import ranked

BUCKETS = 10_000
RUN_WORDS = 1
LEAST_WORDS = 20
SHARE_PERCENT = 10
SEED = "2024"
SKETCH_ACCURACY = 10_000

# ASCII letters and digits, and all bytes of other characters; texts are lower-cased in ASCII first.
WORD = rb"[0-9a-z\x80-\xff]+"


def hashed_runs(df: DataFrame, doc_id: str | None, text: str, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words`` and ``runs``, the buckets of all runs of up to ``run_words`` words, repeats included."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(WORD).findall
        for batch in chunks(batches, "text"):
            codes, words, size = [], [], []
            for t in batch.column("text").cast(pa.binary()).to_pylist():
                found, before = find((t or b"").lower()), len(codes)
                codes.extend(map(zlib.crc32, found))
                for n in range(2, run_words + 1):
                    codes.extend(zlib.crc32(b" ".join(found[i:i + n])) for i in range(len(found) - n + 1))
                words.append(len(found))
                size.append(len(codes) - before)
            runs = pa.array((np.array(codes, np.int64) % buckets).astype(np.int32))
            offsets = pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.int64()),
                                              pa.ListArray.from_arrays(offsets, runs)], ["doc_id", "n_words", "runs"])

    rows = df.select((F.col(doc_id) if doc_id else F.lit(None)).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(build, "doc_id long, n_words long, runs array<int>")


def flat(runs: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a batch in one array, and where each row's begin and end."""
    offsets = runs.offsets.to_numpy()
    return runs.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]], offsets - offsets[0]


def bucket_counts(runs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs each bucket holds; a task sends one row for each bucket it met."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(flat(batch.column("runs"))[0], minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met.astype(np.int32)), pa.array(total[met])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in runs.select("runs").mapInArrow(build, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, rounded down."""
    all_corpus, all_target, n = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def weighted(runs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of a document's gains."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, cut = flat(batch.column("runs"))
            total = np.concatenate([[0], np.cumsum(gains[codes])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(np.diff(cut).astype(np.int64)),
                 pa.array(total[cut[1:]] - total[cut[:-1]])], ["doc_id", "n_words", "n_features", "weight"])

    return runs.mapInArrow(build, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: str, seed: str = SEED) -> Column:
    """Thousandths of a Gumbel variable drawn from a hash of the id, rounded down."""
    digest = F.sha2(F.concat(F.lit(seed + ":"), F.col(doc_id).cast("string")), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0))).cast("long")


def cutoff(rows: DataFrame, draws: int, total: int, accuracy: int = SKETCH_ACCURACY) -> tuple[int, int]:
    """Score and id of the last of ``draws`` rows by descending score and ascending id, of ``total`` rows."""
    at, reach = 1 - draws / total, 2 / accuracy
    while True:
        low, high = max(at - reach, 0.0), min(at + reach, 1.0)
        found = rows.agg(F.percentile_approx("score", [low, high], accuracy)).first()[0]
        # A bracket that reaches an end of the distribution is open there.
        least = found[0] if low > 0 else -2**63
        most = found[1] if high < 1 else 2**63 - 1
        above, inside = rows.agg(F.count_if(F.col("score") > most), F.count_if(F.col("score").between(least, most))).first()
        if above < draws <= above + inside:
            break
        reach *= 4
    last = ranked(rows.filter(F.col("score").between(least, most)).select("score", "doc_id"),
                  [F.col("score").desc(), F.col("doc_id").asc()]).filter(F.col("rank") == draws - above - 1).first()
    return last["score"], last["doc_id"]


def resample(df: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
             percent: int = SHARE_PERCENT, least_words: int = LEAST_WORDS, run_words: int = RUN_WORDS,
             buckets: int = BUCKETS, seed: str = SEED) -> DataFrame:
    """Score all documents and rank the ``percent`` of the long enough ones that are drawn.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``,
    from 1, which is null for documents not drawn.
    """
    runs = stored(hashed_runs(df, doc_id, text, run_words, buckets), "runs")
    gains = bucket_gains(bucket_counts(runs, buckets), bucket_counts(hashed_runs(target, None, target_text, run_words, buckets), buckets))
    scored = stored(weighted(runs, gains).withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed)), "scored")
    able = scored.filter(F.col("n_words") >= least_words)
    total = able.count()
    draws = percent * total // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not draws:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, last = cutoff(able, draws, total)
    drawn = (F.col("n_words") >= least_words) & (
        (F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= last)))
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    first = ranked(scored.filter(drawn).select(*columns), order).select(
        *columns, F.when(F.col("rank") < draws, F.col("rank") + 1).alias("rank"))
    return first.unionByName(scored.filter(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
