"""Document quality by a generalised additive model with pairwise interactions.

A text is reduced to a dozen measures, each cut into bins.  Training visits
one measure after the other, again and again, and adds a small step of a
shallow tree fitted to the current errors to that measure's lookup table;
then it does the same for the pairs of measures that explain most of what is
left.  A score is the logistic of the summed table entries, so scoring is a
bin search and an addition per measure.

Null and empty texts have all measures zero and get a score like any other.
Rows are scored one by one: repeated rows get equal scores and an empty table
gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autovalue.llm.line_quality import CONTINUATION, DIGIT, LETTER, MARKS, SYMBOLS, UPPER
from autovalue.llm.samples import bounded_sample
from autovalue.llm.text_arrays import IS_SPACE, Texts, chunks, repeated, windows

TRAINING_DOCUMENTS = 20_000
BINS = 32
THRESHOLD = 0.3


def measures(column: pa.Array) -> np.ndarray:
    """One row of measures per text: length, shares of character classes, and repetition."""
    texts = Texts(column)
    n, words, lines = texts.rows, texts.words(), texts.lines()
    n_words, n_lines = np.bincount(words.row, minlength=n), np.bincount(lines.row, minlength=n)
    chars, letters = texts.count(~IS_SPACE & ~CONTINUATION), texts.count(LETTER)
    again, _ = repeated(words.row, words.hash)
    line_again, _ = repeated(lines.row, lines.hash)
    code, first = windows(words, 3)
    window_again, _ = repeated(words.row[first], code)
    same_as_last = np.zeros(len(words), bool)
    if len(words) > 1:
        same_as_last[1:] = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
    per = lambda rows, of: np.bincount(rows, minlength=n) / np.maximum(1, of)
    short = words.end - words.start <= 3
    return np.stack([
        np.log1p(n_words), np.log1p(n_lines), chars / np.maximum(1, n_words), n_words / np.maximum(1, n_lines),
        texts.count(UPPER) / np.maximum(1, letters), texts.count(DIGIT) / np.maximum(1, chars),
        texts.count(SYMBOLS) / np.maximum(1, n_words), texts.count(MARKS) / np.maximum(1, n_words),
        per(words.row[again], n_words), per(words.row[same_as_last], n_words),
        per(words.row[first][window_again], n_words), per(lines.row[line_again], n_lines),
        per(words.row[short], n_words),
    ], axis=1).astype(np.float32)


@dataclass
class AdditiveModel:
    """Bin edges and a lookup table for every measure, and tables for pairs of measures."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)], axis=1)

    def total(self, bins: np.ndarray) -> np.ndarray:
        out = np.full(len(bins), self.base)
        for j, table in enumerate(self.tables):
            out += table[bins[:, j]]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            out += table[bins[:, a], bins[:, b]]
        return out

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.total(self.bins(x)), -30, 30)))


def best_cut(error: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[float, int]:
    """Gain and place of the best cut of a run of bins in two."""
    e, w = np.cumsum(error), np.cumsum(weight)
    gain = e[:-1] ** 2 / (w[:-1] + ridge) + (e[-1] - e[:-1]) ** 2 / (w[-1] - w[:-1] + ridge)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (-np.inf, 0)


def shallow_tree(error: np.ndarray, weight: np.ndarray, ridge: float, depth: int = 2) -> np.ndarray:
    """Leaf value of every bin of a tree of at most ``depth`` levels of cuts."""
    value = error.sum() / (weight.sum() + ridge)
    gain, cut = best_cut(error, weight, ridge) if depth and len(error) > 1 else (-np.inf, 0)
    if gain <= error.sum() ** 2 / (weight.sum() + ridge) + 1e-9:
        return np.full(len(error), value)
    return np.concatenate([shallow_tree(error[:cut], weight[:cut], ridge, depth - 1),
                           shallow_tree(error[cut:], weight[cut:], ridge, depth - 1)])


def pair_tree(error: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Cut one measure, then the other on each side: gain and leaf value of every pair of bins."""
    best = (-np.inf, np.zeros_like(error))
    for flip in (False, True):
        e, w = (error.T, weight.T) if flip else (error, weight)
        _, cut = best_cut(e.sum(axis=1), w.sum(axis=1), ridge)
        value, gain = np.zeros_like(e), 0.0
        for side in (slice(0, cut), slice(cut, None)):
            leaf = shallow_tree(e[side].sum(axis=0), w[side].sum(axis=0), ridge, 1)
            value[side] = leaf
            gain += float((leaf * e[side].sum(axis=0)).sum())
        if gain > best[0]:
            best = gain, value.T if flip else value
    return best


def fit_additive(x: np.ndarray, good: np.ndarray, rounds: int = 150, pairs: int = 6, rate: float = 0.15,
                 ridge: float = 5.0) -> AdditiveModel:
    """Cyclic boosting of the single tables, then of the ``pairs`` most useful pairs."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    bins, total = model.bins(x), np.full(len(x), model.base)

    def sums(code: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(code, good - p, size), np.bincount(code, p * (1 - p), size)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            step = rate * shallow_tree(*sums(bins[:, j], len(table)), ridge)
            table += step
            total += step[bins[:, j]]

    shape = lambda a, b: (len(edges[a]) + 1, len(edges[b]) + 1)
    code = {(a, b): bins[:, a] * shape(a, b)[1] + bins[:, b] for a, b in combinations(range(x.shape[1]), 2)}
    tree = lambda p: pair_tree(*(s.reshape(shape(*p)) for s in sums(code[p], int(np.prod(shape(*p))))), ridge)
    model.pairs = sorted(code, key=lambda p: -tree(p)[0])[:pairs]
    model.pair_tables = [np.zeros(shape(*p)) for p in model.pairs]
    for _ in range(rounds // 3):
        for p, table in zip(model.pairs, model.pair_tables):
            step = rate * tree(p)[1]
            table += step
            total += step.ravel()[code[p]]
    return model


def train_quality_model(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", good: str = "good",
                        most: int = TRAINING_DOCUMENTS) -> AdditiveModel:
    """Fit on the measures of about ``most`` documents with a boolean ``good`` column.

    Without labelled documents every score is the same.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            rows = [x.tobytes() for x in measures(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(rows, pa.binary())], ["good", "x"])

    rows = bounded_sample(labelled.filter(F.col(good).isNotNull()), doc_id, most)
    sample = rows.select(F.col(text).alias("text"), F.col(good).alias("good")).mapInArrow(
        build, "good boolean, x binary").toPandas()
    width = measures(pa.array([""])).shape[1]
    x = np.frombuffer(b"".join(sample["x"]), np.float32).reshape(-1, width)
    if not len(x):
        return AdditiveModel([np.zeros(0)] * width, 0.0, [np.zeros(1)] * width)
    return fit_additive(x, sample["good"].to_numpy(float))


def score_quality(df: DataFrame, model: AdditiveModel, doc_id: str = "doc_id", text: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """``score`` (0 to 1, higher is better) and ``predicted`` of every text."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            score = model.score(measures(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    kind = df.schema[doc_id].dataType.simpleString()
    return df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        build, f"doc_id {kind}, score double, predicted int")
