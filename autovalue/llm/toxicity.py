"""Toxicity by a counterfactual-regularised linear classifier.

A text is the set of its words and word beginnings.  Those that occur in
toxic training texts more often than chance allows become features of a
logistic regression.  For every training text that names a group, copies with
other groups' names in its place are made, and the squared changes of its
score are added to the loss.  A bare mention of a group then moves the score
as little as that of any other, which avoids false alarms on neutral text.

Null and empty texts get the score of a text without features.  Repeated rows
get equal scores and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autovalue.llm.line_quality import LETTER, descend
from autovalue.llm.samples import bounded_sample
from autovalue.llm.text_arrays import BYTE_CODES, HASH_BASE, Texts, chunks, mix

TRAINING_DOCUMENTS = 12_000
MOST_FEATURES = 4_096
BEGINNING = 6
STRICTNESS = 0.75
THRESHOLD = 0.7

# Terms that name groups; within a line they can stand for one another.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "citizens", "foreigners"),
    ("deaf", "blind", "disabled", "elderly", "young"),
)


def word_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows and codes of all words and, for longer words, of their first bytes; letters only, lower-cased."""
    texts = Texts(pc.utf8_lower(pc.fill_null(column, "")))
    words = texts.spans(~LETTER)
    long = words.end - words.start > BEGINNING + 1
    start, code, power = words.start[long], np.zeros(int(long.sum()), np.uint64), np.uint64(1)
    for k in range(BEGINNING):
        code += BYTE_CODES[texts.data[start + k]] * power
        power = np.uint64(int(power) * int(HASH_BASE) % 2**64)
    return np.concatenate([words.row, words.row[long]]), np.concatenate([words.hash, mix(code + np.uint64(1))])


@dataclass
class ToxicityModel:
    """Sorted feature codes with their weights."""

    codes: np.ndarray
    weights: np.ndarray
    base: float

    def score(self, column: pa.Array) -> np.ndarray:
        row, code = word_codes(column)
        known = np.zeros(1 << 16, bool)
        known[(self.codes >> np.uint64(48)).astype(int)] = True
        maybe = known[(code >> np.uint64(48)).astype(int)]
        row, code = row[maybe], code[maybe]
        total = np.full(len(column), self.base)
        if len(self.codes) and len(code):
            at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            hit = self.codes[at] == code
            once = np.unique(row[hit] * len(self.codes) + at[hit])
            total += np.bincount(once // len(self.codes), self.weights[once % len(self.codes)], len(column))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def telling_codes(row: np.ndarray, code: np.ndarray, toxic: np.ndarray, most: int = MOST_FEATURES) -> np.ndarray:
    """Codes whose share of toxic texts is higher than chance allows among all codes seen.

    Each (row, code) pair occurs once.  The evidence is the log-likelihood
    ratio against the overall share; it must exceed ``STRICTNESS`` times the log of
    the number of codes, so that few ordinary words pass by luck.
    """
    seen, place, n = np.unique(code, return_inverse=True, return_counts=True)
    share = np.clip(toxic.mean(), 1e-6, 1 - 1e-6)
    own = np.bincount(place, toxic[row], len(seen)) / n
    with np.errstate(divide="ignore", invalid="ignore"):
        evidence = n * (np.nan_to_num(own * np.log(own / share)) + np.nan_to_num((1 - own) * np.log((1 - own) / (1 - share))))
    evidence[own <= share] = 0
    best = np.argsort(-evidence, kind="stable")[:most]
    return np.sort(seen[best[evidence[best] > STRICTNESS * np.log(len(seen) + 1)]])


def swaps(terms: tuple[tuple[str, ...], ...]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Codes of each term and of a term that can replace it."""
    out = []
    for group in terms:
        codes = [word_codes(pa.array([t]))[1] for t in group]
        out += [(a, b) for a in codes for b in codes if a is not b]
    return out


def fit_toxicity(row: np.ndarray, code: np.ndarray, toxic: np.ndarray, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
                 penalty: float = 2e-5, fairness: float = 10.0) -> ToxicityModel:
    """Logistic regression with a penalty on score changes under swapped identity terms.

    ``row`` and ``code`` list the codes of each text once; ``toxic`` is the
    label of each text.  Toxic texts are few, so each weighs as much as the
    root of the number of others per toxic one.
    """
    pairs = swaps(terms)
    codes = np.union1d(telling_codes(row, code, toxic), np.concatenate([a for a, _ in pairs]) if pairs else code[:0])
    at = np.minimum(np.searchsorted(codes, code), max(0, len(codes) - 1))
    hit = codes[at] == code if len(codes) else np.zeros(len(code), bool)
    row, at = row[hit], at[hit]
    n, width = len(toxic), len(codes)
    named = np.bincount(at, minlength=width)
    # A swap changes the score by the difference of two sums of weights, for each text with the term.
    change = np.zeros((len(pairs), width))
    for k, (a, b) in enumerate(pairs):
        np.add.at(change[k], np.searchsorted(codes, a), -1)
        np.add.at(change[k], np.searchsorted(codes, b), 1)
    texts = np.array([named[np.searchsorted(codes, a[0])] for a, _ in pairs], float)
    texts = texts / max(1.0, texts.sum())

    weight = np.where(toxic > 0, np.sqrt(max(1.0, (n - toxic.sum()) / max(1.0, toxic.sum()))), 1.0)
    weight /= weight.sum()

    def gradient(w: np.ndarray) -> np.ndarray:
        p = 1 / (1 + np.exp(-np.clip(w[0] + np.bincount(row, w[1:][at], n), -30, 30)))
        error = weight * (p - toxic)
        slope = np.bincount(at, error[row], width) + penalty * w[1:]
        if len(pairs):
            slope += fairness * change.T @ (texts * (change @ w[1:]))
        return np.concatenate([[error.sum()], slope])

    w = descend(gradient, np.zeros(width + 1), rounds=400)
    return ToxicityModel(codes, w[1:], float(w[0]))


def train_toxicity_model(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
                         most: int = TRAINING_DOCUMENTS, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit on about ``most`` documents with a boolean ``toxic`` column.

    Only the distinct word codes of the sample reach the Spark driver.
    Without labelled documents every score is 0.5.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            row, code = word_codes(batch.column("text"))
            order = np.argsort(row, kind="stable")
            each = np.split(code[order], np.searchsorted(row[order], np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([np.unique(x).tobytes() for x in each], pa.binary())], ["toxic", "codes"])

    rows = bounded_sample(labelled.filter(F.col(toxic).isNotNull()), doc_id, most)
    sample = rows.select(F.col(text).alias("text"), F.col(toxic).alias("toxic")).mapInArrow(
        build, "toxic boolean, codes binary").toPandas()
    if sample.empty:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    size = sample["codes"].str.len().to_numpy() // 8
    return fit_toxicity(np.repeat(np.arange(len(sample)), size), np.frombuffer(b"".join(sample["codes"]), np.uint64),
                        sample["toxic"].to_numpy(float), terms)


def score_toxicity(df: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text",
                   threshold: float = THRESHOLD) -> DataFrame:
    """``score`` (0 to 1, higher is more toxic) and ``predicted`` of every text."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            score = model.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    kind = df.schema[doc_id].dataType.simpleString()
    return df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        build, f"doc_id {kind}, score double, predicted int")
