"""Language identification with string kernels.

Two texts are as alike as the byte n-grams they share: the kernel is the
number of n-grams of length 1 to 4 present in both, over the geometric mean
of their numbers.  N-grams are hashed to a fixed number of codes.  A Nyström
map through landmark texts makes ridge regression, one language against the
rest, affordable.  As the kernel is linear in the codes, the landmarks and
the regression fold into one weight per code and language, and a batch of
texts is scored by one matrix product.

Texts that are null or have no letter get the language ``und`` and score 0.
Repeated rows get equal results and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autovalue.llm.samples import bounded_sample
from autovalue.llm.text_arrays import Texts, chunks

CODES = 1 << 15
LONGEST = 4
ROWS = 128
TRAINING_PER_LANGUAGE = 600
LANDMARKS = 300
UNKNOWN = "und"


def presence(column: pa.Array) -> Iterator[np.ndarray]:
    """0/1 matrices of n-gram codes for up to ``ROWS`` lower-cased texts at a time."""
    texts = Texts(pc.utf8_lower(pc.fill_null(column, "")))
    data = texts.data.astype(np.uint32) + np.uint32(1)
    codes, code = [], np.zeros(len(data), np.uint32)
    for n in range(LONGEST):
        code = (code[:len(data) - n] * np.uint32(0x01000193) + data[n:]) if len(data) > n else code[:0]
        mixed = code * np.uint32(0x9E3779B1)
        codes.append((mixed >> np.uint32(17)).astype(np.int32))
    ends = texts.offsets
    for i in range(0, texts.rows, ROWS):
        out = np.zeros((min(ROWS, texts.rows - i), CODES), np.float32)
        for r, row in enumerate(out):
            a, b = ends[i + r], ends[i + r + 1]
            for n, c in enumerate(codes):
                row[c[a:max(a, b - n)]] = 1
        yield out


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def predict(self, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best language and its score for every row of a presence matrix."""
        size = np.sqrt(np.maximum(1, present.sum(axis=1, keepdims=True)))
        fit = present @ self.weights / size
        odds = np.exp(4 * (fit - fit.max(axis=1, keepdims=True)))
        return fit.argmax(axis=1), 1 / odds.sum(axis=1)


def unit_rows(bits: np.ndarray) -> np.ndarray:
    """Packed presence bits as rows of length one."""
    present = np.unpackbits(bits, axis=1).astype(np.float32)
    present /= np.sqrt(np.maximum(1, present.sum(axis=1, keepdims=True)))
    return present


def fit_language_kernel(bits: np.ndarray, language: np.ndarray, landmarks: int = LANDMARKS,
                        ridge: float = 1e-2) -> LanguageModel:
    """Nyström map through evenly chosen landmarks, then ridge regression for each language.

    Rows of ``bits`` are unpacked ``ROWS`` at a time, so memory holds the landmarks and little else.
    """
    names = sorted(set(language))
    marks = unit_rows(bits[np.unique(np.linspace(0, len(bits) - 1, min(landmarks, len(bits))).astype(int))])
    value, vector = np.linalg.eigh((marks @ marks.T).astype(float))
    keep = value > 1e-6 * value.max()
    root = vector[:, keep] / np.sqrt(value[keep])
    mapped = np.concatenate([unit_rows(bits[i:i + ROWS]) @ marks.T for i in range(0, len(bits), ROWS)]) @ root
    wanted = np.where(language[:, None] == np.array(names)[None, :], 1.0, 0.0)
    weight = 1 / np.sqrt(np.maximum(1, wanted.sum(axis=0)))[wanted.argmax(axis=1)]
    left = (mapped * weight[:, None]).T @ mapped + ridge * np.eye(mapped.shape[1])
    solved = np.linalg.solve(left, (mapped * weight[:, None]).T @ wanted)
    return LanguageModel(names, (marks.T @ (root @ solved)).astype(np.float32))


def train_language_model(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                         most: int = TRAINING_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``most`` texts of each language; only packed presence bits reach the Spark driver."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            bits = [np.packbits(row > 0).tobytes() for block in presence(batch.column("text")) for row in block]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array(bits, pa.binary())],
                                             ["doc_id", "lang", "bits"])

    rows = labelled.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(doc_id).cast("string").alias("doc_id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    sample = bounded_sample(rows, "doc_id", most, "lang").mapInArrow(
        build, "doc_id string, lang string, bits binary").toPandas().sort_values(["lang", "doc_id"])
    if sample.empty:
        return LanguageModel([UNKNOWN], np.zeros((CODES, 1), np.float32))
    bits = np.frombuffer(b"".join(sample["bits"]), np.uint8).reshape(len(sample), -1)
    return fit_language_kernel(bits, sample["lang"].to_numpy(str))


def identify(df: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every text."""
    names = pa.array([*model.languages, UNKNOWN])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            parts = [model.predict(block) for block in presence(batch.column("text"))]
            best, score = (np.concatenate(x) for x in zip(*parts))
            letters = batch.column("letters").to_numpy(zero_copy_only=False).astype(bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), names.take(pa.array(np.where(letters, best, len(names) - 1))),
                 pa.array(np.where(letters, score, 0.0).astype(float))], ["doc_id", "lang_pred", "score"])

    kind = df.schema[doc_id].dataType.simpleString()
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), letters.alias("letters")).mapInArrow(
        build, f"doc_id {kind}, lang_pred string, score double")
