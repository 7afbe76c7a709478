"""Quality rules and line labelling by a linear-chain conditional random field.

Every line of a text is described by a few measures.  A conditional random
field scores each line as content or boilerplate together with the label of
the line before it, and Viterbi decoding finds the best labelling of the
whole text.  A text is kept if it passes the base rules and at least
``CONTENT_SHARE`` of its words stand in content lines.

The field is trained on a bounded sample of documents labelled good or bad.
Lines of good documents are content.  Lines of bad ones start as boilerplate
and are then relabelled by a model of single lines, so that the ordinary
lines between them count as content.

Null and empty texts have no words and are not kept.  Texts are read whole
and rows are scored one by one, so repeated rows get equal results and an
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autovalue.llm.samples import bounded_sample
from autovalue.llm.text_arrays import IS_SPACE, Texts, byte_set, chunks, repeated, windows

SYMBOLS = byte_set(b"#*$%&|<>")
UPPER = byte_set(bytes(range(65, 91)))
LETTER = byte_set(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
DIGIT = byte_set(b"0123456789")
MARKS = byte_set(b"!?;:.,-_=+~/\\()[]{}\"'`^@")
CONTINUATION = byte_set(bytes(range(128, 192)))

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CONTENT_SHARE = 0.5
TRAINING_DOCUMENTS = 4_000
TRAINING_LINES = 64

FEATURES = ("bias", "log words", "word length", "upper share", "digit share", "symbol share", "mark share",
            "repeated line", "repeated windows", "word equal to the last")
BASE = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass
class Measured:
    """Counts of each text and measures of its non-blank lines."""

    counts: dict[str, np.ndarray]
    row: np.ndarray
    words: np.ndarray
    features: np.ndarray


def measure(column: pa.Array) -> Measured:
    """Base counts of every text and the feature rows of its lines.

    Words are runs of characters other than ASCII white space.
    ``n_repeat_words`` counts words in a three-word window that the text holds
    at least twice.
    """
    texts = Texts(column)
    n, data, words, lines = texts.rows, texts.data, texts.words(), texts.lines()
    code, first = windows(words, 3)
    _, more = repeated(words.row[first], code)
    in_repeat = np.zeros(len(words) + 2, bool)
    for k in range(3):
        in_repeat[first[more] + k] = True
    in_repeat = in_repeat[:len(words)]
    stutter = np.zeros(len(words), bool)
    if len(words) > 1:
        stutter[1:] = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])

    # Words of a line are those that start between its ends.
    a, b = np.searchsorted(words.start, lines.start), np.searchsorted(words.start, lines.end)
    full = b > a
    a, b, row, start, end = a[full], b[full], lines.row[full], lines.start[full], lines.end[full]
    earlier, copied = repeated(row, lines.hash[full])
    counts = {
        "n_words": np.bincount(words.row, minlength=n),
        "word_chars": texts.count(~IS_SPACE & ~CONTINUATION),
        "n_symbols": texts.count(SYMBOLS),
        "n_dup_lines": np.bincount(row[earlier], minlength=n),
        "n_repeat_words": np.bincount(words.row[in_repeat], minlength=n),
    }
    size = b - a
    share = lambda table, of: texts.sums(table[data], start, end) / np.maximum(1, of)
    chars = texts.sums(~IS_SPACE[data], start, end)
    letters = texts.sums(LETTER[data], start, end)
    features = np.stack([
        np.ones(len(row)), np.log1p(size) / 4, np.minimum(chars / np.maximum(1, size), 30) / 10, share(UPPER, letters),
        share(DIGIT, chars), share(SYMBOLS, size), share(MARKS, size), copied,
        texts.sums(in_repeat, a, b) / np.maximum(1, size), texts.sums(stutter, a, b) / np.maximum(1, size),
    ], axis=1).astype(np.float32)
    return Measured(counts, row, size, features)


@dataclass
class LineField:
    """Weights of a two-label chain: label 1 is content, label 0 boilerplate."""

    weights: np.ndarray
    steps: np.ndarray

    def content(self, row: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Best labelling of every text's lines, decoded for all texts at once.

        ``row`` is ascending.  Step t handles line t of every text that has one.
        """
        if not len(row):
            return np.zeros(0, bool)
        score = features @ self.weights
        _, first, size = np.unique(row, return_index=True, return_counts=True)
        order = np.argsort(-size, kind="stable")
        first, size = first[order], size[order]
        live = len(size) - np.searchsorted(size[::-1], np.arange(size[0]), side="right")
        back = np.zeros((len(row), 2), bool)
        best = np.zeros((len(size), 2))
        best[:, 1] = score[first]
        for t in range(1, size[0]):
            m = live[t]
            at = first[:m] + t
            paths = best[:m, :, None] + self.steps
            back[at] = paths[:, 1] > paths[:, 0]
            best[:m] = paths.max(axis=1)
            best[:m, 1] += score[at]
        label = np.zeros(len(row), bool)
        now = best[:, 1] >= best[:, 0]
        for t in range(size[0] - 1, -1, -1):
            m = live[t]
            at = first[:m] + t
            label[at] = now[:m]
            now[:m] = back[at, now[:m].astype(int)]
        return label


def descend(gradient, start: np.ndarray, rounds: int = 300, rate: float = 0.1) -> np.ndarray:
    """Minimise by Adam steps with a falling rate."""
    x, m, v = start.astype(float), np.zeros_like(start, float), np.zeros_like(start, float)
    for t in range(1, rounds + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        x -= rate * (1 - t / (rounds + 1)) * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return x


def fit_lines(features: np.ndarray, label: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Logistic model of single lines, with both labels weighing the same."""
    weight = np.where(label, 0.5 / max(1, label.sum()), 0.5 / max(1, (~label).sum()))

    def gradient(w: np.ndarray) -> np.ndarray:
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        return features.T @ (weight * (p - label)) + penalty * w

    return descend(gradient, np.zeros(features.shape[1]))


def fit_field(features: np.ndarray, label: np.ndarray, size: np.ndarray, penalty: float = 1e-3) -> LineField:
    """Maximum likelihood of padded label sequences by forward and backward sums.

    ``features`` is (texts, lines, measures), ``label`` (texts, lines) and
    ``size`` the number of lines of each text.
    """
    n, length, width = features.shape
    real = np.arange(length) < size[:, None]
    pairs = real[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[:, :-1][pairs].astype(int), label[:, 1:][pairs].astype(int)), 1)
    truth = features[real & label].sum(axis=0)

    def gradient(x: np.ndarray) -> np.ndarray:
        steps = x[width:].reshape(2, 2)
        emit = np.zeros((n, length, 2))
        emit[:, :, 1] = features @ x[:width]
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, length):
            ahead[:, t] = np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1]) + emit[:, t]
        for t in range(length - 2, -1, -1):
            after = behind[:, t + 1] + emit[:, t + 1]
            sums = np.logaddexp(after[:, :1] + steps[:, 0], after[:, 1:] + steps[:, 1])
            behind[:, t] = np.where(real[:, t + 1, None], sums, 0)
        whole = np.logaddexp(*(ahead + behind)[:, 0].T)
        p = np.exp(ahead[:, :, 1] + behind[:, :, 1] - whole[:, None]) * real
        move = (ahead[:, :-1, :, None] + steps + (emit + behind)[:, 1:, None, :] - whole[:, None, None, None])
        moved = (np.exp(np.minimum(move, 0)) * pairs[:, :, None, None]).sum(axis=(0, 1))
        total = real.sum()
        return np.concatenate([np.einsum("nt,ntf->f", p, features) - truth, (moved - seen).ravel()]) / total + penalty * x

    x = descend(gradient, np.zeros(width + 4), rounds=120)
    return LineField(x[:width], x[width:].reshape(2, 2))


def train_line_field(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", good: str = "good",
                     most: int = TRAINING_DOCUMENTS) -> LineField:
    """Fit the field on about ``most`` documents with a boolean ``good`` column.

    Only line measures reach the Spark driver: at most ``TRAINING_LINES``
    lines, spread over the text, of each sampled document.  Without labelled
    documents every line is content.
    """
    rows = bounded_sample(labelled.filter(F.col(good).isNotNull()), doc_id, most).select(
        F.col(text).alias("text"), F.col(good).alias("good"))

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            m = measure(batch.column("text"))
            size = np.bincount(m.row, minlength=batch.num_rows)
            first = np.concatenate([[0], np.cumsum(size)[:-1]])
            take = [np.unique(np.linspace(a, a + n - 1, min(n, TRAINING_LINES)).astype(int)) if n else []
                    for a, n in zip(first, size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("good"), pa.array([m.features[t].tobytes() if len(t) else b"" for t in take], pa.binary())],
                ["good", "lines"])

    sample = rows.mapInArrow(lines, "good boolean, lines binary").filter(F.length("lines") > 0).toPandas()
    width = len(FEATURES)
    if sample.empty or sample["good"].nunique() < 2:
        return LineField(np.eye(1, width)[0], np.zeros((2, 2)))
    each = [np.frombuffer(x, np.float32).reshape(-1, width) for x in sample["lines"]]
    size = np.array([len(x) for x in each])
    flat, good_line = np.concatenate(each), np.repeat(sample["good"].to_numpy(bool), size)
    label = good_line.copy()
    for _ in range(3):
        label = good_line | (flat @ fit_lines(flat, label) > 0)
        if label.all():
            label = good_line
            break
    padded = np.zeros((len(each), int(size.max()), width), np.float32)
    marks = np.zeros(padded.shape[:2], bool)
    real = np.arange(padded.shape[1]) < size[:, None]
    padded[real], marks[real] = flat, label
    return fit_field(padded, marks, size)


def verdict(column: pa.Array, field: LineField,
            content_share: float) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Base counts, whether the base rules fail, whether to keep, and the content share of every text."""
    m = measure(column)
    label = field.content(m.row, m.features)
    words = m.counts["n_words"]
    content = np.bincount(m.row, weights=m.words * label, minlength=len(words)) / np.maximum(1, words)
    failed = (words < MIN_WORDS) | (100 * m.counts["n_repeat_words"] > MAX_REPEAT_PERCENT * words)
    return m.counts, failed, ~failed & (content >= content_share), content


def judge(df: DataFrame, field: LineField, doc_id: str = "doc_id", text: str = "text",
          content_share: float = CONTENT_SHARE) -> DataFrame:
    """Counts, ``base_failed``, ``content`` (share of words in content lines) and ``kept`` of every text."""
    names = [c.split()[0] for c in BASE.split(", ")]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            counts, failed, kept, content = verdict(batch.column("text"), field, content_share)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(counts[c], pa.int64()) for c in names), pa.array(failed),
                 pa.array(kept), pa.array(content)],
                ["doc_id", *names, "base_failed", "kept", "content"])

    kind = df.schema[doc_id].dataType.simpleString()
    return df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        build, f"doc_id {kind}, {BASE}, base_failed boolean, kept boolean, content double")


def kept_rows(df: DataFrame, field: LineField, text: str = "text", content_share: float = CONTENT_SHARE) -> DataFrame:
    """The rows that ``judge`` would keep, with all columns, in one pass and without a join."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            yield batch.filter(pa.array(verdict(batch.column(text), field, content_share)[2]))

    return df.mapInArrow(build, df.schema)
