"""Quality rules: counted text features and a classifier over hashed n-grams.

A logistic regression over hashed word and character n-grams is fitted on
labelled rows and its output calibrated to a probability on rows that it has
not seen. Documents are then scored in Arrow batches against fixed thresholds.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from expframe.llm.common import RollingHash, map_batches, mix, read_table, sum_rows, text_bytes, word_spans
from expframe.llm.labelled import labelled_documents

BUCKETS = 1 << 16
CHAR_WIDTH = 4
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed n-grams and the line that turns a raw score into log-odds of good quality."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probability(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        raw = np.zeros(len(offsets) - 1)
        for features, bounds in ngram_buckets(data, offsets):
            raw += sum_rows(self.weights[features], bounds) / np.maximum(1, np.diff(bounds))
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.intercept, -500, 500)))


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of each kind with the bounds of every row: words, word pairs, character n-grams.

    Each kind has a third of the buckets, and counts as a mean, so that long and
    short texts compare.
    """
    third = np.uint64(BUCKETS // 3)
    hashed = RollingHash(data)
    starts, ends, rows = word_spans(data, offsets)
    words = hashed(starts, ends)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:]) if len(words) > 1 else words[:0]
    chars = hashed.windows(CHAR_WIDTH)
    # A pair or n-gram that runs into the next row counts for the row in which it starts.
    return [((h % third).astype(np.int64) + k * int(third), np.minimum(bounds, len(h)))
            for k, (h, bounds) in enumerate(((words, rows), (pairs, rows), (chars, offsets)))]


def fit_quality(sample: list[tuple[str, int]], rounds: int = 120, rate: float = 0.5) -> QualityModel:
    """Fit on (text, good quality 0 or 1) rows; every fifth row only calibrates.

    Without rows of both classes the model gives everything the same probability.
    """
    good = np.array([label for _, label in sample], np.float64)
    if len(np.unique(good)) < 2 or len(good) < 10:
        return QualityModel(np.zeros(BUCKETS), 0.0, 10.0 if not len(good) or good.mean() >= 0.5 else -10.0)
    held = np.arange(len(good)) % 5 == 4
    parts = []
    for at in range(0, len(sample), 100):  # a few texts at a time, so that the machine needs little memory
        texts = pa.array([text for text, _ in sample[at:at + 100]], pa.string())
        for features, bounds in ngram_buckets(*text_bytes(texts)):
            sizes = np.diff(bounds)
            row = np.repeat(np.arange(len(texts)), sizes)
            cell, count = np.unique(row * BUCKETS + features[bounds[0]:bounds[-1]], return_counts=True)
            row = cell // BUCKETS
            parts.append(((row + at).astype(np.int32), (cell % BUCKETS).astype(np.int32),
                          (count / np.maximum(1, sizes)[row]).astype(np.float32)))
    row, feature, value = (np.concatenate(x) for x in zip(*parts, strict=True))
    del parts
    balance = np.where(good == 1, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9)) * ~held
    weights, intercept, squares = np.zeros(BUCKETS), 0.0, np.full(BUCKETS, 1e-12)
    for _ in range(rounds):
        raw = np.bincount(row, weights[feature] * value, len(good))
        error = (good - 1 / (1 + np.exp(-(raw + intercept)))) * balance
        slope = np.bincount(feature, error[row] * value, BUCKETS)
        squares += slope * slope
        weights += rate * slope / np.sqrt(squares)
        intercept += rate * error.sum() / balance.sum()
    raw = np.bincount(row, weights[feature] * value, len(good))
    return QualityModel(weights.astype(np.float32), *_calibrate(raw[held], good[held]))


def _calibrate(raw: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the log-odds of ``good`` over ``raw`` by Newton's method, drawn towards 1 and 0."""
    x = np.column_stack([raw, np.ones(len(raw))])
    line, start = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2),
                               x.T @ (good - p) - 0.1 * (line - start))
        line = line + np.clip(step, -1, 1)
        if abs(step).max() < 1e-6:
            break
    return float(line[0]), float(line[1])


def text_counts(text: bytes) -> tuple[int, int, int]:
    """Words, lines equal to an earlier line, and words in 3-word windows that occur twice or more."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        often = Counter(windows)
        covered = 0  # words before this position are counted
        for at, window in enumerate(windows):
            if often[window] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    return len(words), len(lines) - len(set(lines)), repeated


def judge_quality(documents: DataFrame, model: QualityModel, least_words: int = 50, most_repeated: float = 0.5,
                  least_probability: float = 0.5) -> DataFrame:
    """Counts, probability of good quality and verdict for every row of ``documents`` (doc_id, text).

    ``base_failed`` is set for texts of fewer than ``least_words`` words or with
    more than the share ``most_repeated`` of them in repeated 3-word windows.
    ``kept`` needs a text that passed and a ``quality`` of ``least_probability``
    or more. A null text counts as empty; rows with equal ids are judged apart.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column(1))
        joined = data.tobytes()
        counts = np.array([text_counts(joined[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
        starts, ends, rows = word_spans(data, offsets)
        follows = np.concatenate([[0], np.cumsum((data & 0xC0) == 0x80)])
        characters = sum_rows(ends - starts - (follows[ends] - follows[starts]), rows)
        n_words, n_lines, n_repeated = counts.T
        failed = (n_words < least_words) | (n_repeated > most_repeated * n_words)
        quality = broadcast.value.probability(data, offsets)
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column(0), "n_words": n_words, "word_chars": characters,
            "n_symbols": sum_rows(_SYMBOLS[data], offsets), "n_dup_lines": n_lines, "n_repeat_words": n_repeated,
            "base_failed": failed, "kept": ~failed & (quality >= least_probability), "quality": quality})

    return map_batches(documents.select("doc_id", "text"), work,
                       f"doc_id {dict(documents.dtypes)['doc_id']}, n_words long, word_chars long, n_symbols long, "
                       "n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, quality double")


def document_quality(spark: SparkSession, folder: str, most_labelled: int = 3000) -> DataFrame:
    """Text counts and a keep verdict for every document; fitted on about ``most_labelled`` labelled rows."""
    documents = read_table(spark, folder, "documents")
    sample = labelled_documents(documents, read_table(spark, folder, "labels"), "quality", most_labelled)
    rows = sample.select("text", "quality", "doc_id").orderBy("doc_id").collect()
    return judge_quality(documents, fit_quality([(text or "", label) for text, label, _ in rows]))
