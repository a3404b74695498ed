"""Toxic passages as maximum-scoring segments of token log-odds.

Every token gets the log-odds of standing in toxic rather than clean documents,
smoothed by a Dirichlet prior. A linear-time scan then finds all maximal
segments of a text (Ruzzo and Tompa, 1999). The best segment of a text is held
against what chance gives in texts of that length, by an extreme-value law.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expframe.llm.common import RollingHash, map_batches, read_table, text_bytes, word_spans
from expframe.llm.labelled import labelled_documents

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of the marked tokens (by their sorted hashes), of any other token, and the calibration.

    The score of a text with n tokens and a best segment of s is
    exp(-exp(start + length * log(n + 1) - scale * s)).
    """

    tokens: np.ndarray
    odds: np.ndarray
    other: float
    start: float = 5.0
    length: float = 0.0
    scale: float = 1.0

    def score(self, best: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        return np.exp(-np.exp(np.clip(self.start + self.length * np.log1p(n_tokens) - self.scale * best, -50, 6)))


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row offsets, token starts and ends, tokens before each row, and token hashes. Tokens are runs of letters and digits."""
    data, offsets = text_bytes(column)
    starts, ends, rows = word_spans(data, offsets, _LETTERS)
    lower, lower_offsets = text_bytes(pc.utf8_lower(column))
    if len(lower) == len(data):
        return offsets, starts, ends, rows, RollingHash(lower)(starts, ends)
    # Some letter has a lower case of another length; the tokens are the same, but not their places.
    return offsets, starts, ends, rows, RollingHash(lower)(*word_spans(lower, lower_offsets, _LETTERS)[:2])


def maximal_segments(scores: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence of (start, end, score) pieces, in linear time.

    Pieces with a positive score can start a segment. Each segment returned
    scores more than any overlapping one, and none can be made better by
    lengthening or shortening it.
    """
    # First piece's start, last piece's end, sum before it, sum with it, and the nearest earlier segment with a
    # lower sum before it. Following these links passes over every segment once.
    found: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for start, end, score in scores:
        before, total = total, total + score
        if score <= 0:
            continue
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                break
            start, _, before, _, earlier = found[lower]
            del found[lower:]
            lower = earlier
        found.append((start, end, before, total, lower))
    return [(int(a), int(b), right - left) for a, b, left, right, _ in found]


def token_odds(training: DataFrame, prior: float = 0.5, background: float = 500.0,
               certain: float = 3.0) -> ToxicityModel:
    """Learn token log-odds from ``training`` (text, toxic); uncalibrated.

    A token counts once per document. Its prior is ``prior`` plus ``background``
    times its share of all counts. Tokens whose log-odds exceed 0 by ``certain``
    standard deviations are marked. All of them are kept, so their number is
    bounded by the words of ``training``, which should be a bounded sample.
    """
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, _, _, rows, hashes = _tokens(batch.column(0))
        toxic = np.repeat(batch.column(1).to_numpy(zero_copy_only=False) > 0, np.diff(rows))
        row = np.repeat(np.arange(batch.num_rows), np.diff(rows))
        order = np.lexsort((hashes, row))
        first = np.ones(len(order), bool)
        first[1:] = (np.diff(hashes[order]) != 0) | (np.diff(row[order]) != 0)
        token, at = np.unique(hashes[order][first], return_inverse=True)
        in_toxic = np.bincount(at, toxic[order][first], len(token)).astype(np.int64)
        return pa.RecordBatch.from_pydict({"token": token.view(np.int64), "toxic": in_toxic,
                                           "clean": np.bincount(at, minlength=len(token)) - in_toxic})

    counts = (map_batches(training.select("text", "toxic"), work, "token long, toxic long, clean long")
              .groupBy("token").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")))
    counts = counts.persist()
    try:
        all_t, all_c, kinds = counts.agg(F.sum("t"), F.sum("c"), F.count("token")).first()
        all_t, all_c = all_t or 0, all_c or 0
        if not all_t or not all_c:
            return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -1.0)
        a = prior + background * (F.col("t") + F.col("c")) / (all_t + all_c)
        whole = prior * kinds + background
        t, c = F.col("t") + a, F.col("c") + a
        odds = F.log(t / (all_t + whole - t)) - F.log(c / (all_c + whole - c))
        sure = odds / F.sqrt(1 / t + 1 / c)
        marked = (counts.select("token", "t", "c", odds.alias("odds"), sure.alias("sure"))
                  .where(F.col("sure") >= certain).drop("sure").toArrow())
    finally:
        counts.unpersist()
    tokens, in_toxic, in_clean, weights = (marked[name].to_numpy() for name in ("token", "t", "c", "odds"))
    tokens = tokens.view(np.uint64)
    order = np.argsort(tokens)
    rest_t, rest_c = all_t - in_toxic.sum(), all_c - in_clean.sum()
    other = min(-1e-3, np.log(max(rest_t, 1) / all_t) - np.log(max(rest_c, 1) / all_c))
    return ToxicityModel(tokens[order], weights[order], float(other))


def toxic_segments(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row of ``documents``: its other columns, n_tokens, the best segment's score, and all segments.

    ``segments`` lists start and end (in UTF-8 bytes of the text) and score, in
    text order. Null, empty and clean texts have none, and a best score of 0.
    Columns named like an added one are replaced.
    """
    keep = [c for c in documents.columns if c not in ("text", "n_tokens", "best", "segments")]
    broadcast = documents.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = broadcast.value
        offsets, starts, ends, rows, hashes = _tokens(batch.column(len(keep)))
        segments: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        if len(known.tokens) and len(hashes):
            at = np.minimum(np.searchsorted(known.tokens, hashes), len(known.tokens) - 1)
            hits = np.flatnonzero(known.tokens[at] == hashes)
            row = np.searchsorted(rows, hits, "right") - 1
            cut = np.searchsorted(row, np.arange(batch.num_rows + 1))
            for r in np.unique(row):
                pieces, last = [], rows[r] - 1
                for h in hits[cut[r]:cut[r + 1]]:
                    pieces.append((0, 0, known.other * (h - last - 1)))
                    pieces.append((starts[h] - offsets[r], ends[h] - offsets[r], known.odds[at[h]]))
                    last = h
                segments[r] = [{"start": a, "end": b, "score": s} for a, b, s in maximal_segments(pieces)]
        best = [max((x["score"] for x in found), default=0.0) for found in segments]
        return pa.RecordBatch.from_arrays(
            [*batch.columns[:len(keep)], pa.array(np.diff(rows)), pa.array(best, pa.float64()),
             pa.array(segments, kind)], [*keep, "n_tokens", "best", "segments"])

    kept = documents.select(*keep, "text")
    schema = "".join(f"`{c}` {t}, " for c, t in kept.dtypes[:-1])
    return map_batches(kept, work, f"{schema}n_tokens long, best double, "
                                   "segments array<struct<start: bigint, end: bigint, score: double>>")


def calibrate(model: ToxicityModel, best: np.ndarray, n_tokens: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Fit the extreme-value law to labelled texts by gradient ascent on their likelihood."""
    if len(np.unique(toxic)) < 2:
        return model
    x = np.column_stack([np.ones(len(best)), np.log1p(n_tokens), -best])
    law, squares = np.array([model.start, model.length, model.scale]), np.full(3, 1e-9)
    for _ in range(800):
        e = np.exp(np.clip(x @ law, -30, 6))
        p = np.exp(-e)
        slope = (x * (np.where(toxic == 1, -e, e * p / np.maximum(1 - p, 1e-9)))[:, None]).mean(0)
        squares += slope * slope
        law = np.maximum(law + 0.2 * slope / np.sqrt(squares), [0.5, 0.0, 0.05])
    return ToxicityModel(model.tokens, model.odds, model.other, *map(float, law))


def document_toxicity(spark: SparkSession, folder: str, most_labelled: int = 200_000,
                      most_calibrating: int = 10_000) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted and the toxic segments.

    Tokens are learned from about ``most_labelled`` labelled documents and the
    score is calibrated on about ``most_calibrating`` of them. A fifth of the ids
    is held out of both.
    """
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    folds = (1, 2, 3, 4)
    model = token_odds(labelled_documents(documents, labels, "toxic", most_labelled, folds))
    fit = toxic_segments(labelled_documents(documents, labels, "toxic", most_calibrating, folds), model)
    rows = np.array(fit.select("best", "n_tokens", "toxic").collect(), np.float64).reshape(-1, 3)
    model = calibrate(model, *rows.T)
    found = toxic_segments(documents.select("doc_id", "text"), model)
    power = F.lit(model.start) + model.length * F.log1p("n_tokens") - model.scale * F.col("best")
    score = F.exp(-F.exp(F.least(F.greatest(power, F.lit(-50.0)), F.lit(6.0))))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return found.select("doc_id", F.coalesce(held, F.lit(False)).alias("held_out"), score.alias("score"),
                        (score >= 0.5).cast("int").alias("predicted"), "segments")
