"""Line deduplication that also finds lines with one word changed, added or missing.

Copies of a line meet by its hash. For the others, every distinct line that is
long enough gives a key for each word left out, and one for itself.
Lines within one edit of each other share a key: a changed word leaves the same
rest at the same place, and a line with a word more gives the shorter one when
that word is left out. The keys carry the earliest place of their lines, so a
line learns of an earlier match without all lines being paired, and a phrase
that very many lines share is no hot spot. The texts of a line and of its
earlier match are compared before the line counts as repeated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from expframe.llm.common import LOWER, RollingHash, map_batches, mix, read_table, scratch, store, text_bytes, word_spans


def _lines(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Row, number in its text, first and last-plus-one word of each line that has a word; and what ``_words`` gives."""
    data, offsets = text_bytes(column)
    breaks = np.flatnonzero(data == 10)
    first = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    first = first[first < len(data)]
    row = np.searchsorted(offsets, first, "right") - 1
    number = np.arange(len(first)) - np.searchsorted(first, offsets)[row]
    data = LOWER[data]
    starts, ends, _, hashes = _words(data, offsets)
    words = np.searchsorted(starts, np.append(first, len(data)))
    some = np.diff(words) > 0
    return row[some], number[some], words[:-1][some], words[1:][some], data, starts, ends, hashes


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts and ends of the words, how many precede each row, and their hashes."""
    starts, ends, before = word_spans(data, offsets)
    return starts, ends, before, RollingHash(data)(starts, ends)


def _runs(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``start[i]`` to ``start[i] + size[i]`` for every i, and which i each belongs to."""
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(len(owner)) + np.repeat(start - (np.cumsum(size) - size), size), owner


def _stored(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last-plus-one word of each line of a column of lines, and the word hashes."""
    _, _, before, hashes = _words(*text_bytes(column))
    return before[:-1], before[1:], hashes


def within_one_word(one: str, other: str) -> bool:
    """Whether two lines are the same but for one word that is changed, added or missing."""
    a, b = sorted((one.encode().split(), other.encode().split()), key=len)
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


_SECOND_BASE = 0xA0761D6478BD642F


class _Sequence:
    """Hashes of word sequences, after one pass over the words' own hashes."""

    def __init__(self, words: np.ndarray, base: int = 0xD6E8FEB86659FD93) -> None:
        n = len(words) + 1
        self.power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]))
        back = np.full(n + 1, pow(base, -1, 1 << 64), np.uint64)
        back[0] = 1
        self.back = np.cumprod(back)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words) * self.power[:n - 1])])

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]

    def whole(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix(self.raw(start, end) + (end - start).astype(np.uint64))

    def without(self, start: np.ndarray, end: np.ndarray, left_out: np.ndarray) -> np.ndarray:
        rest = self.raw(start, left_out) + self.raw(left_out + 1, end) * self.power[left_out - start]
        return mix(rest + (end - start - 1).astype(np.uint64))


def _halves(lines: _Sequence, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Keys of each line's two halves; lines within one edit share at least one.

    A line of n words and one of n + 1 have to cut halves of the same length, so
    each is cut at two lengths. Both are rounded down to two leading bits, which
    mostly makes them one.
    """
    n = end - start
    keys = []
    for half in (n // 2, (n - 1) // 2):
        step = 1 << np.maximum(np.frexp(half)[1] - 2, 0)
        half = half // step * step
        size = half.astype(np.uint64) * np.uint64(2)
        keys += [mix(lines.whole(start, start + half) + size), mix(lines.whole(end - half, end) + size + np.uint64(1))]
    return np.stack(keys, axis=1)


def _doc() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))


def repeated_lines(documents: DataFrame, least_words: int = 8) -> DataFrame:
    """Places of all lines that repeat an earlier one: ``doc``, ``version`` (hash of the text), ``line`` (from 0).

    A line repeats its copies, however short it is, and lines within one word's
    edit if both have at least ``least_words`` words. Letter case and spacing
    don't count. Blank lines separate others and are never repeated ones. Earlier means a smaller doc_id, then a smaller
    line number; null ids come last and are all the same. Of lines at the same number in rows with the same
    id none is earlier, so they stay; such rows are told apart by their texts.
    """
    documents = documents.select(_doc().alias("doc"), "text", F.xxhash64("text").alias("version"))
    place = F.struct("doc", "line")

    def columns(row: np.ndarray, number: np.ndarray, start: np.ndarray, end: np.ndarray, words: np.ndarray,
                ids: pa.Array) -> list[pa.Array]:
        return [ids.take(pa.array(row)), pa.array(number, pa.int32()),
                pa.array(_Sequence(words).whole(start, end).view(np.int64)),
                pa.array(_Sequence(words, _SECOND_BASE).whole(start, end).view(np.int64))]

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, number, start, end, *_, words = _lines(batch.column(1))
        return pa.RecordBatch.from_arrays([*columns(row, number, start, end, words, batch.column(0)),
                                           batch.column(2).take(pa.array(row))],
                                          ["doc", "line", "hash", "check", "version"])

    def find_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, number, start, end, data, starts, ends, words = _lines(batch.column(1))
        # Cut the bytes where lines start and end; every second piece is a line.
        cuts = np.zeros(2 * len(row) + 1, np.int64)
        cuts[:-1:2], cuts[1::2] = starts[start], ends[end - 1]
        cuts[-1] = len(data)
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))
        wanted = pa.array(np.arange(len(row)) * 2, mask=end - start < least_words)  # only these are compared by words
        return pa.RecordBatch.from_arrays(
            [*columns(row, number, start, end, words, batch.column(0)), pieces.take(wanted).cast(pa.string())],
            ["doc", "line", "hash", "check", "text"])

    def halve(batch: pa.RecordBatch) -> pa.RecordBatch:
        start, end, words = _stored(batch.column(1))
        halves = np.sort(_halves(_Sequence(words), start, end), axis=1)
        new = np.ones(halves.shape, bool)
        new[:, 1:] = halves[:, 1:] != halves[:, :-1]
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.nonzero(new)[0])),
                                           pa.array(halves[new].view(np.int64))], ["hash", "half"])

    def vary(batch: pa.RecordBatch) -> pa.RecordBatch:
        start, end, words = _stored(batch.column(1))
        lines = _Sequence(words)
        left_out, line = _runs(start, end - start)
        key = np.concatenate([lines.whole(start, end), lines.without(start[line], end[line], left_out)])
        word = np.concatenate([np.full(len(start), -1), left_out - start[line]])
        owner = batch.column(0).take(pa.array(np.concatenate([np.arange(len(start)), line])))
        return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(word, pa.int32()), owner],
                                          ["key", "word", "hash"])

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        pairs = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)
        return pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array([within_one_word(*x) for x in pairs],
                                                                           pa.bool_()))], ["hash"])

    with scratch(documents.sparkSession, "lines") as keep:
        found = map_batches(documents, find_texts, "doc long, line int, hash long, check long, text string")
        distinct = keep(found.groupBy("hash").agg(F.min(F.struct("doc", "line", "check", "text")).alias("first"),
                                                  F.count("hash").alias("n"))
                        .select("hash", "n", "first.*"), "distinct")

        # Only lines that share a half with another can be within an edit of it.
        long = distinct.select("hash", "text").where("text is not null")
        halves = map_batches(long, halve, "hash long, half long")
        shared = halves.groupBy("half").agg(F.count("half").alias("n")).where("n > 1").select("half")
        close = halves.join(shared, "half").select("hash").distinct()
        close = keep(long.join(close, "hash"), "close")
        varied = keep(map_batches(close, vary, "key long, word int, hash long"), "varied")

        # Most variants are a single line's own; the others meet by kind: a whole line (0) meets longer
        # ones that leave out a word (1), and lines with a changed word meet at its place (2).
        shared = varied.groupBy("key").agg(F.count("key").alias("n")).where("n > 1").select("key")
        met = varied.join(shared, "key").join(distinct.select("hash", place.alias("first")), "hash")
        kinds = F.when(F.col("word") < 0, F.array(F.struct(F.lit(0).alias("kind"), "key"))).otherwise(
            F.array(F.struct(F.lit(1).alias("kind"), "key"),
                    F.struct(F.lit(2).alias("kind"), F.xxhash64("key", "word").alias("key"))))
        met = keep(met.select("hash", "first", F.inline(kinds)), "met")
        known = F.struct("first", "hash")
        least = met.groupBy("key").agg(*[F.min(F.when(F.col("kind") == k, known)).alias(f"_{k}") for k in range(3)])
        match = F.when(F.col("kind") == 0, F.col("_1")).when(F.col("kind") == 1, F.col("_0")).otherwise(F.col("_2"))
        pairs = met.join(least, "key").select("hash", "first", match.alias("match")).where("match.first < first")
        pairs = pairs.select("hash", F.col("match.hash").alias("earlier")).distinct()

        # Equal keys only suggest a match; the texts decide.
        earlier = close.select(F.col("hash").alias("earlier"), F.col("text").alias("_text"))
        pairs = keep(pairs, "pairs").join(close, "hash").join(earlier, "earlier")
        near = keep(map_batches(pairs.select("hash", "text", "_text"), compare, "hash long").distinct(), "near")

        again = distinct.select("hash", "n", "check", place.alias("first")).join(near.withColumn("near", F.lit(True)),
                                                                                 "hash", "left")
        again = again.where("n > 1 or near").select("hash", "first", "near", F.col("check").alias("_check"))
        places = map_batches(documents, find, "doc long, line int, hash long, check long, version long")
        repeated = places.join(again, "hash").where((F.col("check") == F.col("_check"))
                                                     & (F.col("near") | (F.col("first") < place)))
        return store(repeated.select("doc", "version", "line").distinct(), "repeated-lines")


def drop_repeated_lines(documents: DataFrame, least_words: int = 8) -> DataFrame:
    """Every row of ``documents`` without its repeated lines; adds ``n_lines`` and ``n_dropped``.

    See ``repeated_lines`` for which lines go. The others keep their order and
    text. A null text stays null and has no lines. Columns named like an added
    one are replaced.
    """
    documents = documents.drop("n_lines", "n_dropped")
    repeated = repeated_lines(documents, least_words).groupBy("doc", "version").agg(F.collect_set("line").alias("_drop"))
    repeated = repeated.toDF("_doc", "_version", "_drop")
    found = (documents.withColumns({"_doc": _doc(), "_version": F.xxhash64("text")})
             .join(repeated, ["_doc", "_version"], "left"))
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda _, i: ~F.array_contains("_drop", i))
    dropped = F.col("_drop").isNotNull()
    names = [F.when(dropped, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text") if c == "text"
             else F.col(f"`{c}`") for c in documents.columns]
    n_lines = F.coalesce(F.size(lines), F.lit(0))
    return found.select(*names, F.greatest(n_lines, F.lit(0)).alias("n_lines"),
                        F.when(dropped, F.size(lines) - F.size(kept)).otherwise(0).alias("n_dropped"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that stand, long ones but for a word, in an earlier place of the corpus."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents)
