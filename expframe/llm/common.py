"""Shared pieces of the text operators: tables, intermediate results, and texts as byte arrays.

Python runs on Arrow batches inside tasks. A batch is handled in blocks of
about a megabyte, so memory does not depend on the batch size, and every text is
processed whole however long it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from expframe.session import fresh_dir, ship_package

BLOCK_BYTES = 1 << 20
WORD_BYTE = np.ones(256, bool)
WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def store(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the shared work folder and read it back.

    The written table cuts the lineage: a lost executor costs the tasks it ran,
    never the steps before. Reading it back also gives Spark its true size.
    """
    return _write(df, fresh_dir(df.sparkSession, label))


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a ``store`` whose tables are removed at the end of the block.

    For tables that only serve to compute a result, which has to be stored
    elsewhere within the block.
    """
    folder = fresh_dir(spark, label)
    try:
        yield lambda df, name: _write(df, f"{folder}/{name}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write and reread a table; the shuffle files behind it have served their purpose and go at once."""
    spark = df.sparkSession
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``work`` to blocks of rows holding about ``BLOCK_BYTES`` of data each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, min(batch.num_rows, int(batch.num_rows * BLOCK_BYTES / max(1, batch.nbytes))))
            for at in range(0, batch.num_rows, rows):
                out = work(batch.slice(at, rows))
                if out is not None and out.num_rows:
                    yield out

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class RollingHash:
    """64-bit hashes of any substrings of a byte array, after one linear pass.

    The hash of a substring depends on its bytes alone, not on where it stands.
    """

    def __init__(self, data: np.ndarray, base: int = _BASE) -> None:
        n = len(data)
        inverse = _BASE_INVERSE if base == _BASE else pow(base, -1, 1 << 64)
        self._prefix = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(base, n), out=self._prefix[1:])
        self._back = _powers(inverse, n + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._prefix[end] - self._prefix[start]) * self._back[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from each position on."""
        n = len(self._prefix) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._prefix[width:] - self._prefix[:n]) * self._back[:n])


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if n <= 8 * BLOCK_BYTES:
            _POWERS[base] = known
    return known[:n]


def word_spans(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray = WORD_BYTE
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and how many words precede each row (one more entry than rows).

    A word is a maximal run of ``word_byte`` bytes within one row.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_byte[data]
    change = inside[1:] != inside[:-1]
    cut = offsets[1:-1]
    cut = np.unique(cut[(cut > 0) & (cut < len(data))])
    cut = cut[inside[cut] & inside[cut + 1]]
    edges = np.flatnonzero(change)
    if len(cut):
        edges = np.sort(np.concatenate([edges, cut, cut]))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, offsets)


def sum_rows(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values[bounds[i]:bounds[i + 1]]``; an empty range gives 0."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
