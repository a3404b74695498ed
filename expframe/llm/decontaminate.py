"""Benchmark passages in training documents.

Stretches of a document that are as long as a benchmark item get a SimHash
fingerprint. Items are indexed by the bytes of their fingerprints: within the
search radius at least one byte is close, so the index misses no fingerprint in
the radius. The weighted share of common word shingles then decides exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expframe.llm.common import RollingHash, map_batches, mix, read_table, text_bytes, word_spans

SHINGLE = 5
# Texts with a similarity of 0.8 differ in 10 of 64 bits on average, and in over 22 about once in 100,000 cases.
RADIUS = 22
_FILTER_BITS = 20
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_ONES = np.array([x.bit_count() for x in range(256)], np.uint8)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of letters and digits, case ignored), and how many precede each row."""
    data, offsets = text_bytes(pc.utf8_lower(column))
    starts, ends, rows = word_spans(data, offsets, _LETTERS)
    return RollingHash(data)(starts, ends), rows


def _shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words."""
    count = max(0, len(words) - width + 1)
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = mix(total * np.uint64(31) + words[i:i + count])
    return total


def _sliding_prints(shingles: np.ndarray, size: int, starts: np.ndarray) -> np.ndarray:
    """SimHash fingerprints, as 8 bytes, of the ``size`` shingles from each of ``starts`` on."""
    first, last = starts[0], starts[-1] + size
    bits = np.unpackbits(shingles[first:last].view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=ones[1:])
    return np.packbits(2 * (ones[starts - first + size] - ones[starts - first]) > size, axis=1)


@dataclass
class _Items:
    """Items with equally many shingles of one width."""

    ids: list[int] = field(default_factory=list)
    shingles: list[np.ndarray] = field(default_factory=list)

    def index(self, radius: int) -> None:
        self.prints = np.concatenate([_sliding_prints(s, len(s), np.array([0])) for s in self.shingles])
        self.counts = [Counter(s.tolist()) for s in self.shingles]
        values = np.arange(256, dtype=np.uint8)[None, :, None]
        self.near = _ONES[values ^ self.prints.T[:, None, :]] <= radius // 8  # by byte's place, its value, and item


class BenchmarkIndex:
    """Benchmark items ready to be found in documents. Items without words are never found."""

    def __init__(self, items: list[tuple[int, str | None]], radius: int = RADIUS) -> None:
        self.radius = radius
        self.groups: dict[tuple[int, int], _Items] = {}
        words, rows = _words(pa.array([text for _, text in items], pa.string()))
        for (item, _), a, b in zip(items, rows[:-1], rows[1:], strict=True):
            if b > a:
                shingles = _shingles(words[a:b], min(SHINGLE, b - a))
                group = self.groups.setdefault((min(SHINGLE, b - a), len(shingles)), _Items())
                group.ids.append(item)
                group.shingles.append(shingles)
        self.known: dict[int, np.ndarray] = {}
        self.filters: dict[int, np.ndarray] = {}
        for width in {width for width, _ in self.groups}:
            every = [s for (w, _), group in self.groups.items() if w == width for s in group.shingles]
            self.known[width] = np.unique(np.concatenate(every))
            self.filters[width] = np.zeros(1 << _FILTER_BITS, bool)
            self.filters[width][self.known[width] >> np.uint64(64 - _FILTER_BITS)] = True
        for group in self.groups.values():
            group.index(radius)

    def hits(self, shingles: np.ndarray, width: int) -> np.ndarray:
        """Positions of the shingles that some item has too."""
        maybe = np.flatnonzero(self.filters[width][shingles >> np.uint64(64 - _FILTER_BITS)])
        return maybe[np.isin(shingles[maybe], self.known[width])]

    def matches(self, shingles: np.ndarray, width: int, hits: np.ndarray, least: float) -> dict[int, float]:
        """Items found in one document with their best similarity. ``hits`` are the document's common shingles."""
        found: dict[int, float] = {}
        for (group_width, size), group in self.groups.items():
            if group_width != width or len(shingles) < least * size:
                continue
            size = min(size, len(shingles))
            # A similar stretch has at least this many common shingles.
            common = np.zeros(len(shingles) + 1, np.int64)
            common[hits + 1] = 1
            common = np.cumsum(common)
            starts = np.flatnonzero(common[size:] - common[:-size] >= least * size)
            if not len(starts):
                continue
            prints = _sliding_prints(shingles, size, starts)
            close = np.zeros((len(starts), len(group.ids)), bool)
            for place in range(8):
                close |= group.near[place][prints[:, place]]
            at, item = np.nonzero(close)
            inside = _ONES[prints[at] ^ group.prints[item]].sum(1, dtype=np.int64) <= self.radius
            for start, i in zip(starts[at[inside]].tolist(), item[inside].tolist(), strict=True):
                stretch = Counter(shingles[start:start + size].tolist())
                both = (stretch & group.counts[i]).total()
                similarity = both / (stretch.total() + group.counts[i].total() - both)
                if similarity >= least:
                    found[group.ids[i]] = max(similarity, found.get(group.ids[i], 0.0))
        return found


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, least: float = 0.8,
                         block_bytes: int = 4 << 20) -> DataFrame:
    """Every row of ``documents`` with ``found``: the benchmark items in its text and their similarity.

    An item is found where a stretch of the text, as long as the item, shares
    ``least`` or more of the shingles of five words, repeats counted. Case and
    punctuation don't matter. Items of fewer words are one shingle. Null and
    empty texts and items find nothing; a repeated item id is listed once with
    its best similarity. The benchmark is taken in blocks of about
    ``block_bytes`` of text, so any number of items fits into memory.
    """
    named = documents.drop("found").withColumn("found", F.expr("cast(map() as map<bigint, double>)"))
    names, kinds = named.columns, named.dtypes
    at = names.index("text")
    schema = ", ".join(f"`{c}` {kind}" for c, kind in kinds)
    benchmark = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    blocks = max(1, math.ceil((benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes))
    for block in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        index = documents.sparkSession.sparkContext.broadcast(BenchmarkIndex([tuple(x) for x in items]))

        def work(batch: pa.RecordBatch, index=index) -> pa.RecordBatch:
            known = index.value
            words, rows = _words(batch.column(at))
            found = [dict(x) for x in batch.column(len(names) - 1).to_pylist()]
            for width in known.known:
                shingles = _shingles(words, width)
                hits = known.hits(shingles, width)
                row = np.searchsorted(rows, hits, "right") - 1
                inside = hits + width <= rows[row + 1]
                hits, row = hits[inside], row[inside]
                for r in np.unique(row):
                    own = shingles[rows[r]:rows[r + 1] - width + 1]
                    for item, similarity in known.matches(own, width, hits[row == r] - rows[r], least).items():
                        found[r][item] = max(similarity, found[r].get(item, 0.0))
            return pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([list(x.items()) for x in found], pa.map_(pa.int64(), pa.float64()))],
                names)

        named = map_batches(named, work, schema)
    return named


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold benchmark items: doc_id, contaminated, the items' ids and the best similarity."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_items(documents, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", (F.size("found") > 0).alias("contaminated"),
                        F.array_sort(F.map_keys("found")).alias("item_ids"),
                        F.array_max(F.map_values("found")).alias("similarity"))
