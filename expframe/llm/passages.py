"""Removal of passages that occur more than once in a corpus, by suffix arrays.

Every string of ``LENGTH`` bytes that starts in more than one place is found.

1. A string is filed under the smallest hash of the ``SEED`` bytes long strings in
   it, so equal strings are filed alike. Neighbouring strings mostly share that
   anchor and form one fragment. Fragments under an anchor that occurs once hold
   nothing repeated; fragments that occur twice as a whole are repeated throughout.
2. What is left, the edges of repeated passages, is dealt to shards by anchor. A
   shard sorts its fragments' suffixes; neighbours with a common prefix of
   ``LENGTH`` bytes are repeated.
3. An anchor with very many different fragments is spread over several shards.
   Their strings are merged by binary search in the other shards' sorted strings.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expframe.llm.common import RollingHash, map_batches, read_table, store, text_bytes
from expframe.llm.suffixes import common_prefixes, suffix_array

LENGTH = 200
SEED = 100
SHARD_FRAGMENTS = 8192


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def text_fragments(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Fragments of texts: row, start in the text, number of strings, anchor, how often it occurs, content hash."""
    names = ("row", "start", "strings", "anchor", "times", "content")
    if len(data) < LENGTH:
        return {name: np.zeros(0, np.int64) for name in names}
    hashed, width = RollingHash(data), LENGTH - SEED + 1
    seeds = hashed.windows(SEED)
    seeds = np.append(seeds, np.full(width, ~np.uint64(0)))[:len(data) - SEED + 1]
    anchors = _smallest(seeds, width)
    text_end = np.repeat(offsets[1:], np.diff(offsets))[:len(anchors)]
    whole = np.arange(len(anchors)) + LENGTH <= text_end
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (anchors[1:] != anchors[:-1])
    start = np.flatnonzero(new)
    stop = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True)) + 1
    anchor = anchors[start]
    # A seed is an anchor if it is the largest of the minima around it.
    around = ~_smallest(~np.concatenate([np.zeros(width - 1, np.uint64), anchors, np.zeros(width - 1, np.uint64)]), width)
    places = np.flatnonzero(around == seeds)
    low, high = np.searchsorted(places, start), np.searchsorted(places, stop + width - 1)
    fragment = np.repeat(np.arange(len(start)), high - low)
    place = places[np.arange(len(fragment)) - np.repeat(np.cumsum(high - low) - high, high - low)]
    times = np.bincount(fragment[seeds[place] == anchor[fragment]], minlength=len(start))
    row = np.searchsorted(offsets, start, "right") - 1
    return dict(zip(names, (row, start - offsets[row], stop - start, anchor.view(np.int64), times,
                            hashed(start, stop + LENGTH - 1).view(np.int64)), strict=True))


def repeated_strings(fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fragment and offset of every string of ``LENGTH`` bytes in ``fragments``, and whether it occurs twice."""
    data = np.frombuffer(b"".join(fragments), np.uint8)
    sizes = np.array([len(x) for x in fragments])
    ends = np.repeat(np.cumsum(sizes), sizes)
    order = suffix_array(data, ends)
    shared = np.append(common_prefixes(data, ends, order) >= LENGTH, False)
    twice = np.zeros(len(data), bool)
    twice[order] = shared[:-1] | shared[1:]
    start = np.flatnonzero(np.arange(len(data)) + LENGTH <= ends)
    fragment = np.repeat(np.arange(len(sizes)), sizes)[start]
    return fragment, start - (np.cumsum(sizes) - sizes)[fragment], twice[start]


def _runs(content: np.ndarray, offset: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of neighbouring offsets: content, first offset, number of strings."""
    new = np.ones(len(offset), bool)
    new[1:] = (np.diff(offset) != 1) | (np.diff(content) != 0)
    first = np.flatnonzero(new)
    return {"content": content[first], "first": offset[first], "strings": np.diff(np.append(first, len(offset)))}


def _search_shard(table: pa.Table) -> pa.Table:
    """Repeated strings of one shard; for spread anchors also one row for each string that other shards may have."""
    fragments = table["bytes"].to_pylist()
    content, spread = table["content"].to_numpy(), table["spread"].to_numpy()
    fragment, offset, twice = repeated_strings(fragments)
    runs = _runs(content[fragment[twice]], offset[twice])
    found = pa.table({**runs, "string": pa.nulls(len(runs["first"]), pa.int64())})
    wide = spread[fragment]
    if wide.any():
        data = np.frombuffer(b"".join(fragments), np.uint8)
        sizes = np.array([len(x) for x in fragments])
        start = ((np.cumsum(sizes) - sizes)[fragment] + offset)[wide]
        string, one = np.unique(RollingHash(data)(start, start + LENGTH).view(np.int64), return_index=True)
        found = pa.concat_tables([found, pa.table({
            "content": content[fragment][wide][one], "first": offset[wide][one],
            "strings": np.ones(len(one), np.int64), "string": string})])
    return found.append_column("shard", pa.array(np.full(len(found), table["shard"][0].as_py())))


def _merge_shards(table: pa.Table) -> pa.Table:
    """The strings that two or more shards have, by binary search in every shard's sorted strings."""
    table = table.sort_by([("shard", "ascending"), ("string", "ascending")])
    shard, string = table["shard"].to_numpy(), table["string"].to_numpy()
    cut = np.flatnonzero(np.append(True, np.diff(shard) != 0))
    have = np.zeros(len(string), np.int64)
    for a, b in zip(cut, np.append(cut[1:], len(string)), strict=True):
        own = string[a:b]
        at = np.minimum(np.searchsorted(own, string), len(own) - 1)
        have += own[at] == string
    return table.filter(pa.array(have > 1)).select(["content", "first", "strings"])


def repeated_runs(texts: DataFrame, shard_fragments: int = SHARD_FRAGMENTS) -> DataFrame:
    """Where strings of ``LENGTH`` bytes start that also start elsewhere in ``texts`` (text_hash, text).

    Returns runs of neighbouring starts: ``text_hash``, ``start``, ``strings``.
    Every row of ``texts`` counts, so a text that occurs twice is repeated.
    """
    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = text_fragments(*text_bytes(batch.column(1)))
        hashes = batch.column(0).take(pa.array(found.pop("row")))
        return pa.RecordBatch.from_pydict({"text_hash": hashes, **found})

    fragments = map_batches(texts, cut, "text_hash long, start long, strings long, anchor long, times long, content long")
    anchors = fragments.groupBy("anchor").agg(F.sum("times").alias("times"), F.count("anchor").alias("n"),
                                              F.min("content").alias("low"), F.max("content").alias("high"))
    alike = ((F.col("low") == F.col("high")) & (F.col("n") > 1)).alias("alike")
    shared = store(fragments.drop("times").join(anchors.where("times > 1").select("anchor", alike), "anchor"), "shared")
    settled = shared.where("alike").select("text_hash", "start", "strings")

    place = F.struct("text_hash", "start", "strings")
    contents = store(shared.where("not alike").groupBy("anchor", "content")
                     .agg(F.count("content").alias("n"), F.min(place).alias("place")), "contents")
    kinds = contents.groupBy("anchor").agg(F.count("content").alias("kinds"))
    total = contents.count()
    shards = F.ceil(F.col("kinds") / shard_fragments)
    asked = contents.join(kinds, "anchor").select(
        F.col("place.*"), "content", (shards > 1).alias("spread"),
        F.pmod(F.xxhash64("anchor", F.pmod("content", shards)), F.lit(math.ceil(total / shard_fragments) * 2 or 1))
        .alias("shard")).withColumnRenamed("text_hash", "_text")
    piece = F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1,
                        (F.col("strings") + LENGTH - 1).cast("int"))
    wanted = asked.groupBy("_text").agg(F.collect_list(F.struct("start", "strings", "content", "spread", "shard"))
                                        .alias("asked"))
    cutout = (texts.join(wanted, F.col("text_hash") == F.col("_text")).select("text", F.inline("asked"))
              .select("content", "spread", "shard", piece.alias("bytes")).dropDuplicates(["content"]))
    found = store(cutout.groupBy("shard").applyInArrow(
        _search_shard, "content long, first long, strings long, string long, shard long"), "found")
    strings = found.where("string is not null")
    spread = strings.count()
    merged = strings.groupBy(F.pmod("string", F.lit(spread // 1_000_000 + 1)).alias("part"))
    runs = found.where("string is null").select("content", "first", F.col("strings").alias("_n"))
    if spread:
        runs = runs.union(merged.applyInArrow(_merge_shards, "content long, first long, strings long"))

    often = shared.where("not alike").join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"])
    edges = (contents.where("n = 1").select("content", "place.*").drop("strings").join(runs, "content")
             .select("text_hash", (F.col("start") + F.col("first")).alias("start"), F.col("_n").alias("strings")))
    return settled.union(often.select("text_hash", "start", "strings")).union(edges)


def remove_repeated(documents: DataFrame) -> DataFrame:
    """Every row of ``documents`` (doc_id, text) without the bytes of repeated strings.

    A byte goes if a string of ``LENGTH`` bytes that covers it also starts
    anywhere else, in the same text too. Adds to doc_id: ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` of the remaining
    bytes, and ``spans`` (start and end of each run). Nothing is merged across
    texts. A null text counts as empty; repeated rows are copies of each other.
    """
    text = F.coalesce("text", F.lit(""))
    documents = documents.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    runs = repeated_runs(documents.select("text_hash", "text"))
    runs = store(runs.groupBy("text_hash").agg(F.collect_set(F.struct("start", "strings")).alias("runs")), "runs")

    def clean(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column(1))
        data = data.tobytes()
        out: dict[str, list] = {name: [] for name in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "spans")}
        for a, b, found in zip(offsets[:-1], offsets[1:], batch.column(2).to_pylist(), strict=True):
            spans: list[list[int]] = []
            for start, end in sorted((r["start"], r["start"] + r["strings"] + LENGTH - 1) for r in found or ()):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(end, spans[-1][1])
                else:
                    spans.append([start, end])
            kept, at = hashlib.sha256(), a
            for start, end in spans:
                kept.update(data[at:a + start])
                at = a + end
            kept.update(data[at:b])
            for name, value in zip(out, (b - a, sum(y - x for x, y in spans), len(spans), kept.hexdigest(),
                                         [{"start": x, "end": y} for x, y in spans]), strict=True):
                out[name].append(value)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, list(out.values())[:-1]),
                                           pa.array(out["spans"], kind)], ["doc_id", *out])

    return map_batches(documents.join(runs, "text_hash", "left").select("doc_id", "text", "runs"), clean,
                       f"doc_id {dict(documents.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, "
                       "kept_sha256 string, spans array<struct<start: bigint, end: bigint>>")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of 200 bytes or more that occur elsewhere too."""
    return remove_repeated(read_table(spark, folder, "documents"))
