"""Near-duplicate documents by SimHash, linked through Golay-code keys.

A 64-bit fingerprint is cut into three segments. If two fingerprints differ in
at most two bits, one segment is equal in both, and the others differ in at most
two bits. Decoding a segment with the binary Golay code gives the codewords near
it, and segments that differ in up to two bits always have a codeword in common.
So an equal segment together with a codeword of the next one is a key that close
fingerprints share. Fingerprints that share a key are compared, and the links
are followed to whole groups.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expframe.llm.common import map_batches, read_table, store, text_bytes
from expframe.llm.components import connected_components

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GENERATOR = 0b101011100011  # of the (23, 12) Golay code
MOST_BITS = 2
# Comparing each pair of a key costs more than trying every changed bit from about this many fingerprints on.
PAIRED = 64


@lru_cache(maxsize=1)
def _near_patterns() -> np.ndarray:
    """For each syndrome, the error patterns that lead to the codewords near a word; one pattern may repeat.

    A word within two bits of a codeword has that one. Any other word has one
    codeword at distance three and five at distance four.
    """
    patterns: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for places in combinations(range(23), weight):
            pattern = sum(1 << p for p in places)
            rest = pattern
            for bit in range(22, 10, -1):
                if rest >> bit & 1:
                    rest ^= GENERATOR << (bit - 11)
            if weight < 4 or patterns[rest][0].bit_count() == 3:
                patterns[rest].append(pattern)
    return np.array([(found * 6)[:6] for found in patterns])


def codeword_keys(words: np.ndarray) -> np.ndarray:
    """The 12-bit message parts of the codewords near each 23-bit word; six columns, in which some may repeat."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return (words.astype(np.int64)[:, None] ^ _near_patterns()[rest]) >> 11


def fingerprint_keys(prints: np.ndarray) -> np.ndarray:
    """Keys of 64-bit fingerprints: 18 columns, in which some may repeat."""
    parts = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    keys = [(i << 40 | equal << 12)[:, None] | codeword_keys(parts[(i + 1) % 3]) for i, equal in enumerate(parts)]
    return np.concatenate(keys, axis=1)


def fingerprint(text: bytes, width: int) -> int:
    """SimHash of the text's word shingles, each of ``width`` words; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - width + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(
        starts[:count].tolist(), ends[-count:].tolist(), strict=True)], np.uint64)
    # Bits are summed in blocks that a byte can count.
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(0, dtype=np.int64)
    return int((2 * ones > count) @ (1 << np.arange(64, dtype=np.uint64)))


def fingerprints(documents: DataFrame, width: int = 3) -> DataFrame:
    """Every row of ``documents`` with ``simhash``, a long, added; ``text`` itself goes."""
    kept = documents.select(*[c for c in documents.columns if c not in ("text", "simhash")], "text")
    names = kept.columns[:-1]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column(len(names)))
        joined = data.tobytes()
        found = [fingerprint(joined[a:b], width) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.array(found, np.uint64).view(np.int64))],
                                          [*names, "simhash"])

    return map_batches(kept, work, "".join(f"`{c}` {kind}, " for c, kind in kept.dtypes[:-1]) + "simhash long")


def close_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join all ``simhash`` values within ``most_bits`` bits of each other.

    Every link is between close values, and any two close values are linked
    directly or over others. Values are expected to be distinct.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the keys find fingerprints that differ in up to {MOST_BITS} bits")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = batch.column(0).to_numpy()
        keys = np.sort(fingerprint_keys(values.view(np.uint64)), axis=1)
        new = np.ones(keys.shape, bool)
        new[:, 1:] = keys[:, 1:] != keys[:, :-1]
        return pa.RecordBatch.from_pydict({"key": keys[new], "simhash": np.repeat(values, new.sum(1))})

    keyed = map_batches(prints.select("simhash"), work, "key long, simhash long")
    sizes = keyed.groupBy("key").agg(F.count("key").alias("size")).where("size > 1")
    shared = store(keyed.join(sizes, "key"), "keys")
    # Few fingerprints under a key: compare each pair.
    few = shared.where(F.col("size") <= PAIRED).groupBy("key").agg(F.collect_list("simhash").alias("all"))
    pairs = few.select(F.explode("all").alias("a"), "all").select("a", F.explode("all").alias("b")).where("a < b")
    pairs = pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)
    # Many: changing one bit or none of each makes values within two bits meet, and no others.
    many = shared.where(F.col("size") > PAIRED).select("simhash").distinct()
    changes = F.array(F.lit(0).cast("long"), *[F.lit((1 << b) - (b == 63) * (1 << 64)).cast("long") for b in range(64)])
    changed = many.select("simhash", F.explode(changes).alias("change")).select(
        "simhash", F.col("simhash").bitwiseXOR(F.col("change")).alias("met"))
    if most_bits == MOST_BITS:
        centres = changed.groupBy("met").agg(F.min("simhash").alias("a"))
    else:  # one of the two has to stay as it is; at no bits, distinct values have no links
        centres = many.select(F.col("simhash").alias("met"), F.col("simhash").alias("a")).where(F.lit(most_bits > 0))
    met = changed.join(centres, "met").where("a != simhash")
    return pairs.union(met.select("a", F.col("simhash").alias("b"))).distinct()


def near_duplicates(documents: DataFrame, width: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """Every row of ``documents`` (doc_id, text) with its fingerprint and group.

    ``component_id`` is the smallest doc_id reachable over fingerprints that
    differ in at most ``most_bits`` bits, the document itself included. Null and
    empty texts have the fingerprint 0, which links like any other. Repeated
    rows stay. Where ids repeat or are null, ``group`` tells groups apart, and
    ``text_hash`` the texts of one id.
    """
    hashed = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    rows = store(fingerprints(hashed, width), "fingerprints")
    prints = store(rows.groupBy("simhash").agg(F.min("doc_id").alias("first")), "distinct")
    groups = connected_components(close_fingerprints(prints, most_bits))
    grouped = store(prints.join(groups, prints.simhash == groups.node, "left")
                    .select("simhash", "first", F.coalesce("component", "simhash").alias("group")), "groups")
    named = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named = grouped.join(named, "group").select("simhash", "group", "component_id")
    return rows.join(named, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id", "group", "text_hash")


def first_of_groups(documents: DataFrame, width: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """One row of every near-duplicate group: the one with the smallest doc_id; null ids come last.

    Of several texts with that id, the one with the smallest hash stays, and of
    repeated rows one.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = near_duplicates(documents, width, most_bits).groupBy("group").agg(F.min(key).alias("_key"))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    kept = documents.withColumn("_row", row).join(first.select("_key"), F.col("_row").eqNullSafe(F.col("_key")))
    return kept.dropDuplicates(["_key"]).select(*[F.col(f"`{c}`") for c in documents.columns])


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, fingerprints within two bits."""
    groups = near_duplicates(read_table(spark, folder, "documents"), 3, 2)
    return groups.select("doc_id", "fingerprint", "component_id")
