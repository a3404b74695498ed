"""Hard negatives for training an embedding model: rows of another label that score almost like a positive.

Every anchor is held against every row, in blocks: a task has one block of rows and
one of anchors, so its memory is bounded and no table is broadcast. Most pairs
are never scored. Each vector is rotated at random and stored as one sign
bit per dimension, together with its length and its alignment, the cosine between it
and its code. Bit counts estimate the product of an anchor with the code. What the
code leaves out of the vector is at right angles to it and of known length, so
Cauchy-Schwarz bounds the rest of the product. Only the pairs whose interval reaches
into a wanted range get their exact integer score; none is lost.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from expframe.functions.ordering import first_rows
from expframe.llm.common import map_batches, read_table, store
from expframe.session import ship_package, shuffle_partitions

BLOCK_BYTES = 8 << 20
PLANES = 5
#: Larger components could take a score beyond a 64-bit integer.
LARGEST = 1 << 27

_ROW = "id long, label long, vector array<int>, code binary, norm double, alignment double"


def rotate(vectors: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """Random rotation of the rows, padded with zeros to ``size`` dimensions (a power of two)."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, size))
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors
    for flips in signs:
        out *= flips
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), size)
            half *= 2
        out /= np.sqrt(size)
    return out


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    return np.pad(packed, [(0, 0)] * (bits.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """A column of integer lists as a matrix; shorter lists are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def encode_vectors(items: DataFrame, width: int) -> DataFrame:
    """``items`` (id, label, vector of integers) with one-bit codes, lengths and alignments."""
    size = 1 << max(0, width - 1).bit_length()

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        rotated = rotate(_matrix(batch["vector"], width), size)
        norm = np.sqrt((rotated ** 2).sum(1))
        along = np.abs(rotated).sum(1) / np.sqrt(size)
        alignment = np.divide(along, norm, out=np.ones(len(norm)), where=norm > 0)
        codes = pa.array([row.tobytes() for row in _packed(rotated > 0)], pa.binary())
        return pa.RecordBatch.from_arrays([batch["id"], batch["label"], batch["vector"], codes, pa.array(norm),
                                           pa.array(np.minimum(alignment, 1.0))],
                                          names=["id", "label", "vector", "code", "norm", "alignment"])
    return map_batches(items, encode, _ROW)


class _Block:
    """A block of coded rows, able to bound and to compute their scores with an anchor."""

    def __init__(self, rows: pa.Table, width: int) -> None:
        self.size = 1 << max(0, width - 1).bit_length()
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = _matrix(rows["vector"], width)
        self.codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64).reshape(len(self.ids), -1)
        self.norm, self.alignment = rows["norm"].to_numpy(), rows["alignment"].to_numpy()
        self.ones = np.bitwise_count(self.codes).sum(1, dtype=np.int64)

    def bounds(self, anchor: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of a rotated anchor with the given rows."""
        low, length = anchor.min(), np.sqrt((anchor ** 2).sum())
        step = max((anchor.max() - low) / ((1 << PLANES) - 1), 1e-300)
        levels = np.rint((anchor - low) / step).astype(np.int64)
        rounding = np.sqrt(((low + step * levels - anchor) ** 2).sum())
        planes = _packed((levels >> np.arange(PLANES)[:, None] & 1).astype(bool))
        codes, counted = self.codes[rows], np.zeros(len(rows), np.int64)
        for bit, plane in enumerate(planes):
            counted += np.bitwise_count(codes & plane).sum(1, dtype=np.int64) << bit
        along = 2 * (low * self.ones[rows] + step * counted) - (low * self.size + step * levels.sum())
        along /= np.sqrt(self.size)
        across = np.sqrt(np.maximum(length ** 2 - np.maximum(np.abs(along) - rounding, 0) ** 2, 0))
        alignment, norm = self.alignment[rows], self.norm[rows]
        slack = alignment * rounding + np.sqrt(1 - alignment ** 2) * across + 1e-6 * length
        return norm * (alignment * along - slack), norm * (alignment * along + slack)

    def scores(self, anchor: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.vectors[rows] @ anchor

    def best(self, rows: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
        """Positions of the ``n`` highest scores; of equal ones, those with the smallest ids."""
        return np.lexsort((self.ids[rows], -scores))[:n]


def _reaching(low: np.ndarray, high: np.ndarray, n: int, least: float, most: float) -> np.ndarray:
    """Which intervals may hold one of the ``n`` highest scores between ``least`` and ``most``."""
    possible = (high >= least) & (low <= most)
    certain = low[(low >= least) & (high <= most)]
    return possible & (high >= np.partition(certain, -n)[-n]) if len(certain) >= n else possible


def _in_blocks(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, width: int,
               work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work`` applied to every block of rows with every block of anchors."""
    most = max(1024, BLOCK_BYTES // (4 * max(1, width)))
    row_blocks = max(shuffle_partitions(rows.sparkSession), -(-n_rows // most))
    anchor_blocks = max(1, -(-n_anchors // most))

    def dealt(df: DataFrame, own: Column, others: int, pair: Callable[[Column, Column], Column]) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        spread = df.withColumn("_own", own).withColumn("_other", every)
        return (spread.withColumn("_pair", pair(F.col("_own"), F.col("_other"))).drop("_own", "_other")
                .repartition(row_blocks * anchor_blocks, "_pair").groupBy("_pair"))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    ship_package(rows.sparkSession)
    return (dealt(rows, block(row_blocks), anchor_blocks, lambda own, other: own * anchor_blocks + other)
            .cogroup(dealt(anchors, block(anchor_blocks), row_blocks, lambda own, other: other * anchor_blocks + own))
            .applyInArrow(work, schema))


def mine_hard_negatives(items: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5,
                        least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the best rows of another label that score no higher.

    ``items`` has ``id``, ``label`` and ``vector``, an array of integers; ``is_anchor`` says
    which rows are anchors. The score of two rows is their inner product. An anchor's
    positives are the ``n_positives`` best other rows of its label. A negative of theirs scores
    at least ``least_percent`` per cent of the positive's score and at most as much. Higher scores
    come first, then smaller ids.

    Rows with a null id, label, vector or component, and those with a component beyond ``LARGEST``,
    take no part. Rows with the same id count as one, the smallest by label and vector. Shorter
    vectors are filled up with zeros. Further columns are ignored. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    """
    usable = items.select("id", F.col("label").cast("long").alias("label"), "vector", is_anchor.alias("anchor")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull()
        & F.forall("vector", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False))))
    single = usable.groupBy("id").agg(F.min(F.struct("label", F.col("vector").cast("array<int>").alias("vector"),
                                                     "anchor")).alias("_row")).select("id", "_row.*")
    single = store(single, "vectors")
    n_rows, n_anchors, width = single.agg(F.count("id"), F.count_if("anchor"), F.max(F.size("vector"))).first()
    width = max(1, width or 0)
    rows = store(encode_vectors(single.drop("anchor"), width), "codes")
    anchors = single.where("anchor").select("id", "label", "vector")

    def positives(block: pa.Table, given: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and given.num_rows:
            coded, exact = _Block(block, width), _matrix(given["vector"], width)
            rotated = rotate(exact, coded.size)
            for a, (anchor, label) in enumerate(zip(given["id"].to_pylist(), given["label"].to_pylist(), strict=True)):
                same = np.flatnonzero((coded.labels == label) & (coded.ids != anchor))
                same = same[_reaching(*coded.bounds(rotated[a], same), n_positives, -np.inf, np.inf)]
                scores = coded.scores(exact[a], same)
                top = coded.best(same, scores, n_positives)
                found += zip([anchor] * len(top), coded.ids[same[top]].tolist(), scores[top].tolist(), strict=True)
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    local = _in_blocks(rows, anchors, n_rows, n_anchors, width, positives,
                       "anchor_id long, positive_id long, positive_score long")
    best = store(first_rows(local, ["anchor_id"], [F.desc("positive_score"), F.col("positive_id")], n_positives,
                            "place").drop("place"), "positives")
    wanted = best.groupBy("anchor_id").agg(F.collect_list("positive_id").alias("positive_ids"),
                                           F.collect_list("positive_score").alias("positive_scores"))
    wanted = anchors.join(wanted, anchors["id"] == wanted["anchor_id"]).drop("anchor_id")

    def negatives(block: pa.Table, given: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and given.num_rows:
            coded, exact = _Block(block, width), _matrix(given["vector"], width)
            rotated = rotate(exact, coded.size)
            for a, row in enumerate(given.drop_columns(["vector"]).to_pylist()):
                other = np.flatnonzero(coded.labels != row["label"])
                low, high = coded.bounds(rotated[a], other)
                ranges = [(-(-least_percent * score // 100), score) for score in row["positive_scores"]]
                other = other[np.any([_reaching(low, high, n_negatives, *r) for r in ranges], 0)]
                scores = coded.scores(exact[a], other)
                for positive, (least, most) in zip(row["positive_ids"], ranges, strict=True):
                    fits = np.flatnonzero((scores >= least) & (scores <= most))
                    top = fits[coded.best(other[fits], scores[fits], n_negatives)]
                    found += [(row["id"], positive, most, *pair) for pair in
                              zip(coded.ids[other[top]].tolist(), scores[top].tolist(), strict=True)]
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    local = _in_blocks(rows, wanted, n_rows, n_anchors, width, negatives,
                       "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    ranked = first_rows(local, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.col("negative_id")],
                        n_negatives, "rank")
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(rows: list[tuple[int, ...]], names: list[str]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(names, columns, strict=True)})


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, in products of components scaled by 256.

    Every seventh vector takes the next label, so that some neighbours differ in label.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = read_table(spark, folder, "embeddings").where(finite)
    items = rows.select(F.col("vec_id").alias("id"), label.alias("label"), scaled.alias("vector"))
    return mine_hard_negatives(items, F.col("id") % 100 == 0)


EMBEDDING_NEGATIVES_SQL = """
with v as (
  select vec_id, case when vec_id % 7 = 0 then (label + 1) % 10 else label end as label,
    list_transform(embedding, lambda x: floor(x::double * 256)) as vector
  from embeddings
  where label is not null and embedding is not null
    and len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
),
pairs as (
  select a.vec_id as anchor_id, b.vec_id as other_id, a.label = b.label as same,
    list_dot_product(a.vector, b.vector)::bigint as score
  from v a join v b on a.vec_id != b.vec_id where a.vec_id % 100 = 0
),
positives as (
  select anchor_id, other_id as positive_id, score as positive_score from pairs where same
  qualify row_number() over (partition by anchor_id order by score desc, other_id) <= 5
)
select anchor_id, positive_id,
  row_number() over (partition by anchor_id, positive_id order by score desc, other_id)::int as rank,
  other_id as negative_id, positive_score, score as negative_score
from positives join pairs using (anchor_id)
where not same and 80 * positive_score <= 100 * score and score <= positive_score
qualify rank <= 5
"""
