"""Training-data preparation: splits, sampling, sharding, encoding, predictions.

Row orders come from seeded hashes of row ids, never from partition order,
so every result is the same at any partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from expframe.functions.ordering import positions
from expframe.functions.text import whitespace_tokens


def labelled_text(documents: DataFrame, labels: DataFrame, test_every: int = 5) -> DataFrame:
    """Documents with a 4-class label (quality * 2 + toxic) and a train/test split by doc_id."""
    lab = labels.where(F.col("quality").isNotNull() & F.col("toxic").isNotNull()).select(
        "doc_id", (F.col("quality") * 2 + F.col("toxic")).cast("int").alias("label"))
    d = documents.select("doc_id", "text").join(lab, "doc_id")
    return d.withColumn("split", F.when(F.col("doc_id") % test_every == 0, F.lit("test")).otherwise(F.lit("train")))


def read_split(documents: DataFrame, labels: DataFrame, split: str = "train") -> DataFrame:
    return labelled_text(documents, labels).where(F.col("split") == split).select("doc_id", "text", "label")


READ_SPLIT_SQL = """
select d.doc_id, d.text, (l.quality * 2 + l.toxic)::int as label from documents d join labels l using (doc_id)
where l.quality is not null and l.toxic is not null and d.doc_id % 5 <> 0
"""


def shuffle_take(df: DataFrame, n: int = 4000, seed: int = 42, id_col: str = "doc_id") -> DataFrame:
    """Exactly ``min(n, rows)`` rows chosen uniformly without replacement.

    Rows are ordered by a seeded 64-bit hash of their id (ties by id) and
    the first ``n`` are kept; Spark plans this as a per-partition top-n plus
    a final merge, so only ``n`` rows per partition move.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(id_col)), F.col(id_col)).limit(n)


def holdout_split(df: DataFrame, head: int = 1200, fraction: float = 0.33, id_col: str = "vec_id") -> DataFrame:
    """Keep the first ``head`` rows by id; the last ``fraction`` of them is the validation part."""
    kept = df.select(id_col).orderBy(id_col).limit(head)
    ranked = positions(kept, [], [id_col], name="_pos")
    m = kept.count()
    n_train = int(m * (1 - fraction))
    return ranked.select(id_col, F.when(F.col("_pos") <= n_train, F.lit("train")).otherwise(
        F.lit("validation")).alias("part"))


def shard_batches(df: DataFrame, world_size: int = 2, batch_size: int = 32, epoch: int = 0, seed: int = 0,
                  id_col: str = "vec_id") -> DataFrame:
    """Per-epoch shuffled positions, worker rank and batch number for every row.

    The global position is a distributed rank of ``hash(seed, epoch, id)``;
    rank = position mod world_size, batch = (position div world_size) div
    batch_size. No row is repeated or dropped.
    """
    h = df.select(id_col, F.xxhash64(F.lit(seed), F.lit(epoch), F.col(id_col)).alias("_h"))
    ranked = positions(h, [], ["_h", id_col], name="_pos")
    pos = (F.col("_pos") - 1).cast("bigint")
    return ranked.select(id_col, pos.alias("position"), (pos % world_size).cast("int").alias("rank"),
                         F.floor(F.floor(pos / world_size) / batch_size).cast("bigint").alias("batch"))


def build_vocabulary(documents: DataFrame, vocab_size: int = 30000, text_col: str = "text") -> DataFrame:
    """Ids 2.. for the most frequent tokens (ties by code point); 0 is padding, 1 unknown.

    Token counts are a partial aggregate over all texts; only the top
    ``vocab_size - 2`` tokens are kept, by a top-n sort.
    """
    toks = documents.select(text_col).select(F.explode(whitespace_tokens(F.col(text_col))).alias("token"))
    counts = toks.groupBy("token").agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.desc("_n"), "token").limit(vocab_size - 2)
    # The numbering window sees at most vocab_size - 2 rows (the limit above).
    ranked = top.withColumn("_r", F.row_number().over(Window.orderBy(F.desc("_n"), "token")))
    return ranked.select("token", (F.col("_r") + 1).cast("int").alias("id"))


def encode_text(documents: DataFrame, vocab: DataFrame, max_length: int = 128, text_col: str = "text",
                id_col: str = "doc_id", vocab_rows_bounded: bool = False) -> DataFrame:
    """Fixed-length token ids and attention mask per document (truncate, then pad with 0).

    ``vocab_rows_bounded`` says the vocabulary's row count is already capped
    (as by ``build_vocabulary``), so it is broadcast whatever its estimated size.
    """
    first = documents.select(id_col, text_col).select(
        id_col, F.slice(whitespace_tokens(F.col(text_col)), 1, max_length).alias("_t"))
    exploded = first.select(id_col, F.posexplode("_t").alias("_p", "token"))
    vb = F.broadcast(vocab) if vocab_rows_bounded else vocab
    ids = exploded.join(vb, "token", "left").select(id_col, "_p", F.coalesce("id", F.lit(1)).alias("id"))
    per_doc = ids.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("_p", "id"))).alias("_ids"))
    full = first.select(id_col).join(per_doc, id_col, "left")
    real = F.coalesce(F.transform("_ids", lambda x: x["id"]), F.array().cast("array<int>"))
    pad = F.array_repeat(F.lit(0), F.lit(max_length) - F.size(real))
    return full.select(id_col, F.concat(real, pad).cast("array<int>").alias("input_ids"),
                       F.concat(F.array_repeat(F.lit(1), F.size(real)), pad).cast("array<int>").alias("attention_mask"))


def predict_labels(scores: DataFrame, score_col: str = "embedding", n_classes: int = 10,
                   id_col: str = "vec_id", prefix: str = "class_") -> DataFrame:
    """Arg-max class of the first ``n_classes`` scores; the first wins ties; NaN never wins."""
    s = F.slice(F.col(score_col), 1, n_classes)
    best = F.array_max(F.filter(s, lambda x: ~F.isnan(x)))
    idx = (F.array_position(s, best) - 1).cast("int")
    x = scores.where(F.col(score_col).isNotNull() & (F.size(score_col) >= n_classes))
    return x.select(id_col, idx.alias("pred_index"),
                    F.when(idx.isNotNull(), F.concat(F.lit(prefix), idx.cast("string"))).alias("pred_name"))


PREDICT_LABELS_SQL = """
with s as (select vec_id, embedding[1:10] as s from embeddings where embedding is not null and len(embedding) >= 10),
b as (select vec_id, s, list_max(list_filter(s, lambda x: not isnan(x))) as m from s)
select vec_id, (list_position(s, m) - 1)::int as pred_index,
  case when m is not null then 'class_' || (list_position(s, m) - 1)::varchar end as pred_name from b
"""


def accuracy(predictions: DataFrame, labels: DataFrame, id_col: str = "vec_id", test_every: int = 5) -> DataFrame:
    """Share of rows whose prediction equals the label, per split; null on either side is wrong."""
    x = predictions.join(labels.select(id_col, "label"), id_col, "left")
    split = F.when(F.col(id_col) % test_every == 0, F.lit("test")).otherwise(F.lit("train"))
    ok = F.coalesce(F.col("pred_index") == F.col("label"), F.lit(False))
    g = x.groupBy(split.alias("split")).agg(F.count(F.lit(1)).alias("rows"), F.count_if(ok).alias("correct"))
    return g.select("split", "rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy"))


ACCURACY_SQL = PREDICT_LABELS_SQL.replace("select vec_id, (list_position", ", p as (select vec_id, (list_position", 1) \
    + """)
select case when p.vec_id % 5 = 0 then 'test' else 'train' end as split, count(*) as rows,
  count(*) filter (where p.pred_index = e.label) as correct,
  count(*) filter (where p.pred_index = e.label) / count(*) as accuracy
from p left join embeddings e using (vec_id) group by 1
"""
