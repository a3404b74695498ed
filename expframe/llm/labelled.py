"""Labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_documents(documents: DataFrame, labels: DataFrame, label: str, most: int,
                       folds: tuple[int, ...] = (0, 1, 2, 3, 4)) -> DataFrame:
    """``documents`` (doc_id, text) that have a label, as doc_id, text, ``label``.

    Of the labelled ids about ``most`` are taken, by a hash of the id, so that
    the broadcast is bounded and every run fits on the same rows. ``folds``
    keeps ids whose ``crc32(id as text) mod 5`` is listed. An id with several
    labels counts as its largest one; null ids and labels are left out.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()
                          & (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).isin(*folds))
    share = most / max(1, usable.count())
    if share < 1:
        usable = usable.where(F.pmod(F.xxhash64("doc_id", F.lit(label)), F.lit(1 << 30)) < int(share * (1 << 30)))
    chosen = usable.groupBy("doc_id").agg(F.max(label).alias(label))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
