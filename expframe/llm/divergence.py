"""How the wording of a corpus' sources differs, per language: between sources, and by their typical terms.

The sources of a language are compared over its whole vocabulary. Most terms are
missing from most sources, so the sum over all terms is taken as if both counts were
zero, and then corrected. What one source's own counts correct follows from how often it has
each count. What two sources correct together comes from a frequent-pattern tree: every term is
a row of its non-zero counts in a fixed order of sources, and rows that begin alike share their
path. A node and an ancestor of it settle their pair of sources once for all terms below.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from expframe.functions.ordering import first_rows
from expframe.llm.common import LOWER, RollingHash, map_batches, read_table, store, text_bytes, word_spans

TERM_BYTE = np.zeros(256, bool)
TERM_BYTE[65:91] = TERM_BYTE[97:123] = TERM_BYTE[128:] = True


def count_terms(documents: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of every term: lang, source, term.

    ``documents`` has ``lang``, ``source`` and ``text``, none of them null. Terms are
    runs of letters and characters beyond ASCII; only A-Z is lower-cased. The rows of a
    lang and term lie in one partition.
    """
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch["text"])
        starts, ends, before = word_spans(data, offsets, TERM_BYTE)
        data = LOWER[data]
        _, at, term = np.unique(RollingHash(data)(starts, ends), return_index=True, return_inverse=True)
        groups = pa.StructArray.from_arrays([batch["lang"], batch["source"]], ["lang", "source"]).to_pylist()
        numbers: dict[tuple[str, str], int] = {}
        group = np.array([numbers.setdefault((g["lang"], g["source"]), len(numbers)) for g in groups], np.int64)

        n_terms = max(1, len(at))
        in_document, n = np.unique(np.repeat(np.arange(len(group)), np.diff(before)) * n_terms + term, return_counts=True)
        keys, which, docs = np.unique(group[in_document // n_terms] * n_terms + in_document % n_terms,
                                      return_inverse=True, return_counts=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, which, n)
        langs, sources = (pa.array(names, pa.string()) for names in zip(*numbers, strict=True))
        of_group, of_term = pa.array(keys // n_terms), pa.array(keys % n_terms)
        return pa.RecordBatch.from_arrays(
            [langs.take(of_group), sources.take(of_group), _texts(data, starts[at], ends[at]).take(of_term),
             pa.array(total), pa.array(docs)], names=["lang", "source", "term", "n", "docs"])

    counted = map_batches(documents, count, "lang string, source string, term string, n long, docs long")
    return (counted.repartition("lang", "term").groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """The stretches of ``data`` from ``starts`` to ``ends`` as texts."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    picked = data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(picked))


def _share(count: str, total: str) -> Column:
    """Smoothed share of a term in billionths, from 1; exact for any counts."""
    return F.expr(f"1 + (cast({count} + 2 as decimal(20, 0)) * 1000000000) div ({total} + 2 * n_terms)")


def _gap(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _joint_corrections(rows: DataFrame) -> DataFrame:
    """What pairs of sources correct together: lang, source, item (the later one in the tree), value.

    ``rows`` has one row per term: ``lang`` and ``path`` (source, share ``p`` of the term, share ``p0`` of
    an absent one). Each block of rows makes a tree of its own. Rows that follow each
    other share the nodes they begin with; their order changes no sum.
    """
    def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    def correct(batch: pa.RecordBatch) -> pa.RecordBatch:
        path = batch["path"]
        depth = path.value_lengths().to_numpy()
        row = np.repeat(np.arange(len(depth)), depth)
        column = np.arange(len(row)) - np.repeat(np.cumsum(depth) - depth, depth)
        items = path.flatten()
        sources, langs = (x.dictionary_encode() for x in (items.field("source"), batch["lang"]))
        source, p, p0 = (np.full((len(depth), depth.max()), -1, np.int64) for _ in range(3))
        source[row, column] = sources.indices.to_numpy()
        p[row, column], p0[row, column] = items.field("p").to_numpy(), items.field("p0").to_numpy()
        lang = langs.indices.to_numpy().astype(np.int64)

        same = (source[1:] == source[:-1]) & (p[1:] == p[:-1]) & (lang[1:] == lang[:-1])[:, None]
        opens = np.vstack([np.ones((1, source.shape[1]), bool), ~np.logical_and.accumulate(same, axis=1)])
        n_sources, found = len(sources.dictionary), {}
        for below in range(1, source.shape[1]):
            first = np.flatnonzero(opens[:, below])
            times = np.diff(first, append=len(depth))
            real = source[first, below] >= 0
            node, times = first[real], times[real]
            for above in range(below):
                a, a0, b, b0 = p[node, above], p0[node, above], p[node, below], p0[node, below]
                value = times * (gap(a, b) - gap(a, b0) - gap(a0, b) + gap(a0, b0))
                keys, which = np.unique((lang[node] * n_sources + source[node, above]) * n_sources + source[node, below],
                                        return_inverse=True)
                sums = np.zeros(len(keys), np.int64)
                np.add.at(sums, which, value)
                for key, total in zip(keys.tolist(), sums.tolist(), strict=True):
                    found[key] = found.get(key, 0) + total
        keys = np.array(list(found), np.int64)
        return pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(keys // n_sources ** 2)),
             sources.dictionary.take(pa.array(keys // n_sources % n_sources)),
             sources.dictionary.take(pa.array(keys % n_sources)), pa.array(list(found.values()), pa.int64())],
            names=["lang", "source", "item", "value"])
    return map_batches(rows, correct, "lang string, source string, item string, value long")


def compare_sources(documents: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """How far each source of a language is from the others, and the terms it is typical for.

    ``documents`` has ``lang``, ``source`` and ``text``; null counts as empty, further columns are
    ignored. A language keeps the terms of at least ``least_documents`` of its documents. A
    term's share ``p`` of a source, or of the language, is smoothed by two occurrences and given in
    billionths. Two shares differ by ``(p - q)² / (p + q)``, rounded down.

    Returns lang, source, part, item, value, rank. Part ``pair`` has every other source of the language with
    the sum over all kept terms; part ``term`` the ``top_terms`` terms that the source uses more than the language.
    The highest value has rank 1; ties go by item. A source without a kept term has pairs and no terms.
    """
    documents = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    of_term = Window.partitionBy("term", "lang")
    kept = store(count_terms(documents)
                 .select("lang", "source", "term", "n", F.sum("n").over(of_term).alias("lang_n"),
                         F.sum("docs").over(of_term).alias("docs"),
                         (F.row_number().over(of_term.orderBy("source")) == 1).alias("first"))
                 .where(F.col("docs") >= least_documents).drop("docs"), "kept-terms")
    langs = kept.where("first").groupBy("lang").agg(F.count("term").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = store(documents.select("lang", "source").distinct()
                   .join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                   .fillna(0, ["total", "n_terms", "lang_total"])
                   .withColumn("p0", F.when(F.col("n_terms") > 0, _share("0", "total")).otherwise(1)), "sources")
    shares = store(kept.join(groups, ["lang", "source"])
                   .select("lang", "source", "term", "total", "p0", _share("n", "total").alias("p"),
                           _share("lang_n", "lang_total").alias("q")), "shares")

    typical = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), _gap("p", "q").alias("value"))
    typical = first_rows(typical, ["lang", "source"], [F.desc("value"), F.col("item")], top_terms, "rank")

    others = groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("other_p0"))
    pairs = groups.join(others, "lang").where("source != item")
    absent = pairs.select("lang", "source", "item", (F.col("n_terms") * _gap("p0", "other_p0")).alias("value"))
    alone = (shares.groupBy("lang", "source", "p0", "p").agg(F.count("term").alias("times"))
             .join(others, "lang").where("source != item")
             .select("lang", "source", "item",
                     (F.col("times") * (_gap("p", "other_p0") - _gap("p0", "other_p0"))).alias("value")))
    paths = (shares.groupBy("term", "lang")
             .agg(F.sort_array(F.collect_list(F.struct("total", "source", "p", "p0"))).alias("path"))
             .select("lang", "path").sortWithinPartitions("lang", "path"))
    ends = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    both = alone.unionByName(_joint_corrections(paths)).select("lang", F.inline(ends), "value")
    apart = absent.unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    apart = first_rows(apart, ["lang", "source"], [F.desc("value"), F.col("item")], (1 << 31) - 1, "rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (apart.withColumn("part", F.lit("pair")).select(columns)
            .unionByName(typical.withColumn("part", F.lit("term")).select(columns)))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every source of the documents against the others of its language, with its ten most typical terms."""
    return compare_sources(read_table(spark, folder, "documents").select("lang", "source", "text"))


DOCUMENT_SOURCES_SQL = r"""
with d as (select row_number() over () as id, coalesce(lang, '') as lang, coalesce(source, '') as source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text from documents),
w as (select id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) as term from d),
kept as (select lang, term, count(*) as n from w group by all having count(distinct id) >= 10),
v as (select lang, count(*) as v, sum(n) as total from kept group by all),
c as (select lang, source, term, count(*) as n from w join kept using (lang, term) group by all),
g as (select lang, source, coalesce(sum(n), 0) as total
      from (select distinct lang, source from d) left join c using (lang, source) group by all),
p as (
  select lang, source, term, coalesce(c.n, 0) as n,
    1 + (1000000000 * (coalesce(c.n, 0) + 2)::hugeint) // (g.total + 2 * v)::hugeint as p,
    1 + (1000000000 * (kept.n + 2)::hugeint) // (v.total + 2 * v)::hugeint as q
  from g join v using (lang) join kept using (lang) left join c using (lang, source, term)
),
found as (
  select a.lang, a.source, 'pair' as part, b.source as item,
    coalesce(sum(((x.p - y.p) * (x.p - y.p)) // (x.p + y.p)), 0)::bigint as value
  from g a join g b on a.lang = b.lang and a.source != b.source
  left join p x on x.lang = a.lang and x.source = a.source
  left join p y on y.lang = b.lang and y.source = b.source and y.term = x.term
  where x.term is null or y.term is not null group by all
  union all
  select lang, source, 'term', term, (((p - q) * (p - q)) // (p + q))::bigint from p where n > 0 and p > q
)
select *, (row_number() over (partition by lang, source, part order by value desc, item))::int as rank
from found qualify part = 'pair' or rank <= 10
"""
