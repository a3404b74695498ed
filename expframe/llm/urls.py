"""Allow and block rules for URLs, matched as host-suffix and path-prefix expressions.

Every URL is expanded into the expressions that a rule fitting it could have,
as safe-browsing lists do. The expressions meet the rules in an equi-join on
the first four bytes of their digests; the full digest and the rule's path then
confirm the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from expframe.llm.common import read_table

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _folder(path: Column) -> Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)", 1)


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, folder), 256)


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Every row of ``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` added.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains when the URL's path starts with the rule's path. Of several
    fitting rules the longest (host and path together) decides, then the longer
    host, then the smaller verdict. URLs that no rule fits get a null ``rule``
    and the ``default`` verdict; so do null URLs and texts without ``://``,
    which have an empty host and path. Rules with a null part are ignored.
    Columns of ``urls`` that are named like an added one are replaced. Repeated
    URLs are judged once.
    """
    rules = (rules.where("host is not null and path is not null and verdict is not null")
             .select(F.col("host").alias("_rule_host"), F.col("path").alias("_rule_path"),
                     F.col("verdict").alias("_rule_verdict"))
             .withColumn("_full", _digest(F.col("_rule_host"), _folder(F.col("_rule_path"))))
             .withColumn("_short", F.substring("_full", 1, 8)))
    deepest = rules.agg(F.max(F.size(F.split("_rule_host", r"\."))), F.max(F.size(F.split("_rule_path", "/")))).first()
    labels_most, parts_most = deepest[0] or 0, deepest[1] or 0

    urls = urls.drop("host", "path", "rule", "verdict")
    parsed = urls.select(F.col(url_col).alias("_url")).where("_url is not null").distinct().select(
        "_url", host_of(F.col("_url")).alias("_host"), path_of(F.col("_url")).alias("_path"))
    labels, parts = F.split("_host", r"\."), F.split("_path", "/")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(labels_most, 1)))),
                           lambda n: F.concat_ws(".", F.slice(labels, -n, n)))
    prefixes = F.transform(F.sequence(F.lit(0), F.least(F.size(parts), F.lit(max(parts_most, 1))) - 1),
                           lambda n: F.when(n == 0, "").otherwise(F.concat(F.concat_ws("/", F.slice(parts, 1, n)),
                                                                           F.lit("/"))))
    expressions = (parsed.where("_host != ''")
                   .select("_url", "_path", "_host", F.explode(suffixes).alias("_suffix"), prefixes.alias("_prefixes"))
                   .select("_url", "_path", "_host", "_suffix", F.explode("_prefixes").alias("_prefix"))
                   .select("_url", "_path", _digest(F.col("_suffix"), F.col("_prefix")).alias("_digest"))
                   .withColumn("_short", F.substring("_digest", 1, 8)))
    fits = (F.col("_digest") == F.col("_full")) & F.startswith("_path", F.col("_rule_path"))
    rank = F.struct(F.length("_rule_host") + F.length("_rule_path"), F.length("_rule_host"))
    matched = (expressions.join(rules, "_short").where(fits)
               .select("_url", F.struct((-rank.getField("col1")).alias("a"), (-rank.getField("col2")).alias("b"),
                                        F.col("_rule_verdict").alias("verdict"),
                                        F.concat("_rule_host", "_rule_path").alias("rule")).alias("_best"))
               .groupBy("_url").agg(F.min("_best").alias("_best")))
    out = urls.join(matched, F.col(url_col) == F.col("_url"), "left")
    url = F.col(url_col)
    return out.select(*[F.col(c) for c in urls.columns], F.coalesce(host_of(url), F.lit("")).alias("host"),
                      F.coalesce(path_of(url), F.lit("")).alias("path"), F.col("_best.rule").alias("rule"),
                      F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the crawl rules allow: page_id, host, path, the rule that decided, and its verdict."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
