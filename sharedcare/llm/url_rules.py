"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

Each URL is expanded into the expressions a rule could have: every suffix of
its host at a dot, with every folder of its path.  Expressions meet the rules
in an equi-join on a short prefix of their digest; the full digest and the
rule's whole path confirm a match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedcare.llm.inputs import corpus_table

#: Hex digits of the digest prefix that the join uses.
PREFIX_DIGITS = 8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rules of the crawl: host, path, action.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, "^(?s)(.*/)?", 1)


def _expressions(host: Column, path: Column, most_labels: int, most_folders: int) -> Column:
    """Host suffixes x folders, no deeper than the deepest rule."""
    labels, parts = F.split(host, r"\."), F.split(path, "/")
    n, folders = F.size(labels), F.least(F.size(parts) - 1, F.lit(most_folders))
    suffixes = F.transform(
        F.sequence(F.greatest(n - most_labels + 1, F.lit(1)), n), lambda i: F.array_join(F.slice(labels, i, n), ".")
    )
    prefixes = F.transform(
        F.sequence(F.lit(0), folders),
        lambda k: F.when(k == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/"))),
    )
    return F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: F.concat(h, F.lit("\n"), p))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", key: str = "page_id", default: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of every page, one row per input row.

    ``rules`` has ``host``, ``path`` and ``action`` (text).  A rule fits its host
    and the host's subdomains where the URL's path starts with the rule's path.
    The longest rule wins; of equally long ones, the longer host, then ``block``.
    A rule with a null column is ignored.  Pages that no rule fits, those with
    a null URL or one without ``://`` among them, have a null ``rule`` and the
    ``default`` verdict.  Other columns of ``pages`` are left out.
    """
    known = rules.dropna(subset=["host", "path", "action"]).select(
        F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), "action"
    )
    deepest = known.agg(
        F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")) - 1)
    ).first()
    digest = F.sha2(F.concat("rule_host", F.lit("\n"), _folder(F.col("rule_path"))), 256)
    rule = F.struct(digest.alias("digest"), "rule_host", "rule_path", "action")
    # One row per digest prefix, so that only the prefix can be joined on.
    known = known.groupBy(F.substring(digest, 1, PREFIX_DIGITS).alias("short")).agg(F.collect_list(rule).alias("rules"))

    asked = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"))
    urls = asked.select("_url").where(F.col("_url").contains("://")).distinct()
    expressions = urls.select(
        "_url",
        url_path(F.col("_url")).alias("_path"),
        F.explode(_expressions(url_host(F.col("_url")), url_path(F.col("_url")), deepest[0] or 0, deepest[1] or 0)).alias("_expression"),
    ).select("_url", "_path", F.sha2("_expression", 256).alias("_digest"))
    fits = lambda r: (r["digest"] == F.col("_digest")) & F.col("_path").startswith(r["rule_path"])
    fitting = expressions.join(known, F.substring("_digest", 1, PREFIX_DIGITS) == F.col("short")).select("_url", F.inline(F.filter("rules", fits)))
    precedence = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
        (F.col("action") == "block").alias("blocks"), F.concat("rule_host", "rule_path").alias("rule"), F.col("action"),
    )
    decided = fitting.groupBy(F.col("_url").alias("_decided")).agg(F.max(precedence).alias("_best"))
    return asked.join(decided, F.col("_url") == F.col("_decided"), "left").select(
        F.col("_key").alias(key),
        url_host(F.col("_url")).alias("host"),
        url_path(F.col("_url")).alias("path"),
        F.col("_best.rule").alias("rule"),
        F.coalesce("_best.action", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the crawl's rules on every page."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, action string")
    return judge_urls(corpus_table(spark, data_dir, "pages"), rules)
