"""URL filters: allow and block rules for hosts and path prefixes.

Every URL is expanded into its host-suffix and path-prefix expressions. Their
digests are joined with those of the rules on a short hash prefix, then the
full digest and the rule's whole path are confirmed. The longest fitting rule
decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm.common import constant_rows, lower_ascii
from heatwatch.sources import read_table

# Rules for crawled pages: host, path prefix, verdict.
CRAWL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# Hexadecimal digits of a digest that the join compares first (32 bits).
SHORT_DIGITS = 8


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(host: Column, path: Column, labels: int, depth: int) -> Column:
    """Host suffixes of up to ``labels`` labels, each with the path's prefixes of up to ``depth`` slashes."""
    parts, steps = F.split(host, r"\.", -1), F.split(path, "/", -1)
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
        lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."),
    )
    prefixes = F.transform(
        F.sequence(F.lit(0), F.least(F.size(steps) - 1, F.lit(depth))),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/"))),
    )
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, F.lit("\n"), p))))


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The deciding rule of each distinct ``url`` that any rule fits: url, rule, verdict.

    ``rules`` has host, path and verdict. A rule fits its host and all its
    subdomains when the URL's path starts with the rule's. The longest rule
    wins; among equally long ones a block, then the first by text. Rules with
    a NULL or an empty host fit nothing. URLs are expanded only as far as the
    longest rule reaches, so a URL of any length gives few expressions.
    """
    keyed = (
        rules.where(F.length("host") > 0)
        .select(
            F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"),
            F.col("verdict").alias("rule_verdict"),
            lower_ascii(F.col("host")).alias("rule_host"),
            F.coalesce("path", F.lit("")).alias("rule_path"),
        )
        # Up to the rule's last slash; the rest of its path is confirmed after the join.
        .withColumn("stem", F.regexp_extract("rule_path", "(?s)^(.*/)?", 0))
        .withColumn("digest", F.sha2(F.concat("rule_host", F.lit("\n"), "stem"), 256))
        .withColumn("short", F.substring("digest", 1, SHORT_DIGITS))
    )
    reach = keyed.agg(
        F.max(F.size(F.split("rule_host", r"\.", -1))), F.max(F.size(F.split("stem", "/", -1)) - 1)
    ).first()
    found = (
        urls.select("url")
        .where(F.col("url").isNotNull())
        .distinct()
        .withColumn("url_path", url_path(F.col("url")))
        .select(
            "url",
            "url_path",
            F.explode_outer(
                _expressions(url_host(F.col("url")), F.col("url_path"), reach[0] or 1, reach[1] or 0)
            ).alias("expression"),
        )
        .withColumn("url_digest", F.sha2("expression", 256))
        .withColumn("short", F.substring("url_digest", 1, SHORT_DIGITS))
        .join(keyed, "short")
        .where((F.col("url_digest") == F.col("digest")) & F.startswith("url_path", "rule_path"))
    )
    order = F.struct(F.length("rule"), F.col("rule_verdict") == "block", "rule")
    return found.groupBy("url").agg(F.max_by(F.struct("rule", "rule_verdict"), order).alias("best")).select("url", "best.*")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.

    Pages that no rule fits, among them those whose URL is NULL or lacks
    ``://``, have a NULL rule and the ``default`` verdict. Repeated pages each
    keep their row; other columns of ``pages`` are not looked at.
    """
    best = matching_rules(pages, rules)
    return pages.select("page_id", "url").join(best, "url", "left").select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("rule_verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every crawled page by the crawl rules."""
    pages = read_table(spark, tables_dir, "pages")
    return judge_urls(pages, constant_rows(pages, ("host", "path", "verdict"), CRAWL_RULES))
