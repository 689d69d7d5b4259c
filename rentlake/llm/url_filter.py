"""Allow and block rules for URLs, by host suffix and path prefix.

A URL is expanded into the expressions a rule could have: suffixes of its
host joined with prefixes of its path.  Expressions meet the rules in an
equi-join on the first 32 bits of a digest; the full digest then confirms the
match and the longest rule decides.  Only distinct (host, path) pairs are
expanded, so a URL that repeats a million times is judged once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` of ``url``; both are empty without ``://``."""
    rest = F.expr("CASE WHEN instr(url, '://') > 0 THEN substring(url, instr(url, '://') + 3) ELSE '' END")
    return pages.withColumns(
        {
            "host": F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), CAPITALS, SMALL),
            "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1),
        }
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict on every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains when the URL's path starts with the rule's path.  The
    longest fitting rule wins; of equally long ones that with the longer host,
    then ``block``.  Without a rule the verdict is ``default``.  A NULL or
    malformed URL has an empty host and path.  Other columns are ignored and
    repeated rows are judged each.
    """
    # The shape of the rules bounds the expansion: their most labels and their path lengths.
    shape = rules.agg(
        F.max(F.size(F.split("host", "[.]"))).alias("labels"), F.collect_set(F.length("path")).alias("lengths")
    ).first()
    lengths = F.array(*map(F.lit, sorted(shape["lengths"]))) if shape["lengths"] else F.array().cast("array<int>")
    urls = with_host_and_path(pages.select("page_id", "url")).drop("url")

    labels = F.least(F.size(F.split("host", "[.]")), F.lit(shape["labels"] or 1))
    suffixes = F.transform(F.sequence(F.lit(1), labels), lambda k: F.call_function("substring_index", F.col("host"), F.lit("."), -k))
    fitting = F.filter(lengths, lambda n: n <= F.length("path"))
    expressions = F.flatten(
        F.transform(suffixes, lambda suffix: F.transform(fitting, lambda n: F.concat(suffix, F.substring("path", F.lit(1), n))))
    )
    expanded = (
        urls.select("host", "path").distinct()
        .select("host", "path", F.explode(expressions).alias("expression"))
        .withColumn("digest", F.sha2("expression", 256))
        .withColumn("short", F.substring("digest", 1, 8))
    )
    hashed = (
        rules.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict")
        .withColumn("rule_digest", F.sha2("rule", 256))
        .withColumn("short", F.substring("rule_digest", 1, 8))
    )
    best = F.max(F.struct(F.length("rule").alias("length"), "host_length", "verdict", "rule"))
    judged = (
        expanded.join(hashed, "short").where("digest = rule_digest")
        .groupBy("host", "path").agg(best.alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return urls.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on all page URLs by the standing rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules)
