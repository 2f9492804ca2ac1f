"""Allowing and blocking URLs by rules on hosts and paths.

A rule names a host, with all its subdomains, and the beginning of a path. Each URL is expanded into
the expressions under which a rule for it could be listed: every ending of its host at a dot, with every
beginning of its path at a slash. Expressions are hashed; URLs and rules meet where the first digits of
the hashes agree, which keeps the join's keys short, and full hashes and paths are compared then. Of the
rules that fit, the longest decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import prepare
from vitrine.sources.tables import read_table

#: Rules as (host, path, verdict).
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Hexadecimal digits of a hash that make the join key.
KEY_DIGITS = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and for text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    lower = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def _beginning(path: Column, slashes: Column) -> Column:
    """The path up to and with so many slashes."""
    return F.when(slashes > 0, F.concat(F.call_function("substring_index", path, F.lit("/"), slashes), F.lit("/"))).otherwise("")


def hashed_rules(rules: DataFrame) -> DataFrame:
    """Rules (host, path, verdict) with the digest under which they are listed: that of the path up to its last slash."""
    listed = rules.dropna().select("host", "path", "verdict", _digest(F.col("host"), _beginning(F.col("path"), _slashes(F.col("path")))).alias("digest"))
    return listed.select(F.left("digest", F.lit(KEY_DIGITS)).alias("key"), "digest", F.col("host").alias("rule_host"),
                         F.col("path").alias("rule_path"), "verdict")


def decide(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` as ``row`` (a struct of all columns) with host, path, rule and verdict.

    A URL that no rule fits has a null rule and the ``default`` verdict. Of the rules that fit, the one with
    the longest host and path wins, then the one with the longer host, then one that blocks. Each
    distinct host and path is looked up once, however many rows have it. Hosts are cut as deep as rules go.
    """
    host, path = host_and_path(F.col(url_col))
    rows = urls.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    depth = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"), F.max(_slashes(F.col("path"))).alias("slashes")).first()

    places = rows.select("host", "path").distinct()
    labels = F.least(F.size(F.split("host", r"\.")), F.lit(depth["labels"] or 0))
    ends = F.transform(F.sequence(F.lit(0), labels), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    starts = F.transform(F.sequence(F.lit(0), F.least(_slashes(F.col("path")), F.lit(depth["slashes"] or 0))), lambda n: _beginning(F.col("path"), n))
    asked = places.withColumn("end", F.explode(ends)).withColumn("digest", F.explode(F.transform(starts, lambda s: _digest(F.col("end"), s))))
    asked = asked.withColumn("key", F.left("digest", F.lit(KEY_DIGITS)))

    listed = hashed_rules(rules)
    fits = (asked["key"] == listed["key"]) & (asked["digest"] == listed["digest"]) & F.startswith("path", "rule_path")
    rank = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), F.col("verdict") == "block")
    chosen = asked.join(listed, fits).groupBy("host", "path").agg(
        F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), rank).alias("best"))
    return rows.join(chosen, ["host", "path"], "left").select(
        "row", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page with its host, path, the rule that decides and the verdict."""
    pages = read_table(prepare(spark), base_dir, "pages", ["page_id", "url"])
    return decide(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).select(
        "row.page_id", "host", "path", "rule", "verdict")
