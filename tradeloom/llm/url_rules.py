"""URL filters: judges every page by the longest rule that fits its host and path.

A rule is a host and a path: it fits that host and all its subdomains where
the URL's path starts with the rule's. Each URL is expanded into its host
suffixes and path prefixes, as far as any rule reaches. These expressions meet
the rules through an equi-join on the first four bytes of their SHA-256
digests; the full digest and the path are confirmed afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.tables import read

#: (host, path, verdict)
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
DEFAULT_VERDICT = "allow"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host after the first ``://``, and the path up to a query or fragment; else both empty."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _UPPER.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _folder(path: Column) -> Column:
    """``path`` up to its last slash."""
    return F.regexp_extract(path, r"(?s)^.*/", 0)


def _expressions(host: Column, path: Column, labels: int, folders: int) -> Column:
    """All host suffixes of up to ``labels`` labels, each with all folders of the path up to a depth."""
    names, parts = F.split(host, r"\."), F.split(path, "/")
    few = F.least(F.size(names), F.lit(labels))
    suffixes = F.transform(F.sequence(F.lit(1), few), lambda n: F.concat_ws(".", F.slice(names, -n, n)))
    deep = F.least(F.size(parts) - 1, F.lit(folders))
    prefixes = F.transform(F.sequence(F.lit(0), deep), lambda n: F.when(n == 0, "").otherwise(F.concat(F.concat_ws("/", F.slice(parts, F.lit(1), F.greatest(n, F.lit(1)))), F.lit("/"))))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    ``rules(host, path, verdict)`` has lower-case hosts. Of several rules that
    fit, the longest wins, then the one with the longer host, then ``block``.
    Where none fits, ``rule`` is null and the verdict ``default``. A null URL,
    or one without ``://``, has an empty host and path, which no rule fits.
    Repeated rows are judged alike. Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", "url").select("page_id", host.alias("host"), F.coalesce(path, F.lit("")).alias("path")).fillna("", ["host"])
    expression = F.concat("rule_host", _folder(F.col("rule_path")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    rules = (
        rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
        .where("rule_host <> '' and rule_path is not null")
        .withColumn("rule_digest", digest(expression))
        .withColumn("prefix", F.substring("rule_digest", 1, 8))
    )
    reach = rules.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")) - 1)).first()
    places = pages.select("host", "path").where("host <> ''").distinct()
    expanded = places.withColumn("expression", F.explode(_expressions(F.col("host"), F.col("path"), reach[0] or 1, reach[1] or 0)))
    expanded = expanded.withColumn("digest", digest(F.col("expression"))).withColumn("prefix", F.substring("digest", 1, 8))
    fits = expanded.join(rules, "prefix").where((F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path"))
    name = F.concat("rule_host", "rule_path")
    rank = F.struct(F.length(name), F.length("rule_host"), F.col("rule_verdict") == "block", name)
    best = fits.groupBy("host", "path").agg(F.max(F.struct(rank.alias("rank"), name.alias("rule"), F.col("rule_verdict").alias("verdict"))).alias("best"))
    judged = pages.join(best, ["host", "path"], "left")
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judges the ``pages`` table by ``RULES``."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read(spark, root, "pages"), rules)
