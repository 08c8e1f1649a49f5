"""Decide which URLs to keep: host and path rules first, a trained model for the rest.

The model is a logistic regression on hashed character n-grams of host and path. It
learns from a small labelled URL table and runs inside Spark's own expressions and ML
stages, without Python on the executors.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_URLS = 20_000
HASH_BUCKETS = 1 << 14
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """``verdict`` (allow or block) for the host, its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a url without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[UrlRule], field: str) -> Column:
    """``text`` or ``verdict`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        on_host = (host == rule.host) | host.endswith("." + rule.host)
        found = F.when(on_host & path.startswith(rule.path), F.lit(getattr(rule, field))).otherwise(found)
    return found


def _grams(text: Column, mark: str, width: int) -> Column:
    padded = F.concat(F.lit("^"), text, F.lit("$"))
    last = F.greatest(F.char_length(padded) - width + 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.concat(F.lit(mark), F.substring(padded, i, F.lit(width))))


def with_grams(urls: DataFrame) -> DataFrame:
    """Character n-grams of ``host`` (3 and 4) and ``path`` (3) in the column ``grams``."""
    host, path = F.col("host"), F.col("path")
    return urls.withColumn("grams", F.concat(_grams(host, "h", 3), _grams(host, "h", 4), _grams(path, "p", 3)))


def train(labelled: DataFrame, max_urls: int = TRAINING_URLS) -> PipelineModel:
    """Fit the model on at most ``max_urls`` distinct rows of ``host, path, blocked`` (0 or 1).

    The rows taken are those with the smallest hashes of host and path, so they do not
    depend on the order or partitioning of the table. Needs at least one row.
    """
    rows = labelled.select("host", "path", F.col("blocked").cast("double").alias("blocked")).distinct()
    rows = rows.orderBy(F.xxhash64("host", "path"), "host", "path", "blocked").limit(max_urls)
    stages = [
        HashingTF(inputCol="grams", outputCol="features", numFeatures=HASH_BUCKETS, binary=True),
        LogisticRegression(labelCol="blocked", regParam=0.001, maxIter=30),
    ]
    return Pipeline(stages=stages).fit(with_grams(rows).coalesce(1))


def judge(pages: DataFrame, rules: list[UrlRule], labelled: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``page_id, url``.

    A url without ``://``, or null, has an empty host and path and is left to the model.
    ``labelled`` defaults to the pages that a rule decides. Where there is nothing to
    learn from, every url without a rule is allowed.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    host, path = F.col("host"), F.col("path")
    urls = urls.withColumns(
        {"rule": matching_rule(host, path, rules, "text"), "ruled": matching_rule(host, path, rules, "verdict")}
    )
    if labelled is None:
        decided = urls.filter(F.col("ruled").isNotNull())
        labelled = decided.select("host", "path", (F.col("ruled") == "block").cast("int").alias("blocked"))
    if labelled.isEmpty():
        return urls.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.lit("allow")).alias("verdict"))
    judged = train(labelled).transform(with_grams(urls))
    learned = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"))
