"""Token counts through a digest cache.

Counting tokens is slow and corpora repeat themselves, from copies inside one crawl to
whole crawls counted before. A stored table keeps the count for each pair of content
digest and tokenizer version; only texts missing from it are encoded, once each, and
their counts are appended for the next run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonestream.llm.chunked_tokens import read_tokenizer, tokenizer_for
from zonestream.llm.texts import slices
from zonestream.sources import paths

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"


def tokenizer_version(file: bytes) -> str:
    """Digest of the tokenizer's file: another vocabulary never meets the counts of this one."""
    return hashlib.sha256(file).hexdigest()


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts; none where the table does not exist yet."""
    if not paths.exists(spark, path):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(path)


def _encoder(tokenizer_file: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_for(tokenizer_file)
        for batch in slices(batches):
            counts = np.diff(tokenizer.encode(batch.column("text"))[1])
            yield pa.record_batch([batch.column("content"), pa.array(counts)], ["content", "n_tokens"])

    return encode


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``doc_id, text``.

    A null text counts as empty. Counts exclude begin, end and other added tokens. The
    cache at ``cache_path`` gains one row for each distinct text that it lacked; runs
    that share a cache should not overlap, or both append what both missed (harmless,
    as readers take one row per text).
    """
    spark = docs.sparkSession
    file = read_tokenizer(tokenizer_path)
    version = tokenizer_version(file)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("content", F.sha2("text", 256))
    stored = read_cache(spark, cache_path).filter(F.col("tokenizer") == version)
    missing = texts.select("content", "text").join(stored, "content", "left_anti").dropDuplicates(["content"])
    counted = missing.mapInArrow(_encoder(file), "content string, n_tokens long")
    counted.withColumn("tokenizer", F.lit(version)).select("content", "tokenizer", "n_tokens").write.mode("append").parquet(
        cache_path
    )
    known = read_cache(spark, cache_path).filter(F.col("tokenizer") == version)
    known = known.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    sized = texts.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
    return sized.join(known, "content").select("doc_id", "n_bytes", "n_tokens")
