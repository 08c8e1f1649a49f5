"""The operators applied to whole stored tables, each a function of session and table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonestream.llm import (
    byte_cnn,
    context_mixing,
    decontamination,
    hard_negatives,
    jaccard_join,
    packing,
    permutation_index,
    quality_cascade,
    ranked_search,
    repeated_passages,
    token_counts,
    url_filter,
    warc_bundles,
)
from zonestream.llm.url_filter import UrlRule
from zonestream.sources.tables import read_table, run_folder, shared_folder

URL_RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]
END_ID = 1
TOKEN_LIMIT = 1024


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(divisor: int) -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return permutation_index.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC bundles, read them back and report each record."""
    archive = run_folder(spark, "archive")
    index = warc_bundles.write_bundles(read_table(spark, folder, "pages"), archive)
    records = warc_bundles.read_records(index, archive)
    stored = records.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload")})
    report = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    stored.select(report).write.parquet(f"{archive}/report")
    stored = spark.read.parquet(f"{archive}/report")
    full = stored.filter("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = stored.filter("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(full, "refers_to")
    return stored.filter("record_type = 'response'").union(revisits.select(report))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the rules, or by a model that learned from them."""
    return url_filter.judge(read_table(spark, folder, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in training sequences of 4096 tokens."""
    docs = read_table(spark, folder, "documents")
    store = f"{run_folder(spark, 'packing')}/pieces"
    packing.cut_documents(docs, tokenizer_path("word_bpe_49k.json"), END_ID).write.parquet(store)
    pieces = spark.read.parquet(store)
    return packing.pack(pieces, pieces.count())


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = context_mixing.score_texts(docs, docs.filter(_remainder(7) != 2), run_folder(spark, "scores"))
    return scored.withColumn("held_out", _remainder(7) == 2)


def _language_model(docs: DataFrame) -> byte_cnn.Network | None:
    return byte_cnn.train(docs.filter(_remainder(4) != 2))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return byte_cnn.identify(docs, _language_model(docs)).withColumn("held_out", _remainder(4) == 2)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which."""
    found = decontamination.scan(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"), width=4, percent=85)


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed 1024. Later runs find the counts of earlier ones."""
    cache = f"{shared_folder(spark).rstrip('/')}/token-counts"
    counted = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), cache)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents")
    return quality_cascade.judge(docs, first="n_words < 50 or 100 * n_repeat_words > 50 * n_words").drop("n_lines")


def contrastive_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Positives and hard negatives of every fiftieth embedding, with a seventh of the labels moved on by one."""
    vectors = hard_negatives.integer_vectors(read_table(spark, folder, "embeddings"))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", moved), F.col("vec_id") % 50 == 0)


def documents_by_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most relevant documents for each benchmark item."""
    work = run_folder(spark, "ranked-search")
    ranked_search.build_index(read_table(spark, folder, "documents"), f"{work}/index")
    return ranked_search.search(spark, f"{work}/index", read_table(spark, folder, "benchmark"), work)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the 400-byte strings that occur more than once."""
    removed = repeated_passages.remove_repeated(read_table(spark, folder, "documents"))
    kept = {"kept_sha256": F.sha2("kept", 256), "text": F.make_valid_utf8(F.col("kept").cast("string"))}
    return removed.withColumns(kept).drop("kept")
