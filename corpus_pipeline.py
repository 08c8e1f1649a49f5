"""Turn a documents table into packed training sequences, stage by stage.

Each stage reads what its predecessor kept and its result is stored before the next one
starts, so a run that breaks off loses one stage at most. All stages but the last return
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonestream.llm import byte_cnn, decontamination, jaccard_join, packing, repeated_passages
from zonestream.llm.queries import END_ID, tokenizer_path
from zonestream.sources.tables import read_table, run_folder


#: Bytes that a passage of over 50 words reaches even if its words have two letters each.
PASSAGE_BYTES = 150


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language the byte network can tell; it learns from their labels."""
    return byte_cnn.keep_identified(docs, byte_cnn.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of ``PASSAGE_BYTES`` or more that occur more than once."""
    return _recounted(repeated_passages.without_repeated(docs, PASSAGE_BYTES))


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items, and drop documents that mostly consist of them."""
    return _recounted(decontamination.remove_items(docs, read_table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences of 4096 tokens, with the token ids of each piece."""
    store = f"{run_folder(spark, 'packing')}/pieces"
    packing.cut_documents(docs, tokenizer_path("word_bpe_49k.json"), END_ID, keep_ids=True).write.parquet(store)
    pieces = spark.read.parquet(store)
    placed = packing.pack(pieces.drop("ids"), pieces.count())
    return placed.join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", remove_benchmark),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
