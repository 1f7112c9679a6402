"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept and the
folder of all tables. ``run`` applies the stages in order; what a stage keeps is
written as Parquet below the shared checkpoint folder and read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import exact_dedup, jaccard_join, jobs, language_id, packing, substring_dedup, tokens
from ratewise.session import checkpoint_dir


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what is in no known language, such as texts without a letter."""
    return language_id.keep_identified(docs, language_id.train(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return jaccard_join.drop_near_duplicates(docs, size=5, percent=80)


def unrepeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur again, and drop documents of which nothing is left.

    ``n_chars`` is that of the text kept; all other columns stay, whatever their names.
    """
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    cut = substring_dedup.remove_repeats(docs.select(others, "text"), length=200)
    text = F.when(F.col("n_removed") > 0, substring_dedup.whole_characters(F.col("kept"))).otherwise(F.col("text"))
    kept = cut.select("row", text.alias("text")).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns])


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 4096 tokens."""
    encoded = tokens.encode_words(docs, jobs.tokenizer_file("word_bpe_49k.json"))
    pieces = packing.split_ids(encoded, limit=4096, end_id=1)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length"), capacity=4096)


STAGES = [
    ("language", known_languages),
    ("exact_dedup", distinct_texts),
    ("near_dedup", dissimilar_texts),
    ("passage_dedup", unrepeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the packed pieces."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = jobs.documents(spark, data_dir)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
