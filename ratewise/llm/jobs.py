"""Runnable corpus jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds ``documents`` (doc_id, text, lang), ``embeddings`` (vec_id,
embedding) and ``conversations`` as Parquet. Tokenizer files are read from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import byte_tokens, exact_dedup, jaccard_join, language_id, language_model, merkle, packing, phrases, sharding, substring_dedup, tokens, vector_search


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to 24 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    sized = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law")
    )
    return sharding.assign_shards(sized, "doc_id", 24).withColumn("grown_shard", F.lit(None).cast("int"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-scoring partners of every hundredth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return vector_search.top_k(vectors, F.col("vec_id") % 100 == 0, k=10, scale=1024)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's sentencepiece ids and of the text they decode to."""
    return tokens.piece_digests(tokens.encode_pieces(documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents under models of six sevenths of them."""
    docs = documents(spark, data_dir)
    held_out = language_id.checksum("doc_id", 7) == 2
    return language_model.score_texts(docs, ~held_out).withColumn("held_out", held_out)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are the same text but for blanks, and which of them stays."""
    return exact_dedup.mark_copies(documents(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sharing nine tenths of their three-word shingles."""
    return jaccard_join.near_duplicates(documents(spark, data_dir), size=3, percent=90)


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of all documents without strings of 200 bytes that occur more than once."""
    cut = substring_dedup.remove_repeats(documents(spark, data_dir).select("doc_id", "text"), length=200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = documents(spark, data_dir)
    held_out = language_id.checksum("doc_id", 5) == 0
    found = language_id.identify(docs, language_id.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents' word-BPE ids, each ended by id 1, into sequences of 4096."""
    encoded = tokens.encode_words(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))
    pieces = packing.split_ids(encoded, limit=4096, end_id=1)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity=4096)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle manifest of all documents, checked against copies of which every other one (by checksum of its id) lost its line breaks."""
    docs = documents(spark, data_dir)
    stripped = F.when(language_id.checksum("doc_id", 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", *[merkle.row_digest("doc_id", "source", "lang", "n_chars", text).alias(c) for c, text in (("leaf", F.col("text")), ("changed", stripped))])
    return merkle.prove(leaves, "doc_id", "source", "leaf", "changed", run=3)


def document_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text they decode to."""
    encoded = byte_tokens.encode_bytes(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))
    count = (F.length("ids") / 4).cast("long").alias("n_tokens")
    return encoded.select("doc_id", count, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language, of up to five words and 100 occurrences at least."""
    return phrases.collocations(documents(spark, data_dir), threshold=100, longest=5, top=2000)
