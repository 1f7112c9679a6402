"""Byte-level BPE over whole corpora with a shared lexicon of frequent words.

The tokenizer splits a text into words and merges the bytes of each word by
itself. The words of all texts are counted, the most frequent are merged once and
compiled into a lexicon (``ratewise.llm.lexicon``), and every worker maps that file
into memory. Words that the lexicon lacks are merged where they occur, so its size
changes the cost and no result.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.llm.hashing import slices
from ratewise.llm.lexicon import Lexicon, compiled
from ratewise.llm.tokens import byte_letters
from ratewise.session import cut_lineage, run_folder

WORDS = 1 << 17  # in the lexicon, at most
SEEN = 1 << 17  # chunks that a worker remembers before it starts anew
DISTINCT = 1 << 19  # words that a counting task holds before it passes them on
# Blanks belong to the word after them. These four count as blanks here, but not for the tokenizer.
CHUNK = re.compile(r"\s*\S+|\s+")
SEPARATORS = "\x1c\x1d\x1e\x1f"


class ByteTokenizer:
    """A tokenizer file with byte-level words, split and merged step by step."""

    def __init__(self, tokenizer_file: str):
        import regex
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = tokenizer.model
        # The word pattern of byte-level tokenizers.
        self.pattern = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
        self.letters = byte_letters()
        self.seen: dict[str, bytes] = {}  # ids of short chunks
        own = {chr(letter): byte for byte, letter in self.letters.items()} | {chr(b): b for b in range(256) if b not in self.letters}
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.parted = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.bytes = [b""] * (max(tokenizer.get_vocab().values(), default=-1) + 1)
        for token, i in tokenizer.get_vocab().items():
            self.bytes[i] = token.encode() if i in self.special.values() else bytes([own[c] for c in token])

    def chunks(self, text: str) -> list[str]:
        """Parts of a text that are split into words apart from one another."""
        if self.parted and any(s in text for s in self.special):
            return [c for part in self.parted.split(text) for c in ([part] if part in self.special else self.plain_chunks(part))]
        return self.plain_chunks(text)

    def plain_chunks(self, text: str) -> list[str]:
        if any(s in text for s in SEPARATORS):
            return [text]
        return CHUNK.findall(text)

    def words(self, chunk: str) -> list[str]:
        letters = chunk[1:] if chunk[:1] == " " else chunk
        if chunk in self.special or letters.isascii() and letters.isalpha():
            return [chunk]
        return self.pattern.findall(chunk)

    def merge(self, word: str) -> list[int]:
        if word in self.special:
            return [self.special[word]]
        return [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))]

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.bytes[i] for i in ids]).decode("utf-8", "replace")

    def encode(self, texts: list[str], lexicon: Lexicon) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers. Chunks that recur are split once, short ones also across calls."""
        chunks, seen = [self.chunks(t) for t in texts], self.seen
        if len(seen) > SEEN:
            seen.clear()
        split = {c: self.words(c) for c in set().union(*chunks).difference(seen)}
        words = list(set().union(*split.values()))
        known = {w: self.merged(w) if i is None else i for w, i in zip(words, lexicon.find_ids([w.encode() for w in words]))}
        seen.update((c, known[found[0]] if len(found) == 1 else b"".join([known[w] for w in found])) for c, found in split.items())
        ids = [b"".join(map(seen.__getitem__, found)) for found in chunks]
        for c in split:
            if len(c) > 32:
                del seen[c]
        return ids

    def merged(self, word: str) -> bytes:
        ids = self.merge(word)
        return struct.pack(f"<{len(ids)}i", *ids)


@functools.cache
def byte_tokenizer(tokenizer_file: str) -> ByteTokenizer:
    return ByteTokenizer(tokenizer_file)


@functools.lru_cache(maxsize=4)
def mapped(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))


def word_counts(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """How often the tokenizer's words (word, n) occur in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_file)
        chunks: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            words: Counter[str] = Counter()
            for chunk, n in chunks.items():
                for word in tokenizer.words(chunk):
                    words[word] += n
            chunks.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for part in slices(batch, text_col):
                for text in part.column(0).to_pylist():
                    if text:
                        chunks.update(tokenizer.chunks(text))
                if len(chunks) > DISTINCT:
                    yield passed_on()
        if chunks:
            yield passed_on()

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def share_lexicon(docs: DataFrame, tokenizer_file: str, text_col: str = "text", words: int = WORDS) -> str:
    """Compile the most frequent words of ``docs``, ``words`` at most, and hand the file to all workers; returns its name there."""
    spark = docs.sparkSession
    tokenizer = byte_tokenizer(tokenizer_file)
    counts = cut_lineage(word_counts(docs, tokenizer_file, text_col).where("n > 1").withColumn("scale", F.floor(8 * F.log2("n"))))
    least, held = None, 0  # the smallest scale of frequencies from which on all words fit
    for row in counts.groupBy("scale").count().orderBy(F.col("scale").desc()).collect():
        held += row["count"]
        if held > words:
            break
        least = row.scale
    frequent = counts.where(F.col("scale") >= F.lit(least)).select("word").collect()
    content = compiled({r.word.encode(): tokenizer.merge(r.word) for r in frequent})
    folder = run_folder(spark, "lexicon")
    spark.createDataFrame([(bytearray(content),)], "value binary").select(F.col("value").cast("string")).coalesce(1).write.text(folder)
    file = spark.read.text(folder).inputFiles()[0]
    spark.sparkContext.addFile(file)
    return file.rsplit("/", 1)[-1]


def encode_bytes(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS) -> DataFrame:
    """Every text's byte-level BPE ids, and the text decoded from them.

    ``tokenizer_file`` must be readable on every worker. A special token in a
    text gets its own id. Returns the id column, ``ids`` (binary: little-endian
    unsigned 32-bit numbers) and ``decoded``, one row for each input row,
    repeated rows included; a null or empty text gives no ids and an empty
    decoded text. Other columns are left out.
    """
    name = share_lexicon(docs, tokenizer_file, text_col, words)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, lexicon = byte_tokenizer(tokenizer_file), mapped(name)
        for batch in batches:
            for part in slices(batch, text_col):
                ids = tokenizer.encode([t or "" for t in part.column(text_col).to_pylist()], lexicon)
                decoded = [tokenizer.decode(np.frombuffer(i, "<u4").tolist()) for i in ids]
                yield pa.RecordBatch.from_arrays([part.column(id_col), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], [id_col, "ids", "decoded"])

    schema = T.StructType([docs.schema[id_col], T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
    return docs.select(id_col, text_col).mapInArrow(encode, schema)
