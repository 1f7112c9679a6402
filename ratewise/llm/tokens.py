"""Whole-text tokenisation through tables of distinct words.

Neither tokenizer lets a token cross a blank: sentencepiece pieces hold the
blank marker only at their start, and the word-BPE tokenizer drops blanks. A
text's ids are therefore the ids of its blank-separated chunks, joined by
position. Each Python worker segments a distinct chunk once, keeps its ids in
a table (emptied when it reaches ``MAX_CHUNKS`` entries, which bounds memory
and changes no result) and looks later occurrences up.
"""

from __future__ import annotations

import array
import functools
import os
import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_CHUNKS = 700_000
MARK = "▁"


class PieceTable:
    """Ids of distinct marked words of one sentencepiece model, and the decoded
    text of those few that decoding doesn't give back as they were."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.end = packed([self.model.eos_id()])
        self.ids: dict[str, bytes] = {}
        self.changed: dict[str, str] = {}

    def chunks(self, text: str) -> list[str]:
        """Marked words without their first marker; joined by blanks they give the text."""
        if "  " not in text and MARK not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")
        return [c[1:] for c in re.findall(f"{MARK}+[^{MARK}]*", MARK + text.replace(" ", MARK))]

    def learn(self, texts: list[str]) -> None:
        """Segment the chunks of these texts that the table lacks."""
        if len(self.ids) > MAX_CHUNKS:
            self.ids, self.changed = {}, {}
        new: set[str] = set()
        for text in texts:
            if text:
                new.update(self.chunks(text))
        fresh = [c for c in new if c not in self.ids]
        found = self.model.encode(fresh, num_threads=1)
        if "" in new and "" not in self.ids:  # a marker alone, as at the end of a text
            found[fresh.index("")] = [self.model.piece_to_id(MARK)]
        self.ids.update(zip(fresh, [packed(ids) for ids in found]))
        self.changed.update((c, t) for c, t in zip(fresh, self.model.decode(found, num_threads=1)) if c != t)

    def encode(self, text: str) -> tuple[bytes, str]:
        """The ids of a learnt text with an end id, and their decoded text."""
        if not text:
            return self.end, ""
        chunks = self.chunks(text)
        plain = [self.changed.get(c, c) for c in chunks] if self.changed else chunks
        return b"".join([self.ids[c] for c in chunks]) + self.end, " ".join(plain)


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit numbers."""
    numbers = array.array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


def byte_letters() -> dict[int, int]:
    """The printable stand-ins that byte-level vocabularies use for bytes: printable
    Latin-1 characters stand for themselves, the others for code points from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(own)))}


class WordTable:
    """Ids of distinct blank-separated chunks of a lower-casing word-BPE tokenizer file."""

    def __init__(self, tokenizer_file: str):
        import regex
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        # The word pattern that the tokenizer file states.
        self.words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
        self.ids: dict[str, bytes] = {"": b""}

    def word(self, word: str) -> bytes:
        if word not in self.ids:
            letters = word.encode().decode("latin-1").translate(self.letters)
            self.ids[word] = packed([t.id for t in self.model.tokenize(letters)])
        return self.ids[word]

    def chunk(self, chunk: str) -> bytes:
        if "<|" in chunk:  # may hold a special token, which is matched before anything else
            return packed(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        if not chunk.isascii():
            chunk = "".join([c.lower() for c in unicodedata.normalize("NFC", chunk)])
        return b"".join([self.word(w) for w in self.words.findall(chunk.lower() if chunk.isascii() else chunk)])

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        chunks = text.replace("\n", " ").split(" ")
        try:
            return b"".join([self.ids[c] for c in chunks])
        except KeyError:
            if len(self.ids) > MAX_CHUNKS:
                self.ids = {"": b""}
            for c in chunks:
                if c not in self.ids:
                    self.ids[c] = self.chunk(c)
            return b"".join([self.ids[c] for c in chunks])


@functools.cache
def piece_table(model_file: str) -> PieceTable:
    return PieceTable(model_file)


@functools.cache
def word_table(tokenizer_file: str) -> WordTable:
    return WordTable(tokenizer_file)


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's sentencepiece ids with an end id, and the text decoded from them.

    ``model_file`` must be readable on every worker. Returns the id column,
    ``ids`` (array of int) and ``decoded`` (string), one row for each input
    row, repeated rows included. A null or empty text gives the end id alone
    and an empty decoded text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model_file)
        for batch in batches:
            for part in parts(batch):
                texts = part.column(1).to_pylist()
                table.learn(texts)
                ids, plain = zip(*[table.encode(t or "") for t in texts])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                arrays = [part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values), pa.array(plain)]
                yield pa.RecordBatch.from_arrays(arrays, [id_col, "ids", "decoded"])

    schema = T.StructType(
        [docs.schema[id_col], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    )
    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def encode_words(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's word-BPE ids as ``ids``: binary, little-endian unsigned 32-bit numbers.

    ``tokenizer_file`` must be readable on every worker. One row for each
    input row; a null or empty text gives no ids (empty binary).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer_file)
        for batch in batches:
            for part in parts(batch):
                ids = [table.encode(t or "") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], [id_col, "ids"])

    schema = T.StructType([docs.schema[id_col], T.StructField("ids", T.BinaryType())])
    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def parts(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Slices of a batch, so that what is derived from long texts stays small."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def piece_digests(encoded: DataFrame) -> DataFrame:
    """Id count and SHA-256 digests of the decimal ids and of the decoded text."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
