"""Language identification by prediction by partial matching.

Every language has a context tree over bytes: how often each byte followed the
last three, the last two, the last one and no byte. Only contexts that training
has are kept. A byte unseen in a context costs an escape to the shorter one,
whose probabilities are shared out among the bytes unseen in the longer one.
With the statistics frozen, the exact code length of each byte follows from the
tree, and a text's language is the one whose tree codes the whole text shortest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
SLICE = 1 << 18
ORDER = 3  # bytes of the longest context
# Lower-case letters and the bytes of other scripts count; all else separates words.
SYMBOLS = np.zeros(256, np.int64)
SYMBOLS[ord("a") : ord("z") + 1] = np.arange(1, 27)
SYMBOLS[128:] = np.arange(27, 155)
SIZE = 155


def contexts(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slices of all bytes of the texts: each byte with its ``ORDER`` predecessors as one number, and its text's place."""
    held, owners, size = [], [], 0
    for place, text in enumerate(texts):
        data = b" " * ORDER + text.lower().encode() + b"  " if text else b""
        for start in range(0, max(0, len(data) - ORDER), SLICE):
            part = data[start : start + SLICE + ORDER]
            held.append(part)
            owners.append((place, len(part)))
            size += len(part)
            if size >= SLICE:
                yield numbered(held, owners)
                held, owners, size = [], [], 0
    if held:
        yield numbered(held, owners)


def numbered(held: list[bytes], owners: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    s = SYMBOLS[np.frombuffer(b"".join(held), np.uint8)]
    place, lengths = np.array(owners).T
    inside = np.ones(len(s), bool)
    starts = np.cumsum(lengths) - lengths
    codes = s.copy()
    for i in range(ORDER):
        inside[starts + i] = False  # the first bytes of a slice are context only
        codes[i + 1 :] += s[: -i - 1] * SIZE ** (i + 1)
    inside &= codes % SIZE**2 != 0  # runs of separators count once
    return codes[inside], np.repeat(place, lengths)[inside]


@dataclass
class Level:
    """Contexts of one length: ``seen`` has the bits of each byte known after them (NaN where
    a language lacks it), ``escape`` those of leaving a context; one column for each language."""

    nodes: np.ndarray
    seen: np.ndarray
    contexts: np.ndarray
    escape: np.ndarray


def looked_up(keys: np.ndarray, values: np.ndarray, asked: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where((keys[at] == asked)[:, None], values[at], missing)


def code_lengths(levels: list[Level], codes: np.ndarray) -> np.ndarray:
    """Bits for the last byte of each code after the bytes before it (codes x languages)."""
    bits = np.full((len(codes), 1), np.log2(SIZE))
    for k, level in enumerate(levels):
        own = codes % SIZE ** (k + 1)
        seen = looked_up(level.nodes, level.seen, own, np.nan)
        bits = np.where(np.isnan(seen), bits + looked_up(level.contexts, level.escape, own // SIZE, 0), seen)
    return bits


def grown(codes: np.ndarray, n: np.ndarray) -> list[Level]:
    """The context tree of one language from its codes' counts, shortest contexts first."""
    levels: list[Level] = []
    for k in range(ORDER + 1):
        nodes, place = np.unique(codes % SIZE ** (k + 1), return_inverse=True)
        counts = np.bincount(place, n)
        contexts, place = np.unique(nodes // SIZE, return_inverse=True)
        total, kinds = np.bincount(place, counts), np.bincount(place)
        left = 1 - np.bincount(place, np.exp2(-code_lengths(levels, nodes)[:, 0]))  # of the shorter context's bytes, those unseen here
        escape = np.where(kinds < SIZE, kinds / (total + kinds), 0)
        seen = -np.log2(counts / total[place] * (1 - escape[place]))
        levels.append(Level(nodes, seen[:, None], contexts, np.log2(np.maximum(left, 1e-12) / np.maximum(escape, 1e-12))[:, None]))
    return levels


def side_by_side(parts: list[tuple[np.ndarray, np.ndarray]], missing: float) -> tuple[np.ndarray, np.ndarray]:
    """All languages' keys, and their values in one column for each."""
    keys = np.unique(np.concatenate([k for k, _ in parts]))
    values = np.full((len(keys), len(parts)), missing, np.float32)
    for i, (own, value) in enumerate(parts):
        values[np.searchsorted(keys, own), i] = value[:, 0]
    return keys, values


@dataclass
class LanguageModel:
    """Languages and their context trees, level by level."""

    languages: list[str]
    levels: list[Level]

    def cost(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Code length of every text in every language, and the number of bytes coded."""
        total, coded = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for codes, place in contexts(texts):
            if len(codes) and self.languages:
                distinct, at = np.unique(codes, return_inverse=True)
                bits = code_lengths(self.levels, distinct).astype(np.float32)
                first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
                total[place[first]] += np.add.reduceat(bits[at], first, axis=0, dtype=np.float64)
                coded[place[first]] += np.diff(np.r_[first, len(codes)])
        return total, coded


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", sample: int = 20_000) -> LanguageModel:
    """Context trees from labelled texts.

    At most about ``sample`` rows are read in full, chosen by a hash of the
    text's head, so that training costs the same on a table of any size. Rows
    with a null language or text teach nothing.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    share = min(1.0, sample / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64(F.substring(text_col, 1, 200)), F.lit(1_000_000)) < int(share * 1_000_000) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in set(langs):
                for codes, _ in contexts(batch.column(1).filter(pa.array(langs == lang)).to_pylist()):
                    codes, n = np.unique(codes, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(codes)), pa.array(codes), pa.array(n)], ["lang", "code", "n"])

    counted = chosen.select(lang_col, text_col).coalesce(12).mapInArrow(count, "lang string, code long, n long")
    rows = counted.groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow()  # bounded: contexts of the sample
    langs, codes, n = (rows.column(c).to_numpy() for c in ("lang", "code", "n"))
    languages = sorted(set(langs))
    trees = [grown(codes[langs == lang], n[langs == lang]) for lang in languages]
    levels = [
        Level(*side_by_side([(x.nodes, x.seen) for x in level], np.nan), *side_by_side([(x.contexts, x.escape) for x in level], 0)) for level in zip(*trees)
    ]
    return LanguageModel(languages, levels)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id column, ``lang_pred``, ``score`` and ``bits_per_byte``.

    ``score`` is the posterior probability of the predicted language under
    equal priors; ties go to the first language in sorted order. Null texts
    and texts without a letter are ``und`` with score 0, as are all texts when
    the model has no language. ``bits_per_byte`` is what the best language
    takes for a byte of the text (null for ``und``).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = [t if t and any(map(str.isalpha, t)) else None for t in batch.column(1).to_pylist()]
            if not model.languages:
                texts = [None] * len(texts)
            total, coded = model.cost(texts) if model.languages else (np.zeros((len(texts), 1)), np.zeros(len(texts)))
            best = total.argmin(1)
            least = total[np.arange(len(texts)), best]
            score = 1 / np.exp2(np.maximum(least[:, None] - total, -1000)).sum(1)
            lang = [UNKNOWN if t is None else model.languages[b] for t, b in zip(texts, best)]
            known = np.array([t is not None for t in texts], bool)
            rate = pa.array(least / np.maximum(coded, 1), mask=~known)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lang, pa.string()), pa.array(np.where(known, score, 0.0)), rate], names)

    names = [id_col, "lang_pred", "score", "bits_per_byte"]
    schema = T.StructType(
        [docs.schema[id_col], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("bits_per_byte", T.DoubleType())]
    )
    return docs.select(id_col, text_col).mapInArrow(predict, schema)


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` in a language that the model knows.

    Null texts and texts without a letter go, and so do those that the best
    language codes no shorter than bytes drawn at random.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t if t and any(map(str.isalpha, t)) else None for t in batch.column(text_col).to_pylist()]
            total, coded = shared.value.cost(texts)
            yield batch.filter(pa.array(total.min(1, initial=np.inf) < np.log2(SIZE) * coded, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def checksum(id_col: str, modulus: int) -> Column:
    """Remainder of the CRC-32 of an id's decimal text, used to hold documents out."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % modulus
