"""Scoring texts with a bigram model held in a log-frequency Bloom filter.

The filter stores how often each word and word pair occurs, in powers of two:
a count of level n is entered n times, each time with its level. Probing levels
until one is missing gives the count back. Its segments, one for each bucket of
hashes, are as large as their entries need. No task holds more than one: texts
send their distinct words and pairs to the buckets in chunks, and each segment
is built and probed where they meet. Only the levels found travel back.

Beside it stands a plain unigram model, whose exact counts travel with them.
Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ratewise.llm import hashing
from ratewise.llm.tokens import parts
from ratewise.session import cut_lineage

END = np.uint64(0x9E3779B97F4A7C15)  # stands for the end of a text, and for what precedes its start
CHUNK = 2000
ENTRY_BITS = 12
PROBES = 3
LEVELS = 48
PAIR_SHARE = 0.4  # the best of 0.2 to 0.5 on training texts held out for the choice


def token_pairs(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; a text's first token follows an end."""
    return hashing.mix(hashing.mix(np.r_[END, tokens[:-1]] + np.uint64(2)) + tokens)


def text_tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of the texts end to end, each closed by the end token, and their number by text."""
    found = [np.r_[hashing.words(t), END] for t in texts]
    return np.concatenate(found), np.array([len(x) for x in found])


def count_at(level: np.ndarray) -> np.ndarray:
    """The count that a level stands for: the least of its range, so that followers of a word never sum to more than the word."""
    return np.where(level > 0, np.exp2(level - 1), 0)


def levels_of(counts: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(counts)).astype(np.int64) + 1


def spots(keys: np.ndarray, level: np.ndarray | int, bits: int) -> list[np.ndarray]:
    """The bits of a segment that an entry sets."""
    x = hashing.mix(keys + np.asarray(level).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    step = (x >> np.uint64(32)) | np.uint64(1)
    return [((x + np.uint64(i) * step) % np.uint64(bits)).astype(np.int64) for i in range(PROBES)]


def segment(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """A Bloom filter with every level of each key up to its own, and ``ENTRY_BITS`` for each entry."""
    size = max(64, int(levels.sum()) * ENTRY_BITS // 8)
    out = np.zeros(size * 8, np.uint8)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for spot in spots(keys[levels >= level], level, size * 8):
            out[spot] = 1
    return np.packbits(out, bitorder="little")


def levels_in(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The highest level of each key that a segment has, 0 if there is none."""
    level, left, at = np.zeros(len(keys), np.uint8), keys, np.arange(len(keys))
    for n in range(1, LEVELS):
        hit = np.ones(len(left), bool)
        for spot in spots(left, n, len(bits) * 8):
            hit &= (bits[spot >> 3] >> (spot & 7).astype(np.uint8)) & 1 == 1
        left, at = left[hit], at[hit]
        if not len(left):
            break
        level[at] = n
    return level


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Parts of batches whose second column is a text, each with a key made of its place in the input and its texts."""
    place = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in parts(batch, CHUNK):
            yield xxh3_64_intdigest("\n".join(t or "" for t in part.column(1).to_pylist()).encode(), seed=place) >> 1, part
            place += 1


def planes(packed: bytes) -> bytes:
    """Packed ascending keys byte by byte: their highest bytes then stand in runs, which the shuffle compresses."""
    return np.frombuffer(packed, np.uint8).reshape(-1, 8).T.tobytes()


def keys_of(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def count_tokens(docs: DataFrame, buckets: int) -> DataFrame:
    """Distinct words (kind 0) and word pairs (kind 1) of each chunk, packed by bucket, with their counts in training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, part in chunks(batches):
            tokens, lengths = text_tokens(part.column(1).to_pylist())
            learnt = np.repeat(part.column(2).to_numpy(zero_copy_only=False).astype(np.int64), lengths)
            for kind, keys in ((0, tokens), (1, token_pairs(tokens))):
                found, n = hashing.totals(keys, learnt)
                bucket, packed = zip(*hashing.dealt(found, buckets, n.astype(np.uint32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket, pa.int32()), *(pa.repeat(pa.scalar(x, t), len(bucket)) for x, t in ((chunk, pa.int64()), (kind, pa.int32()))), pa.array([planes(x) for x, _ in packed]), pa.array([c for _, c in packed])],
                    ["bucket", "chunk", "kind", "keys", "counts"],
                )

    return docs.mapInArrow(count, "bucket int, chunk long, kind int, keys binary, counts binary")


def answer(table: pa.Table) -> pa.Table:
    """For each row of one bucket the levels of its keys, and of words the exact counts; and a row with the bucket's totals."""
    kinds = table.column("kind").to_numpy()
    asked = [keys_of(x) for x in table.column("keys").to_pylist()]
    known = []
    for kind in (0, 1):
        counts = hashing.unpacked(table.column("counts").filter(pa.array(kinds == kind)), np.uint32).astype(np.int64)
        keys, n = hashing.totals(np.concatenate([np.zeros(0, np.uint64), *(x for x, k in zip(asked, kinds) if k == kind)]), counts)
        known.append((keys[n > 0], n[n > 0]))
    (words, n), (pairs, m) = known
    bits = segment(np.r_[words, pairs], levels_of(np.r_[n, m]))
    levels, counts = [], []
    for kind, keys in zip(kinds, asked):
        levels.append(levels_in(bits, keys).tobytes())
        exact = np.zeros(0 if kind else len(keys), np.int64)
        if not kind and len(words):
            at = np.minimum(np.searchsorted(words, keys), len(words) - 1)
            exact = np.where(words[at] == keys, n[at], 0)
        counts.append(exact.tobytes())
    rows = len(kinds)
    return pa.table(
        {
            "chunk": pa.array([*table.column("chunk").to_pylist(), None], pa.int64()),
            "kind": pa.array([*kinds.tolist(), None], pa.int32()),
            "bucket": pa.array([*table.column("bucket").to_pylist(), None], pa.int32()),
            "levels": pa.array([*levels, None], pa.binary()),
            "counts": pa.array([*counts, None], pa.binary()),
            "tokens": pa.array([None] * rows + [int(n.sum())], pa.int64()),
            "types": pa.array([None] * rows + [len(n)], pa.int64()),
            "mass": pa.array([None] * rows + [float(count_at(levels_of(n)).sum())], pa.float64()),
        }
    )


def answered(keys: np.ndarray, buckets: int, answers: pa.Table, column: str, dtype: type) -> np.ndarray:
    """What the buckets say of each key; they have the distinct keys of a chunk in the order in which it dealt them."""
    found, place = np.unique(keys, return_inverse=True)
    said = hashing.unpacked(answers.column(column), dtype)
    if len(said) != len(found):
        raise RuntimeError("the texts to score changed between two reads of them; store them first")
    out = np.empty(len(found), dtype)
    out[np.argsort(found % np.uint64(buckets), kind="stable")] = said
    return out[place]


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", pair_share: float = PAIR_SHARE) -> DataFrame:
    """Score every text with models of the texts that ``training`` selects.

    A text's tokens are its words and one end; a null text is its end alone.
    Returns one row for each input row: the id column, ``n_tokens``,
    ``n_known`` (tokens that training has), ``train_tokens``, ``base_score``
    (add-one unigram model) and ``score`` (pair model), both log10.

    The pair model gives a word w after v the probability
    ``pair_share`` * pair count / count of v + (1 - ``pair_share``) * P(w), where P
    is an add-one model of single words; after an unknown v it is P(w). Pair
    counts and P come from the filter. As counts are rounded down, what may
    follow v sums to 1 at most, but for the filter's errors: it reports about
    one of a hundred absent pairs as seen.

    With nothing to learn from, every token is unknown. The texts are read
    twice and must come in the same order, as they do from files.
    """
    docs = docs.select(id_col, text_col, F.coalesce(training, F.lit(False)).alias("_learnt"))
    buckets = max(64, 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    answers = cut_lineage(
        count_tokens(docs, buckets)
        .groupBy("bucket")
        .applyInArrow(answer, "chunk long, kind int, bucket int, levels binary, counts binary, tokens long, types long, mass double")
    )
    total, types, mass = (x or 0 for x in answers.agg(F.sum("tokens"), F.sum("types"), F.sum("mass")).first())
    id_type = docs.schema[id_col].dataType.simpleString()

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, part in chunks(batches):
            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(chunk, pa.int64()), part.num_rows), part.column(0), part.column(1)], ["chunk", id_col, "_text"])

    def score(texts: pa.Table, said: pa.Table) -> pa.Table:
        tokens, lengths = text_tokens(texts.column("_text").to_pylist())
        starts = np.cumsum(lengths) - lengths
        said = said.sort_by("bucket")
        of_words, of_pairs = (said.filter(pa.array(said.column("kind").to_numpy() == kind)) for kind in (0, 1))
        exact = answered(tokens, buckets, of_words, "counts", np.int64)
        alone = count_at(answered(tokens, buckets, of_words, "levels", np.uint8).astype(np.int64))
        pairs = count_at(answered(token_pairs(tokens), buckets, of_pairs, "levels", np.uint8).astype(np.int64))
        before = np.r_[exact[-1:], exact[:-1]]  # every text ends in the end token, which precedes the next one's start
        pairs = np.minimum(pairs, np.minimum(before, exact))  # a pair can't occur more often than its words
        single = (alone + 1) / (mass + types + 1)
        share = np.where(before > 0, pair_share, 0)
        return pa.table(
            {
                id_col: texts.column(id_col),
                "n_tokens": lengths.astype(np.int64),
                "n_known": np.add.reduceat((exact > 0).astype(np.int64), starts),
                "train_tokens": np.full(len(lengths), total, np.int64),
                "base_score": np.add.reduceat(np.log10(exact + 1), starts) - lengths * np.log10(total + types + 1),
                "score": np.add.reduceat(np.log10(share * pairs / np.maximum(before, 1) + (1 - share) * single), starts),
            }
        )

    texts = docs.mapInArrow(keyed, f"chunk long, `{id_col}` {id_type}, _text string").groupBy("chunk")
    said = answers.where("chunk is not null").select("chunk", "kind", "bucket", "levels", "counts").groupBy("chunk")
    return texts.cogroup(said).applyInArrow(score, f"`{id_col}` {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
