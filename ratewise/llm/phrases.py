"""Collocations: phrases whose words occur together far more often than apart.

Most runs of words in a corpus are rare, and counting them all would take more
memory than the corpus. A first pass sums hashes of all runs in mergeable
summaries after Misra and Gries, one for each hash partition. A summary with more
counters than its occurrences divided by the threshold keeps every run that
reaches the threshold. Words and pairs come first; a longer run can only be
frequent if all its pairs are, so few of those need a counter at all. A last pass
counts what survived exactly, by its words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ratewise.llm.hashing import KeyFilter, dealt, mix, slices, totals, unpacked
from ratewise.session import cut_lineage

BREAK = b"\xff"  # stands between pieces; no byte of a UTF-8 text
SEPARATORS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)
HELD = 1 << 20  # counted hashes that a task holds before it passes them on
SLICE = 1 << 20  # bytes of text whose runs are held at once
BUCKET_BYTES = 1 << 25  # text for each hash partition
LANES = 32


class Runs:
    """All runs of words within the pieces of some texts, as places and hashes."""

    def __init__(self, texts: list[str | None], langs: list[str | None], longest: int):
        found = [(t or "").encode().lower().translate(SEPARATORS).replace(BREAK, b" \xff ").split() + [BREAK] for t in texts]
        self.words = list(chain.from_iterable(found))
        self.longest = longest
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.ids = np.fromiter(map(numbers.__getitem__, self.words), np.int32, len(self.words))
        self.hashes = np.fromiter(map(xxh3_64_intdigest, numbers), np.uint64, len(numbers))[self.ids]
        self.inside = self.ids != numbers[BREAK]
        names = ["und" if lang is None else lang for lang in langs]
        self.langs = sorted(set(names))
        self.lang = np.repeat(np.array([self.langs.index(n) for n in names], np.int32), [len(f) for f in found])
        self.seeds = np.array([xxh3_64_intdigest(n) for n in self.langs], np.uint64)

    def of_lengths(self, pairs: KeyFilter | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length: where runs start, and their hashes, which differ by language.

        Of runs of three words and more, those that hold a pair which ``pairs`` lacks are left out.
        """
        at = np.flatnonzero(self.inside)
        h = mix(self.hashes[at] ^ self.seeds[self.lang[at]])
        yield 1, at, h
        for size in range(2, self.longest + 1):
            on = self.inside[at + size - 1] if size == 2 or not pairs else linked[at + size - 2]
            at = at[on]
            h = mix(h[on] * np.uint64(3) + self.hashes[at + size - 1])
            yield size, at, h
            if size == 2 and pairs:
                linked = np.zeros(len(self.ids), bool)
                linked[at] = found = pairs.may_hold(h)
                at, h = at[found], h[found]

    def counted(self, keep: KeyFilter) -> Iterator[tuple[str, int, str, int]]:
        """Language, length, words and count of the runs that ``keep`` may hold; length 0 counts all words."""
        for lang, n in enumerate(np.bincount(self.lang[self.inside], minlength=len(self.langs)).tolist()):
            yield self.langs[lang], 0, "", n
        for size, at, h in self.of_lengths(keep):
            kept = keep.may_hold(h)
            at, h = at[kept], h[kept]
            while len(at):  # once, unless two runs have one hash
                _, first, group, n = np.unique(h, return_index=True, return_inverse=True, return_counts=True)
                model = at[first][group]
                same = self.lang[at] == self.lang[model]
                for i in range(size):
                    same &= self.ids[at + i] == self.ids[model + i]
                if not same.all():
                    n = np.bincount(group[same], minlength=len(first))
                for start, times in zip(at[first].tolist(), n.tolist()):
                    yield self.langs[self.lang[start]], size, b" ".join(self.words[start : start + size]).decode(), times
                at, h = at[~same], h[~same]


class Summary:
    """Counters of the most frequent keys (Misra and Gries), merged as whole arrays.

    What is taken from each counter adds up to less than all occurrences
    divided by ``capacity``.
    """

    def __init__(self, capacity: int):
        self.capacity, self.taken, self.size = capacity, 0, 0
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.size += len(keys)
        if self.size > 2 * self.capacity + HELD:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = totals(*map(np.concatenate, zip(*self.parts))) if self.parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        if len(keys) > self.capacity:
            least = np.partition(counts, -self.capacity - 1)[-self.capacity - 1]
            kept = counts > least
            keys, counts = keys[kept], counts[kept] - least
            self.taken += int(least)
        self.parts, self.size = [(keys, counts)], len(keys)
        return keys, counts

    def reaching(self, threshold: int) -> np.ndarray:
        """Keys that may occur ``threshold`` times; none that does is missing."""
        keys, counts = self.merge()
        return keys[counts + self.taken >= threshold]


def frequent_hashes(docs: DataFrame, threshold: int, shortest: int, longest: int, buckets: int, pairs: Broadcast | None = None) -> DataFrame:
    """Hashes (column ``key``) of all runs of ``shortest`` to ``longest`` words that occur ``threshold`` times, and of few others."""

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        mass = np.zeros(buckets, np.int64)

        def passed_on() -> pa.RecordBatch:
            keys, counts = totals(*map(np.concatenate, zip(*held)))
            held.clear()
            rows = [(b, k, c) for b, (k, c) in dealt(keys, buckets, counts.astype(np.int32))]
            np.add.at(mass, (keys % np.uint64(buckets)).astype(np.int64), counts)
            b, k, c = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(b, pa.int32()), pa.repeat(pa.scalar(None, pa.int64()), len(b)), pa.array(k, pa.binary()), pa.array(c, pa.binary())], names)

        for batch in batches:
            for part in slices(batch, "text", SLICE):
                runs = Runs(part.column("text").to_pylist(), part.column("lang").to_pylist(), longest)
                keys = np.sort(np.concatenate([h for size, _, h in runs.of_lengths(pairs and pairs.value) if size >= shortest]))
                if not len(keys):
                    continue
                first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
                held.append((keys[first], np.diff(np.r_[first, len(keys)])))
                if sum(len(k) for k, _ in held) > HELD:
                    yield passed_on()
        if held:
            yield passed_on()
        used = np.flatnonzero(mass)
        nothing = pa.repeat(pa.scalar(b"", pa.binary()), len(used))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(mass[used]), nothing, nothing], names)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A bucket's masses come first, so its summary has the size it needs from the start."""
        bucket, mass, summary = None, 0, None
        for batch in batches:
            for b, m, k, c in zip(*[batch.column(i) for i in range(4)]):
                if b.as_py() != bucket:
                    if summary:
                        yield pa.RecordBatch.from_arrays([pa.array(summary.reaching(threshold).view(np.int64))], ["key"])
                    bucket, mass, summary = b.as_py(), 0, None
                if m.is_valid:
                    mass += m.as_py()
                    continue
                # Four times the counters that the guarantee needs, so that few rarer runs survive.
                summary = summary or Summary(4 * mass // threshold + 1)
                summary.add(np.frombuffer(k.as_buffer(), np.uint64), np.frombuffer(c.as_buffer(), np.int32).astype(np.int64))
        if summary:
            yield pa.RecordBatch.from_arrays([pa.array(summary.reaching(threshold).view(np.int64))], ["key"])

    names = ["bucket", "mass", "keys", "counts"]
    counted = docs.mapInArrow(count_runs, "bucket int, mass long, keys binary, counts binary")
    by_bucket = counted.repartition(buckets, "bucket").sortWithinPartitions("bucket", F.col("mass").asc_nulls_last())
    return by_bucket.mapInArrow(summarise, "key long")


def run_counts(docs: DataFrame, threshold: int, longest: int) -> DataFrame:
    """lang, size, phrase, n: exact counts of all runs of up to ``longest`` words that occur ``threshold`` times in a language.

    The row of size 0 counts all words of a language.
    """
    sc = docs.sparkSession.sparkContext
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    short = cut_lineage(frequent_hashes(docs, threshold, 1, min(longest, 2), buckets))
    pairs = sc.broadcast(KeyFilter(short, "key", short.count()))
    survivors = short
    if longest > 2:
        survivors = short.union(cut_lineage(frequent_hashes(docs, threshold, 3, longest, buckets, pairs)))
    keep = sc.broadcast(KeyFilter(survivors, "key", survivors.count()))
    pairs.destroy()

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                rows = list(Runs(part.column("text").to_pylist(), part.column("lang").to_pylist(), longest).counted(keep.value))
                if rows:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], ["lang", "size", "phrase", "n"])

    counts = docs.mapInArrow(recount, "lang string, size long, phrase string, n long").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return cut_lineage(counts.where((F.col("n") >= threshold) | (F.col("size") == 0)))


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", threshold: int = 100, longest: int = 5, percent: int = 100, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how much more often they occur than their parts suggest.

    Words are parted by blanks and tabs, A-Z in lower case; phrases don't cross
    punctuation (``.,;:!?``) or line breaks. A phrase must occur ``threshold``
    times. Cut after its first k words, it scores ``1000 * a * n / (l * r)``,
    rounded down: ``a``, ``l`` and ``r`` count the phrase and its two parts, ``n``
    all words. The cut with the lowest score counts, of equal ones the first.
    Phrases are left out that lie inside a longer one which occurs at least
    ``percent`` percent as often. Ties in rank go to the more frequent phrase,
    then in order of bytes. A null language is ``und``; null and empty texts
    have no words, repeated rows count each time, other columns are left out,
    and an empty table gives an empty result.
    """
    counts = run_counts(docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")), threshold, longest)
    phrases = counts.where("size > 1").select("lang", "phrase", F.split("phrase", " ").alias("words"), "size", F.col("n").alias("a"))
    # A phrase inside a longer one is also inside one that is longer by a word and at least as frequent.
    inner = F.explode(F.array(F.slice("words", 1, F.col("size").cast("int") - 1), F.slice("words", 2, F.col("size").cast("int") - 1)))
    longer = phrases.where("size > 2").select("lang", inner.alias("words"), F.lit(None).cast("long").alias("a"), F.col("a").alias("longer"))
    both = phrases.select("lang", "words", "a", F.lit(None).cast("long").alias("longer")).unionByName(longer)
    alone = both.groupBy("lang", F.array_join("words", " ").alias("phrase")).agg(F.max("a").alias("a"), F.max("longer").alias("longer"))
    alone = alone.where(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))).select("lang", "phrase", "a")

    words = F.split("phrase", " ")
    cut = alone.select("lang", "phrase", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"), F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"))
    parts = counts.where("size > 0")
    cut = cut.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cut = cut.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cut = cut.join(counts.where("size = 0").select("lang", "n"), "lang")
    # Decimals of 38 digits: the products may pass 64 bits.
    score = F.expr("CAST(a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(15, 0)) * 1000 DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    scored = cut.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"), F.first("a").alias("a"), F.first("n").alias("n"))
    scored = scored.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")

    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    lane = F.pmod(F.xxhash64("phrase"), F.lit(LANES))
    best = scored.withColumn("_place", F.row_number().over(Window.partitionBy("lang", lane).orderBy(*order))).where(F.col("_place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
