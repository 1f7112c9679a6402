"""Removal of long byte strings that occur more than once, by suffix arrays.

Every string of ``length`` bytes holds anchors: grams with the smallest hash
among their neighbours, so that equal strings have the same anchor at the same
place. Only surroundings of anchors that occur in several places are sorted.
They are dealt to shards by anchor, each shard sorts its surroundings in a
suffix array, and neighbours in it that share ``length`` bytes are repeats.

A text that occurs several times is sorted once; it is repeated as a whole. So
are surroundings with equal bytes, which a task sends to a shard once a batch.
Surroundings of anchors that occur very often are dealt again by most of the
string's own bytes, so that strings which only share the anchor part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from ratewise.llm import hashing
from ratewise.llm.suffix_array import common_prefixes, suffix_array
from ratewise.session import cut_lineage

GRAM = 64
SLICE = 1 << 18
BLOCK = 1 << 18
FREQUENT = 2_000
LANES = 8
BUCKET_BYTES = 1 << 25  # of text for each shard, at most


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from each place on, from hashes of half as many."""
    h = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9FB21C651E98DF25)
    step = 1
    while step < GRAM:
        h = h[:-step] * np.uint64(0xD6E8FEB86659FD93 + 2 * step) + h[step:]
        h ^= h >> np.uint64(31)
        step *= 2
    return h * np.uint64(0x9E3779B97F4A7C15)


def least_grams(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Place of the smallest gram, the first of equals, in the string of ``length`` bytes from each place on; and all grams' hashes."""
    h = gram_hashes(np.frombuffer(data, np.uint8))
    low = np.uint64((1 << (2 * SLICE).bit_length()) - 1)
    least = (h & ~low) | np.arange(len(h), dtype=np.uint64)
    span, step = length - GRAM + 1, 1
    while 2 * step <= span:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if span > step:
        least = np.minimum(least[: step - span], least[span - step :])
    return (least & low).astype(np.int64), h


def anchored(texts: Iterator[tuple[int, bytes]], length: int) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray]]:
    """Key, bytes, anchor places and anchor hashes of texts of ``length`` bytes at least; short texts are hashed together."""

    def together(held: list[tuple[int, bytes]]) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray]]:
        place, h = least_grams(b"".join([d for _, d in held]), length)
        end = np.cumsum([len(d) for _, d in held])
        start = np.r_[0, end[:-1]]
        for (key, data), a, z in zip(held, start, end):
            own = place[a : z - length + 1]
            own = own[np.r_[True, own[1:] != own[:-1]]]
            yield key, data, own - a, h[own]

    held, size = [], 0
    for key, data in texts:
        if len(data) > SLICE:
            found = [(at + start, h[at]) for start in range(0, len(data) - length + 1, SLICE - length) for at, h in [least_grams(data[start : start + SLICE], length)]]
            places, first = np.unique(np.concatenate([at for at, _ in found]), return_index=True)
            yield key, data, places, np.concatenate([h for _, h in found])[first]
            continue
        held.append((key, data))
        size += len(data)
        if size >= SLICE:
            yield from together(held)
            held, size = [], 0
    if held:
        yield from together(held)


def unseen_texts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[int, bytes]]:
    """Key and bytes of long enough texts, repeats in one task left out."""
    seen: set[int] = set()
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if key not in seen:
                seen.add(key)
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                if len(data) >= length:
                    yield key, data


def packed_batches(rows: Iterator[tuple[np.ndarray, ...]], buckets: int, names: list[str], size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Arrays whose first one is a key, gathered to about ``size`` numbers and packed by bucket."""

    def batch(held: list) -> pa.RecordBatch:
        dealt = list(hashing.dealt(*[np.concatenate(c) for c in zip(*held)][:1], buckets, *[np.concatenate(c) for c in zip(*held)][1:]))
        return pa.RecordBatch.from_arrays([pa.array([b for b, _ in dealt], pa.int32()), *(pa.array(c, pa.binary()) for c in zip(*[x for _, x in dealt]))], ["bucket", *names])

    held, n = [], 0
    for row in rows:
        if len(row[0]):
            held.append(row)
            n += len(row[0])
        if n >= size:
            yield batch(held)
            held, n = [], 0
    if held:
        yield batch(held)


def repeated_anchors(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """Anchors that stand in several places of distinct texts, and in how many."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple[np.ndarray, ...]]:
            for key, _, at, anchor in anchored(unseen_texts(batches, length), length):
                yield anchor, hashing.mix(at.astype(np.uint64) + np.uint64(key % 2**64))

        yield from packed_batches(found(), buckets, ["anchors", "places"])

    def count(table: pa.Table) -> pa.Table:
        anchor, place = (hashing.unpacked(table.column(c), np.uint64) for c in ("anchors", "places"))
        order = np.lexsort((place, anchor))
        anchor, place = anchor[order], place[order]
        other = np.r_[True, (anchor[1:] != anchor[:-1]) | (place[1:] != place[:-1])]
        anchor, n = hashing.totals(anchor[other], np.ones(other.sum(), np.int64))
        return pa.table({"anchor": anchor[n > 1].view(np.int64), "n": n[n > 1]})

    return texts.mapInArrow(places, "bucket int, anchors binary, places binary").groupBy("bucket").applyInArrow(count, "anchor long, n long")


def surroundings(data: bytes, at: np.ndarray, anchor: np.ndarray, often: np.ndarray, length: int) -> list[tuple[int, int, int, int, int]]:
    """(shard key, start, end, left, right) of all that strings with a repeated anchor can cover.

    A repeated string holds half of what it has beside the anchor on one side
    of it at least; ``left`` and ``right`` are hashes of the anchor with so much.
    Both are 0 where that tells nothing.
    """
    reach = length - GRAM
    half = reach // 2
    out = []
    for place, key, split in zip(at.tolist(), anchor.tolist(), often.tolist()):
        first, last = max(0, place - reach), min(place, len(data) - length)
        if not split:
            if out and out[-1][0] == key and out[-1][2] >= first + length - 1:
                out[-1] = (key, out[-1][1], last + length, 0, 0)
            else:
                left = xxh3_64_intdigest(data[max(0, place - half) : place + GRAM]) | 1
                out.append((key, first, last + length, left, xxh3_64_intdigest(data[place : place + GRAM + half]) | 1))
            continue
        width = reach // LANES + 1
        for lane in range(LANES):  # strings that start in one lane share all bytes between the lane's last start and first end
            low, high = place - reach + lane * width, min(place, place - reach + lane * width + width - 1)
            core = data[max(0, high) : max(0, low + length)]
            low, high = max(low, first), min(high, last)
            if low <= high:
                out.append((xxh3_64_intdigest(core, seed=lane + 1) ^ key, low, high + length, 0, 0))
    return out


def sent_surroundings(texts: Iterator[tuple[int, bytes]], several: hashing.KeyFilter, frequent: hashing.KeyFilter, buckets: int, length: int) -> Iterator[pa.RecordBatch]:
    """Surroundings of repeated anchors, packed by bucket of their shard key.

    Of surroundings with equal bytes one is sent to be sorted. All of them are
    repeats, so their places (``copied``) go to buckets of their texts instead.
    """
    names = ["bucket", "keys", "owners", "starts", "ends", "left", "right", "data", "copied"]

    def batch(held: dict[int, list], copied: set[tuple[int, int, int]]) -> pa.RecordBatch:
        rows = []
        for bucket, own in held.items():
            keys, owners, starts, ends, left, right, parts = zip(*own)
            numbers = [np.array(c, np.int64).tobytes() for c in (owners, starts, ends)]
            hashes = [np.array(c, np.uint64).tobytes() for c in (keys, left, right)]
            rows.append((bucket, hashes[0], *numbers, *hashes[1:], b"".join(parts), b""))
        if copied:
            owners, starts, ends = np.array(list(copied), np.int64).T
            rows += [(bucket, *[b""] * 7, b"".join(x)) for bucket, x in hashing.dealt(owners.astype(np.uint64), buckets, starts, ends)]
        bucket, *columns = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(bucket, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], names)

    held, kinds, copied, size = {}, {}, set(), 0
    for owner, data, at, anchor in anchored(texts, length):
        hit = several.may_hold(anchor)
        for key, start, end, *sides in surroundings(data, at[hit], anchor[hit], frequent.may_hold(anchor[hit]), length):
            place, part = (owner, start, end), data[start:end]
            first = kinds.setdefault((key, *sides, part), place)
            if first is place:
                held.setdefault(key % buckets, []).append((key, *place, *sides, part))
                size += end - start
            elif first != place:
                copied |= {first, place}
                size += 24
        if size >= 1 << 23:
            yield batch(held, copied)
            held, kinds, copied, size = {}, {}, set(), 0
    if held:
        yield batch(held, copied)


def shared_sides(keys: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Which rows have a side that another row of their key has too, or a key of which one row's side tells nothing."""
    order = np.lexsort((sides, keys))
    same = (keys[order][1:] == keys[order][:-1]) & (sides[order][1:] == sides[order][:-1])
    out = np.zeros(len(keys), bool)
    out[order] = np.r_[False, same] | np.r_[same, False]
    return out | np.isin(keys, keys[sides == 0])


def copies(rows: np.ndarray, keys: np.ndarray, left: np.ndarray, right: np.ndarray, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose bytes another row has too, all of them repeats; and one row of each kind, in the order given, to be sorted."""
    columns = (digests, right[rows], left[rows], keys[rows])
    order = np.lexsort(columns)
    new = np.r_[True, np.any([c[order][1:] != c[order][:-1] for c in columns], axis=0)]
    alone = new & np.r_[new[1:], True]
    return rows[order[~alone]], rows[np.sort(order[new])]


def covered(keys: np.ndarray, owners: np.ndarray, starts: np.ndarray, ends: np.ndarray, left: np.ndarray, right: np.ndarray, data: bytes, length: int) -> list[tuple[np.ndarray, ...]]:
    """Owner, start and end of all repeats among these surroundings, whose bytes stand end to end in ``data``."""
    sizes = ends - starts
    offsets = np.cumsum(sizes) - sizes
    places = (ends, starts, owners, keys)
    order = np.lexsort(places)
    same = np.r_[False, np.all([c[order][1:] == c[order][:-1] for c in places], axis=0)]
    order = order[~same]  # the same place, sent by several tasks
    copied, order = copies(order, keys, left, right, np.array([xxh3_64_intdigest(data[o : o + n]) for o, n in zip(offsets[order].tolist(), sizes[order].tolist())], np.uint64))
    order = order[shared_sides(keys[order], left[order]) | shared_sides(keys[order], right[order])]
    out = [(owners[copied], starts[copied], ends[copied])]
    block, held = [], 0
    for i, row in enumerate(order.tolist()):
        block.append(row)
        held += sizes[row]
        if i + 1 == len(order) or held >= BLOCK and keys[order[i + 1]] != keys[row]:
            out.append(repeats(np.array(block), owners, starts, sizes, offsets, data, length))
            block, held = [], 0
    return out


def repeats(rows: np.ndarray, owners: np.ndarray, starts: np.ndarray, sizes: np.ndarray, offsets: np.ndarray, data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Sort one block of surroundings and return the places where repeated strings start, as spans."""
    # The byte between them, which UTF-8 never has, keeps runs of one letter from growing together.
    text = np.frombuffer(b"".join([data[offsets[r] : offsets[r] + sizes[r]] + b"\xff" for r in rows]), np.uint8)
    n = sizes[rows] + 1
    first = np.cumsum(n) - n
    row = np.repeat(np.arange(len(rows)), n)
    place = np.arange(len(text)) - first[row]
    whole = place + length < n[row]
    order = suffix_array(text, length)
    order = order[whole[order]]
    same = common_prefixes(text, order, length)
    run = np.cumsum(np.r_[True, ~same]) - 1
    head = np.flatnonzero(np.r_[True, ~same])
    owner, start = owners[rows][row[order]], (starts[rows][row] + place)[order]
    # A string repeats if one run has it at different places, not one place through two anchors.
    differs = np.zeros(len(head), bool)
    np.logical_or.at(differs, run, (owner != owner[head][run]) | (start != start[head][run]))
    hit = np.zeros(len(text), bool)
    hit[order[differs[run]]] = True
    edge = np.diff(np.r_[0, hit.astype(np.int8), 0])
    edge[first[1:]] = np.where(hit[first[1:]] & hit[first[1:] - 1], 2, edge[first[1:]])
    begin = np.flatnonzero((edge == 1) | (edge == 2))
    end = np.flatnonzero((edge == -1) | (edge == 2)) - 1
    return owners[rows][row[begin]], starts[rows][row[begin]] + place[begin], starts[rows][row[end]] + place[end] + length


def merged(owners: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Maximal spans of each owner: one row with ``starts`` and ``ends``."""
    order = np.lexsort((starts, owners))
    owners, starts, ends = owners[order], starts[order], ends[order]
    own, rank = np.unique(owners, return_inverse=True)
    shift = rank * (int(ends.max(initial=0)) + 2)
    reach = np.maximum.accumulate(ends + shift)
    new = np.r_[True, starts[1:] + shift[1:] > reach[:-1]]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(starts)] - 1
    bounds = np.r_[np.flatnonzero(np.r_[True, rank[first][1:] != rank[first][:-1]]), len(first)].astype(np.int32)
    return pa.table({"key": own, "starts": pa.ListArray.from_arrays(bounds, starts[first]), "ends": pa.ListArray.from_arrays(bounds, (reach - shift)[last])})


def repeated_spans(docs: DataFrame, length: int, text_col: str = "text") -> DataFrame:
    """Spans of bytes in repeated strings: ``key`` (xxhash64 of the text), ``starts`` and ``ends``, for texts that have any."""
    spark = docs.sparkSession
    texts = docs.select(F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    anchor = cut_lineage(repeated_anchors(texts, length, buckets))
    filters = spark.sparkContext.broadcast(tuple(hashing.KeyFilter(a, "anchor", a.count()) for a in (anchor, anchor.where(F.col("n") > FREQUENT))))

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from sent_surroundings(unseen_texts(batches, length), *filters.value, buckets, length)

    def sort(table: pa.Table) -> pa.Table:
        keys, left, right = (hashing.unpacked(table.column(c), np.uint64) for c in ("keys", "left", "right"))
        numbers = [hashing.unpacked(table.column(c), np.int64) for c in ("owners", "starts", "ends")]
        found = covered(keys, *numbers, left, right, b"".join(table.column("data").to_pylist()), length) if len(keys) else []
        found += [tuple(np.frombuffer(x, np.int64).reshape(3, -1)) for x in table.column("copied").to_pylist() if x]
        batches = list(packed_batches(((o.view(np.uint64), s, e) for o, s, e in found), buckets, ["owners", "starts", "ends"], 1 << 62))
        schema = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("owners", "starts", "ends"))])
        return pa.Table.from_batches(batches, schema)

    def merge(table: pa.Table) -> pa.Table:
        return merged(*(hashing.unpacked(table.column(c), np.int64) for c in ("owners", "starts", "ends")))

    found = (
        texts.mapInArrow(surround, "bucket int, keys binary, owners binary, starts binary, ends binary, left binary, right binary, data binary, copied binary")
        .groupBy("bucket")
        .applyInArrow(sort, "bucket int, owners binary, starts binary, ends binary")
        .groupBy("bucket")
        .applyInArrow(merge, "key long, starts array<long>, ends array<long>")
    )
    size = F.octet_length("text").cast("long")
    whole = texts.select("key", size.alias("n")).groupBy("key").agg(F.count("*").alias("copies"), F.max("n").alias("n")).where((F.col("copies") > 1) & (F.col("n") >= length))
    whole = whole.select("key", F.array(F.lit(0).cast("long")).alias("starts"), F.array("n").alias("ends"))
    return cut_lineage(found.join(whole, "key", "left_anti").union(whole))


def remove_repeats(docs: DataFrame, length: int = 200, text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Strings are those of the input, overlaps count, and none crosses texts. A
    null text is empty and stays so. Returns the input's columns and ``kept``
    (the remaining bytes, binary), ``n_bytes``, ``n_removed`` and ``n_spans``
    (maximal removed runs); columns of these names are replaced. Texts are told
    apart by 64-bit hashes.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    spans = repeated_spans(docs, length, text_col)
    asked = docs.sparkSession.sparkContext.broadcast(hashing.KeyFilter(spans, "key", spans.count()))
    columns = docs.columns
    keyed = docs.withColumn("_key", F.xxhash64(text_col))

    def where(wanted: bool):
        def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    hit = asked.value.may_hold(batch.column("_key").to_numpy().view(np.uint64))
                    yield batch.filter(pa.array(hit == wanted))

        return keyed.mapInArrow(chosen, keyed.schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, starts, ends in zip(batch.column(text_col).to_pylist(), batch.column("starts").to_pylist(), batch.column("ends").to_pylist()):
                data = (text or "").encode()
                kept.append(b"".join([data[a:b] for a, b in zip([0, *(ends or [])], [*(starts or []), len(data)])]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(kept, pa.binary()), batch.column("n_spans")], [*columns, "kept", "n_spans"])

    schema = T.StructType([*docs.schema, T.StructField("kept", T.BinaryType()), T.StructField("n_spans", T.LongType())])
    spanned = spans.select(F.col("key").alias("_key"), "starts", "ends", F.size("starts").cast("long").alias("n_spans"))
    touched = where(True).join(spanned, "_key", "left").fillna(0, ["n_spans"]).mapInArrow(cut, schema)
    text = F.coalesce(F.col(text_col), F.lit(""))
    clean = where(False).select(*columns, text.cast("binary").alias("kept"), F.lit(0).cast("long").alias("n_spans"))
    n = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    return touched.unionByName(clean).select(*columns, "kept", n.alias("n_bytes"), (n - F.length("kept")).alias("n_removed"), "n_spans")


def whole_characters(kept: Column) -> Column:
    """Text of UTF-8 bytes, without the remains of characters that a cut parted."""
    # Remains become U+FFFD and go; a U+FFFD of the text itself is written as \x01b meanwhile, and \x01 as \x01a.
    text = F.replace(F.replace(kept.cast("string"), F.lit("\x01"), F.lit("\x01a")), F.lit("\ufffd"), F.lit("\x01b"))
    text = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))
    return F.replace(F.replace(text, F.lit("\x01b"), F.lit("\ufffd")), F.lit("\x01a"), F.lit("\x01"))
