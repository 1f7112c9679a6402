from __future__ import annotations

import struct
from bisect import bisect_left, insort
from collections import defaultdict

from ratewise.llm.packing import pack, split_ids


def best_fit_decreasing(lengths, capacity):
    """Number of sequences that placing one piece at a time needs."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(gaps, length)
        gap = gaps.pop(at) if at < len(gaps) else capacity
        insort(gaps, gap - length)
    return len(gaps)


def test_sequences_are_gapless_full_and_few(spark):
    df = spark.range(3000).selectExpr("id", "cast(if(id % 3 = 0, 17, 1 + pmod(xxhash64(id), 100)) as bigint) length", "'old' offset")
    found = pack(df, 100).collect()
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(r.id for r in found) == list(range(3000))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 100
    assert len(sequences) == best_fit_decreasing([r.length for r in found], 100)


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(None, 60), (None, 60), (1, 40)], "id long, length long")
    assert len({(r.sequence_id, r.offset) for r in pack(df, 100).collect()}) == 3
    assert pack(df.limit(0), 100).count() == 0


def test_split_keeps_all_ids(spark):
    counts = [0, 1, 2, 3, 4, 7]
    df = spark.createDataFrame([(n, bytearray(struct.pack(f"<{n}I", *range(10, 10 + n)))) for n in counts], "doc_id long, ids binary")
    found = defaultdict(list)
    for r in split_ids(df, 4, 1).orderBy("doc_id", "piece").collect():
        assert (r.start, r.length) == (len(found[r.doc_id]), len(r.ids) // 4) and 0 < r.length <= 4
        found[r.doc_id] += struct.unpack(f"<{r.length}I", r.ids)
    assert dict(found) == {n: [*range(10, 10 + n), 1] for n in counts}
