"""Best-fit packing of token pieces into sequences of a fixed capacity.

Pieces are matched to gaps from the longest down: each takes the smallest gap
that holds it (its successor in size order), the rank inside a run of equally
long pieces decides which piece takes which of several equal gaps, gaps shrink,
and the sweep repeats. Pieces and gaps of one size are interchangeable, so a
sweep handles whole runs of them: it needs counts by length only, whose number
is bounded by the capacity. Placing the pieces themselves is a join by rank.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import cut_lineage

LANES = 16


def split_ids(encoded: DataFrame, limit: int, end_id: int, id_col: str = "doc_id") -> DataFrame:
    """Each document's ids followed by ``end_id``, cut into pieces of at most ``limit`` ids.

    Takes ``ids`` as binary little-endian 32-bit numbers. Returns the id
    column, ``piece`` (from 0), ``start``, ``length`` and the piece's ``ids``.
    """
    ids = F.concat("ids", F.lit(bytearray(end_id.to_bytes(4, "little"))))
    last = ((F.length("ids") / 4 - 1) / limit).cast("int")
    return (
        encoded.select(id_col, ids.alias("ids"))
        .select(id_col, "ids", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
        .select(id_col, "piece", F.expr(f"substring(ids, piece * {4 * limit} + 1, {4 * limit})").alias("ids"))
        .select(id_col, "piece", (F.col("piece").cast("long") * limit).alias("start"), (F.length("ids") / 4).cast("long").alias("length"), "ids")
    )


def best_fit(runs: list[tuple[int, int, int]], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Plan for runs of (length, lane, count): (length, lane, first rank, its sequence, offset)."""
    gaps: dict[int, list[tuple[int, int]]] = {}  # room left -> runs of (first sequence, count)
    sizes: list[int] = []  # rooms that occur, ascending
    plan, opened = [], 0

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, count))

    for length, lane, count in sorted(runs, key=lambda r: (-r[0], r[1])):
        rank = 0
        while rank < count:
            at = bisect_left(sizes, length)
            if at == len(sizes):  # no gap holds it: open as many sequences as the rest of the run fills
                new = -(-(count - rank) // (capacity // length))
                leave(capacity, opened, new)
                opened += new
                continue
            gap = sizes[at]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            took = min(n, count - rank)
            plan.append((length, lane, rank, first, capacity - gap))
            leave(gap, first + took, n - took)
            leave(gap - length, first, took)
            rank += took
    return plan


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no sequence exceeds ``capacity`` and none has a gap inside.

    Lengths must lie between 1 and ``capacity``. Repeated rows are packed once
    for each repeat. An empty table gives an empty result. Columns named like
    the two new ones are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    # Lanes keep a very common length from being ranked in one task.
    laned = cut_lineage(pieces.withColumn("_lane", F.pmod(F.xxhash64(*columns), F.lit(LANES)).cast("long")))
    runs = [(r[0], r[1], r[2]) for r in laned.groupBy(length_col, "_lane").count().collect()]
    plan = np.array(sorted(best_fit(runs, capacity)), np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, lane, first, sequence, offset = shared.value.T
        keys = ((length * LANES + lane) << 40) + first
        for batch in batches:
            ranks, lanes = (batch.column(c).to_numpy() for c in ("_rank", "_lane"))
            at = np.searchsorted(keys, ((batch.column(length_col).to_numpy() * LANES + lanes) << 40) + ranks, side="right") - 1
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence[at] + ranks - first[at]), pa.array(offset[at])], [*columns, "sequence_id", "offset"])

    rank = F.row_number().over(Window.partitionBy(length_col, "_lane").orderBy(F.xxhash64(*columns))).cast("long") - 1
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return laned.withColumn("_rank", rank).mapInArrow(place, schema)
