"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of arcs, and a row belongs to the arc that the hash
of its key falls in. Every shard stands on the ring at ``points`` places and
owns the arcs that lead up to them. A shard takes rows up to its capacity; what
overflows continues clockwise to the next arc whose shard has room. Capacities
sum to the number of rows and differ by one at most, so the shards' row counts
do as well, and only the overflow leaves its own shard. Only counts per arc
meet on the driver, so their number doesn't depend on that of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


ARCS = 1 << 14


def ring_owners(df: DataFrame, shards: int, points: int) -> list[int]:
    """The shard that owns each arc. A shard's places follow from its own number alone."""
    nodes = df.sparkSession.range(shards * points).select(
        F.pmod(F.xxhash64(F.lit("node"), F.floor(F.col("id") / points), F.col("id") % points), F.lit(ARCS)).alias("arc"),
        F.floor(F.col("id") / points).alias("shard"),
    )
    at = {r.arc: r.shard for r in nodes.groupBy("arc").agg(F.min("shard").alias("shard")).collect()}
    owner, owners = at[min(at)], []
    for arc in reversed(range(ARCS)):
        owner = at.get(arc, owner)
        owners.append(owner)
    return owners[::-1]


def bounded_flow(counts: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int]]:
    """Where the rows of each arc go: (arc, first rank, shard, first slot), by arc and rank."""
    total = sum(counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    taken = [0] * shards
    flow = []

    def take(arc: int, rank: int, shard: int) -> int:
        n = min(counts[arc] - rank, room[shard] - taken[shard])
        if n:
            flow.append((arc, rank, shard, taken[shard]))
            taken[shard] += n
        return rank + n

    ranks = [take(arc, 0, owners[arc]) for arc in range(len(counts))]
    for arc, rank in enumerate(ranks):
        step = arc
        while rank < counts[arc]:
            step = (step + 1) % len(counts)
            rank = take(arc, rank, owners[step])
    return sorted(flow)


def assign_shards(df: DataFrame, key: str, shards: int, points: int = 64) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Row counts of shards differ by one at most. Null keys are one key like any
    other; rows of one key are told apart by all their columns, and full
    copies share an arc. An empty table gives an empty result. Columns named
    ``shard`` or ``slot`` are replaced.
    """
    df = df.drop("shard", "slot")
    owners = ring_owners(df, shards, points)
    place = F.pmod(F.xxhash64(F.lit("row"), F.col(key)), F.lit(ARCS)).cast("int")
    found = {r.arc: r["count"] for r in df.select(place.alias("arc")).groupBy("arc").count().collect()}
    flow = bounded_flow([found.get(arc, 0) for arc in range(ARCS)], owners, shards)
    by_arc: list[list[str]] = [[] for _ in range(ARCS)]
    for arc, rank, shard, slot in flow:
        by_arc[arc].append(f"{rank},{shard},{slot}")
    # One row for each arc, with the ranks at which its rows turn to another shard.
    turns = F.from_json(F.lit("[" + ",".join(f"[[{'],['.join(x)}]]" if x else "[]" for x in by_arc) + "]"), "array<array<array<bigint>>>")
    plan = df.sparkSession.range(1).select(F.posexplode(turns).alias("_arc", "_turns"))
    columns = df.columns
    ranked = df.withColumn("_arc", place).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_arc").orderBy(F.xxhash64(*columns), key)) - 1
    )
    turn = F.expr("element_at(filter(_turns, t -> t[0] <= _rank), -1)")
    return (
        ranked.join(F.broadcast(plan), "_arc")
        .withColumn("_turn", turn)
        .select(
            *columns,
            F.col("_turn")[1].cast("int").alias("shard"),
            (F.col("_turn")[2] + F.col("_rank") - F.col("_turn")[0]).alias("slot"),
        )
    )
