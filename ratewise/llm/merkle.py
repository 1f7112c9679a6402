"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves of one tree for each source; the roots of these trees are leaves
of the tree above. Runs of a few nodes become one parent, whose digest is the hash
of theirs. A parent keeps a copy of its hash state before each child, so that
folding another child in resumes the state before that slot and hashes only the
new child and its right siblings.

Trees are built in blocks: one task takes a block of nodes up several levels, and
the blocks' roots are the nodes of the next round. No tree, however large, is ever
in one task. Once the roots are known, each block of rows meets its way to the top
and folds its rows.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.codes import rank_sorted
from ratewise.session import cut_lineage

BLOCK = 6_000
PATH = "array<struct<left: string, right: string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of values, each written as its length in bytes, a colon and itself; a null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Slot:
    """A child's place in its parent: the parent's hash state before it, and the digests beside it."""

    __slots__ = ("before", "left", "right")

    def __init__(self, before, left: bytes, right: bytes):
        self.before, self.left, self.right = before, left, right

    def fold(self, child: bytes) -> bytes:
        """The parent's digest with this child in the slot."""
        state = self.before.copy()
        state.update(child + self.right)
        return state.hexdigest().encode()


def parents(nodes: list[bytes], run: int) -> tuple[list[Slot], list[bytes]]:
    """Each node's slot in the level above, and that level's digests."""
    slots, above = [], []
    for at in range(0, len(nodes), run):
        children = b"".join(nodes[at : at + run])
        state = sha256()
        for i in range(0, len(children), 64):
            slots.append(Slot(state.copy(), children[:i], children[i + 64 :]))
            state.update(children[i : i + 64])
        above.append(state.hexdigest().encode())
    return slots, above


def ascend(nodes: list[bytes], total: int, block: int, run: int) -> tuple[list[list[Slot]], bytes]:
    """Take a block's nodes up to its root: the slots of every level, and the root.

    A tree of ``total`` nodes that fit one block ends as soon as one node is
    left; blocks of a larger tree all go up the levels that a full block has.
    """
    levels, reach = [], 1
    while reach < min(total, block):
        slots, nodes = parents(nodes, run)
        levels.append(slots)
        reach *= run
    return levels, nodes[0]


def sorted_nodes(table: pa.Table, digest: str) -> tuple[pa.Table, list[bytes]]:
    table = table.sort_by("place").combine_chunks()
    return table, [d.encode() for d in table[digest].to_pylist()]


def block_roots(nodes: DataFrame, block: int, run: int) -> DataFrame:
    """The next round's nodes (tree, place, total, digest): the root of every block of ``nodes``."""

    def climb(table: pa.Table) -> pa.Table:
        table, digests = sorted_nodes(table, "digest")
        total = table["total"][0].as_py()
        root = ascend(digests, total, block, run)[1].decode()
        return pa.table({"tree": table["tree"][:1], "place": table["block"][:1], "total": [-(-total // block)], "digest": [root]})

    blocks = nodes.select("tree", "place", "total", "digest", F.floor(F.col("place") / block).alias("block"))
    return blocks.groupBy("tree", "block").applyInArrow(climb, "tree long, place long, total long, digest string")


def paths(nodes: DataFrame, largest: int, block: int, run: int) -> DataFrame:
    """From each node up to the root of its tree: tree, place, path (siblings by level), root.

    ``largest`` is the node count of the largest tree.
    """

    def climb(table: pa.Table, above: pa.Table) -> pa.Table:
        table, digests = sorted_nodes(table, "digest")
        levels, root = ascend(digests, table["total"][0].as_py(), block, run)
        path = []
        for place in range(len(digests)):
            path.append([])
            for slots in levels:
                path[-1].append({"left": slots[place].left.decode(), "right": slots[place].right.decode()})
                place //= run
        if above.num_rows:
            rest, root = above["path"][0].as_py(), above["root"][0].as_py().encode()
            path = [p + rest for p in path]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"tree": table["tree"], "place": table["place"], "path": pa.array(path, kind), "root": [root.decode()] * len(path)})

    if largest > block:
        above = paths(cut_lineage(block_roots(nodes, block, run)), -(-largest // block), block, run)
    else:
        above = nodes.sparkSession.createDataFrame([], f"tree long, place long, path {PATH}, root string")
    blocks = nodes.withColumn("block", F.floor(F.col("place") / block)).groupBy("tree", "block")
    schema = f"tree long, place long, path {PATH}, root string"
    return cut_lineage(blocks.cogroup(above.withColumnRenamed("place", "block").groupBy("tree", "block")).applyInArrow(climb, schema))


def prove(rows: DataFrame, id_col: str, source_col: str, leaf_col: str, changed_col: str, run: int = 3, block: int = BLOCK) -> DataFrame:
    """The manifest's digests for every row, and what the root would be with the row changed.

    ``leaf_col`` and ``changed_col`` hold SHA-256 digests, in lower-case
    hexadecimal, of each row as it was and as it is now (``row_digest`` makes
    them). Sources are ordered by their bytes and the rows of a source by id,
    nulls first; rows with equal ids follow their digests, and repeated rows
    are leaves of their own. Returns the id column, ``leaf``, ``subroot`` (of
    the source's tree), ``root``, ``proof_sha256`` (digest of all siblings on
    the way up), ``folded_root`` (from the changed leaf and its siblings) and
    ``verified`` (whether that is the root). An empty table gives an empty
    result. A block holds the largest power of ``run`` up to ``block`` leaves.
    """
    size = run
    while size * run <= block:
        size *= run
    order = [F.col("source").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("leaf").asc(), F.col("changed").asc()]
    # Kept before sorting, so that texts are read and hashed once and only digests travel.
    leaves = cut_lineage(rows.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(leaf_col).alias("leaf"), F.col(changed_col).alias("changed")))
    ranked = rank_sorted(leaves, order, "rank")
    sources = ranked.groupBy("source").agg(F.min("rank").alias("start"), F.count("*").alias("total"))
    sources = cut_lineage(rank_sorted(sources, order[:1], "tree").withColumnRenamed("source", "of"))
    count, largest = sources.agg(F.count("*"), F.coalesce(F.max("total"), F.lit(0))).first()
    placed = ranked.join(sources, F.col("source").eqNullSafe(F.col("of"))).select("id", "leaf", "changed", "tree", (F.col("rank") - F.col("start")).alias("place"), "total")

    blocks = cut_lineage(block_roots(placed.withColumnRenamed("leaf", "digest"), size, run))
    upper = paths(blocks, -(-largest // size), size, run)
    subroots = upper.where("place = 0").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(count).cast("long").alias("total"), F.col("root").alias("digest"))
    crown = paths(subroots, count, size, run).select(F.col("place").alias("tree"), F.col("path").alias("rest"), F.col("root").alias("crown"))
    above = upper.join(crown, "tree").select("tree", F.col("place").alias("block"), F.concat("path", "rest").alias("path"), F.col("root").alias("subroot"), F.col("crown").alias("root"))

    def fold_rows(table: pa.Table, above: pa.Table) -> pa.Table:
        table, digests = sorted_nodes(table, "leaf")
        levels, _ = ascend(digests, table["total"][0].as_py(), size, run)
        top = [Slot(sha256(s["left"].encode()), s["left"].encode(), s["right"].encode()) for s in above["path"][0].as_py()]
        proofs, folded = [], []
        for place, changed in enumerate(table["changed"].to_pylist()):
            node, proof = changed.encode(), sha256()
            way = []
            for slots in levels:
                way.append(slots[place])
                place //= run
            for slot in way + top:
                node = slot.fold(node)
                proof.update(slot.left + slot.right)
            proofs.append(proof.hexdigest())
            folded.append(node.decode())
        subroot, root = (above[c][0].as_py() for c in ("subroot", "root"))
        n = len(proofs)
        return pa.table([table["id"], table["leaf"], pa.repeat(subroot, n), pa.repeat(root, n), pa.array(proofs), pa.array(folded)], names)

    names = [id_col, "leaf", "subroot", "root", "proof_sha256", "folded_root"]
    schema = f"`{id_col}` {leaves.schema['id'].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    groups = placed.withColumn("block", F.floor(F.col("place") / size)).groupBy("tree", "block")
    folded = groups.cogroup(above.groupBy("tree", "block")).applyInArrow(fold_rows, schema)
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
