"""Near duplicates by an exact Jaccard join over word shingles.

Shingles are put in one order, rare ones first. Texts whose sets are similar
enough share a shingle among the first few of each set (its prefix). Texts with
equal sets are one class, and classes of equal size with equal prefixes are one
group; groups that share a prefix shingle are paired, pairs of groups are
expanded to their classes, and the classes' whole sets are compared.

A shingle that many groups share isn't expanded into all their pairs: each
group is paired with the smallest one first, and only classes that are still in
different components are then compared with one another, block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm import hashing
from ratewise.operators.components import components
from ratewise.llm.tokens import parts
from ratewise.session import cut_lineage

COMMON = 1 << 20
FEW = 6
SKETCH = 1024
BLOCK = 4000  # classes of a run that are compared with as many others in one task


def distinct_shingles(text: str | None, size: int) -> np.ndarray:
    return np.unique(hashing.shingles(hashing.words(text), size))


def slots(shingles: np.ndarray) -> np.ndarray:
    """The upper half of each hash, by which shingles are counted; those that share it share a count."""
    return (shingles >> np.uint64(32)).astype(np.uint32)


def common_shingles(docs: DataFrame, text_col: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the shingles met in most texts, with their counts over all texts.

    They only order the shingles: any order gives the same links, and a better
    one gives fewer pairs to compare. Copies within a few megabytes count once.
    """
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                found = slots(np.concatenate([distinct_shingles(t, size) for t in dict.fromkeys(part.column(0).to_pylist())]))
                keys, n = hashing.totals(found, np.ones(len(found), np.int64))
                rows = list(hashing.dealt(keys, buckets, n.astype(np.uint32)))
                yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in rows], pa.int32()), *(pa.array([x[i] for _, x in rows], pa.binary()) for i in (0, 1))], ["bucket", "keys", "n"])

    def often(table: pa.Table) -> pa.Table:
        keys, n = hashing.totals(hashing.unpacked(table.column("keys"), np.uint32), hashing.unpacked(table.column("n"), np.uint32).astype(np.int64))
        return pa.table({"key": keys[n > 2].astype(np.int64), "n": n[n > 2]})

    found = docs.select(text_col).mapInArrow(deal, "bucket int, keys binary, n binary").groupBy("bucket").applyInArrow(often, "key long, n long")
    table = found.orderBy(F.desc("n"), "key").limit(COMMON).toArrow()
    keys, n = table.column("key").to_numpy().astype(np.uint32), table.column("n").to_numpy()
    order = np.argsort(keys)
    return keys[order], n[order]


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit digest of a whole set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def wide_sketch(shingles: np.ndarray) -> bytes:
    """A parity sketch of a large set, with two bits and more for each shingle; none for a small one."""
    if len(shingles) < SKETCH:
        return b""
    bits = 2 << len(shingles).bit_length()
    return np.packbits((np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)).tobytes()


def wide_sketches_allow(x: bytes, y: bytes, total: int, percent: int) -> bool:
    """As ``sketches_allow``; the wider sketch is folded to the size of the other."""
    if not x or not y:
        return True
    x, y = sorted((np.frombuffer(s, np.uint64) for s in (x, y)), key=len)
    apart = np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)))).sum(dtype=np.int64)
    return bool(apart * (100 + percent) <= total * (100 - percent))


def signatures(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """Of every row: id, hash of the text, ``n`` (set size), ``key`` of the set, its prefix and parity sketches."""
    shared = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, text_col, size))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, count = shared.value
        for batch in batches:
            for part in parts(batch):
                rows = []
                for text in part.column(1).to_pylist():
                    found = distinct_shingles(text, size)
                    n = len(found)
                    first = n - (n * percent + 99) // 100 + 1 if n else 0
                    rank = np.zeros(n, np.int64)
                    if n and len(common):
                        slot = slots(found)
                        at = np.minimum(np.searchsorted(common, slot), len(common) - 1)
                        rank = np.where(common[at] == slot, count[at], 0)
                    prefix = found[np.argsort(rank, kind="stable")[:first]]
                    sketch = np.packbits((np.bincount((found % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH) & 1).astype(np.uint8))
                    rows.append((n, set_key(found), set_key(np.r_[np.uint64(n), prefix]), prefix.tobytes(), sketch.tobytes(), wide_sketch(found)))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), *columns], ["id", "text", "n", "key", "team", "prefix", "sketch", "wide"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col, F.xxhash64(text_col).alias("_text")).mapInArrow(sign, f"id {kind}, text long, n long, key long, team long, prefix binary, sketch binary, wide binary")


def shared_prefixes(teams: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups that share a prefix shingle; for shingles of many groups also the groups, by ``run``."""
    buckets = 2 * int(teams.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, 5000):
                shingles = hashing.unpacked(part.column(2), np.uint64)
                times = np.array([len(x) // 8 for x in part.column(2).to_pylist()])
                team, n = (np.repeat(part.column(i).to_numpy(), times) for i in (0, 1))
                rows = list(hashing.dealt(shingles, buckets, team, n))
                yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in rows], pa.int32()), *(pa.array([x[i] for _, x in rows], pa.binary()) for i in range(3))], ["bucket", "shingles", "teams", "sizes"])

    def pair(table: pa.Table) -> pa.Table:
        shingles = hashing.unpacked(table.column("shingles"), np.uint64)
        team, n = (hashing.unpacked(table.column(c), np.int64) for c in ("teams", "sizes"))
        order = np.lexsort((team, n, shingles))
        shingles, team, n = shingles[order], team[order], n[order]
        new = np.r_[True, shingles[1:] != shingles[:-1]] if len(shingles) else np.zeros(0, bool)
        start = np.flatnonzero(new)
        length = np.diff(np.r_[start, len(shingles)])
        run = np.cumsum(new) - 1
        at, few = np.arange(len(shingles)), length[run] <= FEW
        a, b, meeting = [], [], shingles.copy()
        for step in range(1, FEW):  # all pairs of a few groups
            left = at[few & (at - step >= start[run])]
            a.append(left - step)
            b.append(left)
        # Of many groups, each with the first that isn't too small for it.
        for i in np.flatnonzero(length > FEW):
            own = at[start[i] : start[i] + length[i]]
            meeting[own] = np.uint64(set_key(team[own]) % 2**64)  # the same groups meet in all shingles of a common line
            a.append(own[np.searchsorted(n[own], -(-n[own] * percent // 100))])
            b.append(own)
        a, b = (np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for x in (a, b))
        fits = (n[a] * 100 >= n[b] * percent) & (a != b)
        pairs = np.unique(np.column_stack([team[a[fits]], team[b[fits]]]), axis=0).reshape(-1, 2)
        many = np.flatnonzero(~few)
        return pa.table(
            {
                "a": np.r_[pairs[:, 0], team[many]],
                "b": pa.array(np.r_[pairs[:, 1], team[many]], mask=np.arange(len(pairs) + len(many)) >= len(pairs)),
                "run": pa.array(np.r_[pairs[:, 0], meeting[many].view(np.int64)], mask=np.arange(len(pairs) + len(many)) < len(pairs)),
            }
        )

    dealt = teams.select("team", "n", "prefix").mapInArrow(deal, "bucket int, shingles binary, teams binary, sizes binary")
    return dealt.groupBy("bucket").applyInArrow(pair, "a long, b long, run long")


def sketches_allow(n: np.ndarray, m: np.ndarray, x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """False where sizes or sketches prove that two sets aren't similar enough.

    Sketches differ in no more bits than the sets do in shingles.
    """
    apart = np.bitwise_count(x ^ y).sum(-1, dtype=np.int64)
    return (apart * (100 + percent) <= (n + m) * (100 - percent)) & (np.minimum(n, m) * 100 >= np.maximum(n, m) * percent)


def sketch_rows(column: pa.Array) -> np.ndarray:
    return hashing.unpacked(column, np.uint64).reshape(-1, SKETCH // 64)


def similar(docs: DataFrame, text_col: str, classes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of classes whose whole sets are similar enough."""
    sides = [classes.select(F.col("key").alias(c), F.col("n").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}"), F.col("wide").alias(f"wide_{c}")) for c in "ab"]

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                n, m = batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy()
                ok = sketches_allow(n, m, sketch_rows(batch.column("sketch_a")), sketch_rows(batch.column("sketch_b")), percent)
                for i in np.flatnonzero(ok):
                    ok[i] = wide_sketches_allow(batch.column("wide_a")[i].as_py(), batch.column("wide_b")[i].as_py(), int(n[i] + m[i]), percent)
                yield batch.select(["a", "b"]).filter(pa.array(ok))

    pairs = cut_lineage(pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().join(sides[0], "a").join(sides[1], "b").mapInArrow(near, "a long, b long"))
    paired = classes.join(pairs.select("a").union(pairs.select("b")).toDF("key"), "key", "left_semi")
    asked = docs.sparkSession.sparkContext.broadcast(hashing.KeyFilter(paired, "text"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The whole sets of the classes asked for, of one text each and once for each task."""
        seen: set[int] = set()
        for batch in batches:
            for part in parts(batch):
                texts = part.column(1).to_numpy()
                new = [i for i in np.flatnonzero(asked.value.may_hold(texts)) if texts[i] not in seen and not seen.add(texts[i])]
                found = [distinct_shingles(t, size) for t in part.column(0).take(pa.array(new, pa.int64())).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array([set_key(x) for x in found], pa.int64()), pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))], ["key", "shingles"])

    whole = docs.select(text_col, F.xxhash64(text_col).alias("_text")).mapInArrow(sets, "key long, shingles array<long>").groupBy("key").agg(F.first("shingles").alias("shingles"))
    whole = cut_lineage(whole)
    asked.destroy()

    # Compared row by row in the JVM: whole sets of many pairs at a time would fill a Python worker.
    sides = [whole.select(F.col("key").alias(c), F.col("shingles").alias(f"shingles_{c}")) for c in "ab"]
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return pairs.join(sides[0], "a").join(sides[1], "b").where(both * 100 >= (F.size("shingles_a") + F.size("shingles_b") - both) * percent).select("a", "b")


def in_blocks(runs: DataFrame) -> DataFrame:
    """``runs`` with ``block`` and ``cell``; any two classes of one run and different components share a cell.

    A cell holds two blocks of about ``BLOCK`` classes at most. The largest
    component of a run is dealt to blocks of its own, which meet the others'
    blocks but not each other, so a run of linked classes with a few strangers
    stays linear. A run that is all one component goes.
    """
    parts = (
        runs.groupBy("run", "root").count().groupBy("run").agg(F.max_by("root", "count").alias("main"), F.max("count").alias("most"), F.sum("count").alias("all"))
        .where(F.col("all") > BLOCK)
        .select("run", "main", F.ceil(F.col("most") / BLOCK).alias("first"), F.ceil(F.col("all") / BLOCK + 1).alias("blocks"), (F.col("all") == F.col("most")).alias("linked"))
    )
    # Broadcast: only runs of over BLOCK classes are in it, so it has one row for each BLOCK input rows at most.
    dealt = runs.join(F.broadcast(parts), "run", "left").where("linked is null or not linked")
    in_main, hashed = F.col("root") == F.col("main"), F.xxhash64("key")
    block = F.when(in_main, F.pmod(hashed, F.col("first"))).otherwise(F.col("first") + F.pmod(hashed, F.col("blocks") - F.col("first")))
    dealt = dealt.withColumn("block", F.coalesce(block, F.lit(0)))
    met = F.sequence(F.when(in_main, F.col("first")).otherwise(F.lit(0)), F.col("blocks") - 1)
    cells = F.transform(met, lambda other: F.least("block", other) * F.col("blocks") + F.greatest("block", other))
    return dealt.select("run", "key", "n", "sketch", "root", "block", F.explode(F.coalesce(cells, F.array(F.lit(0).cast("long")))).alias("cell"))


def unlinked_pairs(runs: DataFrame, percent: int, every: bool = True) -> DataFrame:
    """Pairs of classes in one run and different components that their sketches allow.

    Unless ``every`` pair is asked for, a class meets only the nearest one of
    each component, and the two components then count as one. So a cell gives
    fewer pairs than it has classes, however many of them are alike.
    """

    def pair(table: pa.Table) -> pa.Table:
        n, key, root, block = (table.column(c).to_numpy() for c in ("n", "key", "root", "block"))
        order = np.lexsort((key, n))
        n, key, block, sketch = n[order], key[order], block[order], sketch_rows(table.column("sketch"))[order]
        root, members = np.unique(root[order], return_inverse=True, return_counts=True)[1:]
        one_block = (block == block[0]).all()
        a, b = [key[:0]], [key[:0]]
        if len(members) > 1:
            # Small components choose first: what is nearest to them is a link, if anything is.
            for i in range(len(n)) if every else np.argsort(members[root], kind="stable"):
                first = i + 1 if every else np.searchsorted(n, -(-n[i] * percent // 100))
                last = np.searchsorted(n, n[i] * 100 // percent, side="right")
                others = np.flatnonzero((root[first:last] != root[i]) & (one_block | (block[first:last] != block[i]))) + first
                others = others[sketches_allow(n[i], n[others], sketch[i], sketch[others], percent)]
                if len(others) and not every:
                    others = others[np.argsort(np.bitwise_count(sketch[i] ^ sketch[others]).sum(-1), kind="stable")]
                    joined, nearest = np.unique(root[others], return_index=True)
                    others = others[nearest]
                    root[np.isin(root, joined)] = root[i]
                a.append(np.full(len(others), key[i]))
                b.append(key[others])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return in_blocks(runs).groupBy("run", "cell").applyInArrow(pair, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Components of texts whose sets of ``size``-word shingles are similar.

    Two texts link when their sets' intersection is at least ``percent``
    hundredths of the union. Returns one row for each input row: the id column,
    ``n_shingles`` and ``component_id``, the smallest id that links reach from
    it. A text of fewer words has them all as its one shingle; null texts and
    texts without words have none, link with nothing and keep their own id.
    Sets and shingles are told apart by 64-bit hashes.
    """
    signed = cut_lineage(signatures(docs, id_col, text_col, size, percent))
    classes = cut_lineage(signed.where("n > 0").groupBy("key").agg(F.min("text").alias("text"), *(F.first(c).alias(c) for c in ("n", "team", "prefix", "sketch", "wide"))))
    teams = classes.groupBy("team").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"), F.count("*").alias("members"), F.min("key").alias("lead"))
    met = cut_lineage(shared_prefixes(teams, percent))
    members = classes.select("team", "key")
    across = (
        met.where("b is not null").select("a", "b").distinct()
        .join(members.toDF("a", "key_a"), "a").join(members.toDF("b", "key_b"), "b").select(F.col("key_a").alias("a"), F.col("key_b").alias("b"))
    )
    within = teams.where("members > 1").join(members, "team").select(F.col("lead").alias("a"), F.col("key").alias("b"))
    links = cut_lineage(similar(docs, text_col, classes, across.union(within), size, percent))
    roots = components(links)

    # Groups that meet in one common shingle, and the members of each group of several classes.
    runs = met.where("b is null").select("run", F.col("a").alias("team")).union(teams.where("members > 2").select(F.col("team").alias("run"), "team"))
    runs = runs.distinct().join(classes.select("team", "key", "n", "sketch"), "team")
    # Most pairs that sketches allow are links, so a few of them join the components; every pair that is left follows.
    for every in (False, False, True):
        rooted = runs.join(roots, "key", "left").select("run", "key", "n", "sketch", F.coalesce("root", "key").alias("root"))
        rest = cut_lineage(unlinked_pairs(rooted, percent, every).distinct())
        if rest.isEmpty():
            break
        roots = components(roots.toDF("a", "b").union(similar(docs, text_col, classes, rest, size, percent)))

    placed = signed.select("id", "n", F.when(F.col("n") > 0, F.col("key")).alias("key")).join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    least = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    return placed.join(least, "root", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the smallest id of each component of ``near_duplicates``; rows of one id stay or go together."""
    kept = near_duplicates(docs, size, percent, id_col, text_col).where(F.col(id_col).eqNullSafe(F.col("component_id")))
    return docs.withColumn("_row", F.xxhash64(id_col)).join(kept.select(F.xxhash64(id_col).alias("_row")), "_row", "left_semi").drop("_row")
