from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ratewise.llm import merkle


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def tree(nodes: list[str], run: int) -> tuple[str, list[str]]:
    """Root of a tree and, for each leaf, its siblings joined level by level."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + run] for i in range(0, len(nodes), run)]
        for leaf, place in enumerate(at):
            proofs[leaf] += "".join(n for i, n in enumerate(runs[place // run]) if i != place % run)
        at = [a // run for a in at]
        nodes = [digest(*r) for r in runs]
    return nodes[0], proofs


def plain_manifest(rows: list, run: int) -> dict:
    """id -> leaf, subroot, root, proof: whole trees in memory."""
    rows = sorted(rows, key=lambda r: (r.source is not None, (r.source or "").encode(), r.id))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r.source)]
    trees = [tree([r.leaf for r in g], run) for g in groups]
    root, tops = tree([t[0] for t in trees], run)
    return {r.id: (r.leaf, sub, root, digest(p + top)) for g, (sub, proofs), top in zip(groups, trees, tops) for r, p in zip(g, proofs)}


@pytest.mark.parametrize("run, block, sources", [(3, 9, 5), (3, 6000, 5), (2, 4, 40), (3, 3, 1)])
def test_digests_equal_whole_trees(spark, run, block, sources):
    # Made-up rows: sources of 1 to about 100 rows, one of them null.
    source = F.when(F.col("id") % 7 < 4, "hot").otherwise(F.concat(F.lit("é"), (F.col("id") * F.col("id") % sources).cast("string")))
    rows = spark.range(150).withColumn("source", F.when(F.col("id") % 11 > 0, source))
    rows = rows.withColumn("leaf", merkle.row_digest("id", "source")).withColumn("changed", F.when(F.col("id") % 2 == 0, merkle.row_digest("id")).otherwise(F.col("leaf")))
    expected = plain_manifest(rows.collect(), run)
    found = merkle.prove(rows, "id", "source", "leaf", "changed", run, block).collect()
    assert {r.id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == expected
    assert all(r.verified == (r.id % 2 == 1) for r in found)


def test_a_folded_change_gives_the_root_of_the_changed_rows(spark):
    rows = spark.range(30).select("id", (F.col("id") % 3).cast("string").alias("source"), merkle.row_digest("id").alias("leaf"))
    changed = rows.withColumn("leaf", F.when(F.col("id") == 13, merkle.row_digest(F.lit("x"))).otherwise(F.col("leaf")))
    both = rows.withColumn("changed", F.when(F.col("id") == 13, merkle.row_digest(F.lit("x"))).otherwise(F.col("leaf")))
    folded = merkle.prove(both, "id", "source", "leaf", "changed", 3, 3).where("id = 13").first()
    assert folded.folded_root == merkle.prove(changed.withColumn("changed", F.col("leaf")), "id", "source", "leaf", "changed").first().root


def test_leaves_write_lengths_in_bytes_and_nulls(spark):
    row = spark.sql("SELECT 12L AS a, 'né' AS b, CAST(null AS string) AS c, '' AS d").select(merkle.row_digest("a", "b", "c", "d")).first()
    assert row[0] == digest("2:12", "3:né", "-", "0:")


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, None), (1, "a"), (1, "a"), (1, "b")], "id long, source string")
    rows = rows.withColumn("leaf", merkle.row_digest("id", "source")).withColumn("changed", F.col("leaf"))
    found = merkle.prove(rows, "id", "source", "leaf", "changed").collect()
    assert len(found) == 4 and all(r.verified for r in found)
    assert merkle.prove(rows.limit(0), "id", "source", "leaf", "changed").count() == 0


def test_documents_whose_line_breaks_went_are_found(spark, small_dir):
    from ratewise.llm import jobs

    docs = {r.doc_id: r for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = jobs.document_manifest(spark, small_dir).collect()
    assert {r.doc_id for r in found} == set(docs)
    for r in found:
        d = docs[r.doc_id]
        values = [None if v is None else str(v) for v in (d.doc_id, d.source, d.lang, d.n_chars, d.text)]
        assert r.leaf == digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])
        assert r.verified or "\n" in d.text
    assert 0 < sum(not r.verified for r in found) < len(found)
