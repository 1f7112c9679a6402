from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ratewise.llm.vector_search import top_k


def brute_force(rows, k):
    whole = [(r.vec_id, [math.floor(1024 * x) for x in r.embedding]) for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    out = []
    for q, a in whole:
        if q % 10 == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q)[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("wave", [7, 20_000])
def test_equals_brute_force(spark, small_dir, wave):
    df = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    found = top_k(df, F.col("vec_id") % 10 == 0, 10, 1024, wave=wave).collect()
    assert sorted(map(tuple, found)) == brute_force(df.collect(), 10)


def test_ties_odd_vectors_and_few_rows(spark):
    rows = [(0, [1.0, -2.0]), (1, [1.0, -2.0]), (2, [1.0, -2.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (10, [0.5, 0.0]), (20, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, top_k(df, F.col("vec_id") % 10 == 0, 10, 1024).collect())) == brute_force(df.collect(), 10)
    assert top_k(df.limit(0), F.lit(True), 10, 1024).count() == 0


def test_large_ids_come_back_whole(spark):
    rows = [(2**63 - 1 - i, [float(i % 3), 1.0]) for i in range(40)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, top_k(df, F.col("vec_id") % 10 == 0, 10, 1024).collect())) == brute_force(df.collect(), 10)
