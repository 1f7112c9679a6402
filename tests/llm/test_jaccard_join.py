from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ratewise.llm import jaccard_join
from ratewise.operators.components import components


def brute_force(rows, size, percent):
    sets = []
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets.append((r.doc_id, {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()))
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (i, x) in enumerate(sets):
        for j, y in sets[:n]:
            if x and y and min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)) and 100 * len(x & y) >= percent * len(x | y):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return sorted((i, len(x), find(i)) for i, x in sets)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_components_match_brute_force(odd_docs, docs, size, percent):
    for df in (odd_docs, docs):
        found = jaccard_join.near_duplicates(df, size, percent).collect()
        assert sorted(map(tuple, found)) == brute_force(df.collect(), size, percent)


@pytest.mark.parametrize(("few", "block"), [(2, 7), (6, jaccard_join.BLOCK)])
def test_chains_and_a_large_group_of_near_copies(spark, few, block, monkeypatch):
    # Made-up words: one base text changed a little more each time, and unrelated texts with one line in common.
    monkeypatch.setattr(jaccard_join, "FEW", few)
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdef", k=5))
    base, line = [word() for _ in range(120)], [word() for _ in range(12)]
    texts = []
    for i in range(60):
        own = list(base)
        for _ in range(i % 4 + 1):
            own[rng.randrange(120)] = word()
        if i % 10 == 0:
            base = own
        texts.append(" ".join(own))
    texts += [" ".join([*(word() for _ in range(15)), *line]) for _ in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = jaccard_join.near_duplicates(df, 3, 90).collect()
    assert sorted(map(tuple, found)) == brute_force(df.collect(), 3, 90)


def test_blocks_of_a_run_meet_wherever_components_differ(spark, monkeypatch):
    # Made-up classes: run 1 has one large component and a few others, run 2 none above one class, run 3 is all linked.
    monkeypatch.setattr(jaccard_join, "BLOCK", 10)
    rows = [(1, k, 0 if k < 80 else k) for k in range(95)] + [(2, k, k) for k in range(60)] + [(3, k, 0) for k in range(50)] + [(4, k, k // 2) for k in range(6)]
    runs = spark.createDataFrame(rows, "run long, key long, root long").selectExpr("*", "50l n", "cast('' as binary) sketch")
    cells = {}
    for r in jaccard_join.in_blocks(runs).collect():
        cells.setdefault((r.run, r.cell), []).append(r)
    met = {(run, x.key, y.key) for (run, _), found in cells.items() for x in found for y in found if x.root != y.root}
    assert met == {(run, k, j) for run, k, x in rows for other, j, y in rows if run == other and x != y}
    assert max(map(len, cells.values())) < 45
    assert not any(run == 3 for run, _ in cells)


def test_near_copies_are_joined_by_few_pairs(spark, monkeypatch):
    # Made-up words: copies of one text with a few words changed in each, most of them similar to most others.
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdef", k=6))
    base, texts = [word() for _ in range(200)], []
    for _ in range(250):
        own = list(base)
        for at in rng.sample(range(200), 4):
            own[at] = word()
        texts.append(" ".join(own))
    compared, similar = [], jaccard_join.similar

    def counted(docs, text_col, classes, pairs, size, percent):
        compared.append(pairs.count())
        return similar(docs, text_col, classes, pairs, size, percent)

    monkeypatch.setattr(jaccard_join, "similar", counted)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = jaccard_join.near_duplicates(df, 5, 80).collect()
    assert sorted(map(tuple, found)) == brute_force(df.collect(), 5, 80)
    assert sum(compared[1:]) < 4 * len(texts)


def test_shingles_are_counted_over_all_texts(spark):
    df = spark.createDataFrame([(f"own{i} text{i} and a shared line",) for i in range(90)], "text string")
    slots, counts = jaccard_join.common_shingles(df, "text", 3)
    shared = jaccard_join.slots(jaccard_join.distinct_shingles("and a shared line", 3))
    assert dict(zip(slots.tolist(), counts.tolist())) == {int(s): 90 for s in shared}


def test_empty_table(no_docs):
    assert jaccard_join.near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).selectExpr("id a", "id - 1 b").union(spark.createDataFrame([(70, 71), (71, 70), (5, 5)], "a long, b long"))
    assert {r.key: r.root for r in components(links).collect()} == {**{i: 0 for i in range(1, 60)}, 71: 70}


def test_wide_sketches_never_refuse_similar_sets():
    rng = np.random.default_rng(4)
    for n, m in ((1100, 1150), (1500, 1650), (4000, 4300), (2040, 2060)):
        x = rng.integers(0, 1 << 63, m).astype(np.uint64)
        y = np.r_[x[: n - 10], rng.integers(0, 1 << 63, 10).astype(np.uint64)]
        both = len(np.intersect1d(x, y))
        percent = both * 100 // (len(x) + len(y) - both)
        a, b = (jaccard_join.wide_sketch(s) for s in (x, y))
        assert jaccard_join.wide_sketches_allow(a, b, len(x) + len(y), percent)
        other = jaccard_join.wide_sketch(rng.integers(0, 1 << 63, m).astype(np.uint64))
        assert not jaccard_join.wide_sketches_allow(a, other, 2 * m, 90)
