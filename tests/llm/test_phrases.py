from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.llm import phrases


def plain_collocations(rows: list, threshold: int, longest: int, percent: int, top: int) -> list[tuple]:
    """All runs of words counted in memory."""
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        of = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            of.update(tuple(words[i : i + s]) for s in range(1, longest + 1) for i in range(len(words) - s + 1))
    out = []
    for lang, of in counts.items():
        n = sum(a for p, a in of.items() if len(p) == 1)
        found = {p: a for p, a in of.items() if a >= threshold and len(p) > 1}
        held = {p[i:j] for p, b in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * b >= percent * found[p[i:j]]}
        scored = []
        for p, a in found.items():
            if p not in held:
                score, k = min((1000 * a * n // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("threshold, longest, percent, top", [(5, 5, 100, 2000), (3, 3, 60, 40), (100, 5, 100, 2000)])
def test_phrases_equal_counts_in_memory(spark, docs, monkeypatch, threshold, longest, percent, top):
    # Made-up rows: nulls, empty texts, a repeated row, runs of blanks, punctuation, one word over and over.
    odd = [(None, None), ("", "en"), ("a a a a a a a a a a", "xx"), ("New York, new  york.\tNEW\tyork\x0bnew york é É", None), ("x" * 3000, "en")]
    df = docs.select("text", "lang").union(spark.createDataFrame(odd * 4, "text string, lang string")).withColumn("phrase", F.lit("clash"))
    found = phrases.collocations(df, threshold=threshold, longest=longest, percent=percent, top=top)
    expected = plain_collocations([(r.text, r.lang) for r in df.collect()], threshold, longest, percent, top)
    assert len(expected) > 5
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_summaries_keep_all_frequent_keys():
    random = np.random.default_rng(3)
    keys = np.concatenate([np.repeat(np.arange(20, dtype=np.uint64), 60), random.integers(100, 10**9, 30_000).astype(np.uint64)])
    random.shuffle(keys)
    summary = phrases.Summary(len(keys) // 50 + 1)
    for part in np.array_split(keys, 40):
        summary.add(*np.unique(part, return_counts=True))
        summary.merge()
        assert len(summary.parts[0][0]) <= summary.capacity
    kept = set(summary.reaching(50).tolist())
    assert set(range(20)) <= kept and summary.taken < 50


def test_runs_with_one_hash_are_counted_apart(monkeypatch):
    monkeypatch.setattr(phrases, "mix", lambda x: x * np.uint64(0))
    found = list(phrases.Runs(["a b. a b. b a"], [None], 2).counted(type("All", (), {"may_hold": lambda self, h: h == 0})()))
    assert sorted(found) == [("und", 0, "", 6), ("und", 1, "a", 3), ("und", 1, "b", 3), ("und", 2, "a b", 2), ("und", 2, "b a", 1)]


def test_scores_of_products_beyond_64_bits_are_exact(spark, monkeypatch):
    n, a, l, r = 3 * 10**14, 10**13 + 7, 3 * 10**13 + 1, 2 * 10**13 + 9
    rows = [("en", 0, "", n), ("en", 1, "a", l), ("en", 1, "b", r), ("en", 2, "a b", a)]
    monkeypatch.setattr(phrases, "run_counts", lambda *_: spark.createDataFrame(rows, "lang string, size long, phrase string, n long"))
    found = phrases.collocations(spark.createDataFrame([], "lang string, text string")).first()
    assert found.score == 1000 * a * n // (l * r)


def test_empty_table(no_docs):
    assert phrases.collocations(no_docs).count() == 0
