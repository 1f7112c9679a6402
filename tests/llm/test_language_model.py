from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.llm import language_model as lm


def tokens(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), None]


@pytest.mark.parametrize("chunk", [7, lm.CHUNK])
def test_unigram_scores_equal_brute_force(odd_docs, docs, chunk, monkeypatch):
    monkeypatch.setattr(lm, "CHUNK", chunk)
    for df in (odd_docs, docs):
        rows = df.collect()
        counts = Counter(t for r in rows if r.doc_id % 7 != 2 for t in tokens(r.text))
        total = sum(counts.values())
        texts = {r.doc_id: tokens(r.text) for r in rows}
        found = lm.score_texts(df, F.col("doc_id") % 7 != 2).collect()
        assert len(found) == len(rows)
        for r in found:
            own = texts[r.doc_id]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
            assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own), rel_tol=1e-9)


def test_pair_scores_equal_a_dictionary_model_but_for_filter_errors(docs):
    rows = docs.collect()
    learnt = [[None, *tokens(r.text)] for r in rows if r.doc_id % 7 != 2]
    words = Counter(t for own in learnt for t in own[1:])
    pairs = Counter(p for own in learnt for p in zip(own, own[1:]))
    floor = lambda n: 2 ** (n.bit_length() - 1) if n else 0
    mass = sum(map(floor, words.values())) + len(words) + 1

    def chance(v, w):
        share = lm.PAIR_SHARE if words[v] else 0
        return share * floor(pairs[v, w]) / max(words[v], 1) + (1 - share) * (floor(words[w]) + 1) / mass

    # Of any word's followers the probabilities sum to 1 at most, and to 1 where no count was rounded.
    for v in [None, *list(words)[:40], "never seen"]:
        total = sum(chance(v, w) for w in words) + chance(v, "another unseen word")
        assert total < 1 + 1e-9
        if all(n == floor(n) for (a, _), n in pairs.items() if a == v):
            assert math.isclose(total, 1)

    found = {r.doc_id: r for r in lm.score_texts(docs, F.col("doc_id") % 7 != 2).collect()}
    apart = []
    for r in rows:
        own = [None, *tokens(r.text)]
        exact = sum(math.log10(chance(v, w)) for v, w in zip(own, own[1:]))
        assert found[r.doc_id].score > exact - 1e-6  # errors only raise counts
        apart.append((found[r.doc_id].score - exact, len(own) - 1))
    assert sum(a for a, _ in apart) < 0.02 * sum(n for _, n in apart)


def test_pair_model_beats_the_unigram_model_on_held_out_text(docs):
    sums = lm.score_texts(docs, F.col("doc_id") % 7 != 2).where("doc_id % 7 = 2").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[1] < sums[0] < 0


def test_the_filter_returns_levels_and_has_no_false_misses():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 3000).astype(np.uint64)
    counts = np.random.default_rng(2).integers(1, 1000, 3000)
    bits = lm.segment(keys, lm.levels_of(counts))
    assert (lm.levels_in(bits, keys) >= lm.levels_of(counts)).all()
    assert (lm.levels_in(bits, keys + np.uint64(1)) == 0).mean() > 0.9


def test_segments_grow_with_their_entries():
    for n in (1_000, 100_000):
        keys = np.random.default_rng(n).integers(0, 1 << 63, n).astype(np.uint64)
        bits = lm.segment(keys, np.ones(n, np.int64))
        assert (lm.levels_in(bits, keys) > 0).all()
        assert (lm.levels_in(bits, keys + np.uint64(1)) == 0).mean() > 0.9


def test_pairs_seen_once_count(spark):
    # Made-up texts: both held-out ones have the same words, only the first has a pair that training has.
    rows = [(0, "one two three four"), (1, "five six seven eight"), (2, "one two"), (3, "one six")]
    found = {r.doc_id: r.score for r in lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 2).collect()}
    assert found[2] > found[3] + 0.1


def test_nothing_to_learn_from_and_empty_table(odd_docs, no_docs):
    found = lm.score_texts(odd_docs, F.lit(False)).collect()
    assert len(found) == odd_docs.count() and all(r.n_known == 0 and r.base_score == 0 for r in found)
    assert lm.score_texts(no_docs, F.lit(True)).count() == 0
