from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from ratewise.llm import substring_dedup as sd
from ratewise.llm.suffix_array import suffix_array


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out.append((bytes(np.frombuffer(d, np.uint8)[~gone[:-1]]), len(d), int(gone.sum()), spans))
    return out


def check(df, length):
    rows = df.select("doc_id", "text").collect()
    want = sorted((r.doc_id, *x) for r, x in zip(rows, brute_force([r.text for r in rows], length)))
    found = sd.remove_repeats(df, length).select("doc_id", "kept", "n_bytes", "n_removed", "n_spans").collect()
    found = sorted((r[0], bytes(r[1]), *r[2:]) for r in found)
    assert [x[0] for x in found] == [x[0] for x in want]
    assert [x[0] for x, y in zip(found, want) if x != y] == []


def test_stored_documents_match_brute_force(docs, odd_docs):
    check(docs, 200)
    check(odd_docs, 200)


@pytest.mark.parametrize("frequent", [3, 2000])
def test_made_up_passages(spark, frequent, monkeypatch):
    # Made-up letters: passages around the limit, runs of one letter, a period, copies and shared lines.
    monkeypatch.setattr(sd, "FREQUENT", frequent)
    monkeypatch.setattr(sd, "BLOCK", 3000)
    rng = random.Random(3)
    some = lambda n: "".join(rng.choices("abcdé \n", k=n))
    shared = [some(n) for n in (150, 190, 199, 200, 201, 260, 500)]
    texts = [some(rng.randrange(300)) + rng.choice(shared) + some(rng.randrange(300)) + rng.choice(shared) for _ in range(60)]
    texts += ["a" * 199, "b" * 201, "c" * 700, "xyz" * 150, texts[0], texts[0], "q" + "c" * 230 + some(40), None, ""]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 200)


def test_lines_repeated_a_different_number_of_times(spark):
    # Made-up letters: a line that follows itself closely in one text and less often in the other.
    rng = random.Random(5)
    some = lambda n: "".join(rng.choices("abcdefgh", k=n))
    texts = []
    for n in range(64, 138, 3):
        line = some(n)
        texts += [line * 4, some(30) + line * (2 if n > 99 else 3) + some(40), some(9) + line + some(150)]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 200)


@pytest.mark.parametrize("frequent", [3, 2000])
def test_texts_that_begin_with_rules(spark, frequent, monkeypatch):
    # Made-up texts: lines of one sign, some longer than the limit by a few bytes.
    monkeypatch.setattr(sd, "FREQUENT", frequent)
    texts = ["=" * 201, "abc " + "=" * 2500, "=" * 230 + " one two", "unrelated words " * 3, "-" * 199 + "=" * 203, " " * 204 + "x"]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 200)


@pytest.mark.parametrize("frequent", [False, True])
def test_bytes_of_a_passage_are_sent_once(frequent):
    # Made-up letters: one passage in many texts that differ around it.
    class Every:
        def __init__(self, hit):
            self.hit = hit

        def may_hold(self, keys):
            return np.full(len(keys), self.hit)

    rng = random.Random(7)
    some = lambda n: bytes(rng.choices(b"abcdefgh", k=n))
    passage = some(3000)

    def sent(n):
        batches = list(sd.sent_surroundings(((i, some(9) + passage + some(9)) for i in range(n)), Every(True), Every(frequent), 8, 200))
        return sum(len(x) for b in batches for x in b.column("data").to_pylist())

    assert sent(100) < 30 * sent(1)


def test_long_texts_are_anchored_alike_in_slices(monkeypatch):
    data = bytes(random.Random(1).choices(b"abc", k=5000))
    whole = [set(x[2].tolist()) for x in sd.anchored([(1, data), (2, data[:300]), (3, data[7:])], 200)]
    monkeypatch.setattr(sd, "SLICE", 1024)
    sliced = {x[0]: set(x[2].tolist()) for x in sd.anchored([(1, data), (2, data[:300]), (3, data[7:])], 200)}
    assert whole == [sliced[1], sliced[2], sliced[3]]
    assert whole[2] <= {p - 7 for p in whole[0]}


@pytest.mark.parametrize(("size", "letters"), [(0, 1), (1, 1), (2, 1), (50, 2), (300, 1), (300, 3), (1000, 256)])
def test_suffix_array_matches_sorting(size, letters):
    data = np.random.default_rng(size).integers(0, letters, size).astype(np.uint8)
    assert suffix_array(data, size).tolist() == sorted(range(size), key=lambda i: data.tobytes()[i:])


def test_empty_table(no_docs):
    assert sd.remove_repeats(no_docs).count() == 0
