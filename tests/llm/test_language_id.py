from __future__ import annotations

import numpy as np

from ratewise.llm import language_id as lid


def test_held_out_accuracy(docs):
    held_out = lid.checksum("doc_id", 5) == 0
    found = lid.identify(docs.where(held_out), lid.train(docs.where(~held_out))).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) >= 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows(odd_docs, docs, no_docs):
    model = lid.train(docs)
    found = {r.doc_id: r for r in lid.identify(odd_docs, model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 3, 11)] == ["und"] * 5 and found[0].score == 0
    assert found[9].lang_pred in model.languages
    assert lid.identify(no_docs, model).count() == 0
    assert {r.lang_pred for r in lid.identify(odd_docs, lid.train(no_docs)).collect()} == {"und"}


def test_signs_are_no_letters(spark, docs):
    signs = spark.createDataFrame([(1, "½ ² ①"), (2, "_ 7 ½ é")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in lid.identify(signs, lid.train(docs)).orderBy("doc_id").collect()] == [True, False]


def test_code_lengths_are_those_of_a_distribution():
    codes, n = np.unique(np.concatenate([c for c, _ in lid.contexts(["the cat that sat there", "a cat, a hat"])]), return_counts=True)
    levels = lid.grown(codes, n)
    known = np.unique(codes // lid.SIZE)
    for context in [*known, 0, 77, 5 * lid.SIZE + 9, *(known % lid.SIZE**2 + 99 * lid.SIZE**2)]:
        after = context * lid.SIZE + np.arange(lid.SIZE)
        assert np.isclose(np.exp2(-lid.code_lengths(levels, after)).sum(), 1)


def brute_force_bits(texts, text):
    """Code length of ``text`` by counting in plain dictionaries."""
    symbols = lambda t: [int(lid.SYMBOLS[b]) for b in b" " * lid.ORDER + t.lower().encode() + b"  "]
    places = lambda s: [i for i in range(lid.ORDER, len(s)) if s[i] or s[i - 1]]
    after = {}
    for s in map(symbols, texts):
        for i in places(s):
            for k in range(lid.ORDER + 1):
                found = after.setdefault(tuple(s[i - k : i]), {})
                found[s[i]] = found.get(s[i], 0) + 1

    def chance(context, byte):
        shorter = (lambda b: chance(context[1:], b)) if context else (lambda b: 1 / lid.SIZE)
        seen = after.get(context)
        if not seen:
            return shorter(byte)
        total, escape = sum(seen.values()), len(seen) / (sum(seen.values()) + len(seen))
        if byte in seen:
            return seen[byte] / total * (1 - escape)
        return escape * shorter(byte) / (1 - sum(map(shorter, seen)))

    s = symbols(text)
    return -sum(np.log2(chance(tuple(s[i - lid.ORDER : i]), s[i])) for i in places(s))


def test_costs_equal_brute_force(spark):
    # Made-up texts of two made-up languages.
    texts = {"aa": ["the cat sat", "that  hat!"], "bb": ["él está aquí", "la casa"]}
    rows = [(lang, t) for lang, own in texts.items() for t in own]
    model = lid.train(spark.createDataFrame(rows, "lang string, text string"))
    assert model.languages == ["aa", "bb"]
    asked = ["the casa", "", "zz 漢 the", "está"]
    expected = [[brute_force_bits(own, t) if t else 0 for own in texts.values()] for t in asked]
    assert np.allclose(model.cost(asked)[0], expected, rtol=1e-4)


def test_long_texts_cost_the_same_in_slices(monkeypatch):
    text = "the of and " * 50
    whole = np.concatenate([c for c, _ in lid.contexts([text, None, "a"])])
    monkeypatch.setattr(lid, "SLICE", 64)
    assert np.array_equal(whole, np.concatenate([c for c, _ in lid.contexts([text, None, "a"])]))
