from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ratewise.llm import tokens

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizer files")


def test_pieces_equal_the_library(odd_docs, docs):
    file = os.path.join(FOLDER, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    for df in (odd_docs, docs):
        texts = {r.doc_id: r.text or "" for r in df.collect()}
        found = tokens.encode_pieces(df, file).collect()
        assert len(found) == df.count()
        for r in found:
            assert r.ids == model.encode(texts[r.doc_id], add_eos=True)
            assert r.decoded == model.decode(r.ids)


def test_words_equal_the_library(odd_docs, docs):
    file = os.path.join(FOLDER, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    for df in (odd_docs, docs):
        texts = {r.doc_id: r.text or "" for r in df.collect()}
        for r in tokens.encode_words(df, file).collect():
            assert np.frombuffer(r.ids, "<u4").tolist() == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["<|endoftext|>", "don't we'll", "İΣΑΣ é", "a\x1cb\x85c\xa0d", "😀\x00"])
def test_unusual_characters(text):
    table = tokens.WordTable(os.path.join(FOLDER, "word_bpe_49k.json"))
    assert np.frombuffer(table.encode(text), "<u4").tolist() == table.tokenizer.encode(text, add_special_tokens=False).ids


def test_a_full_table_starts_anew(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CHUNKS", 2)
    table = tokens.WordTable(os.path.join(FOLDER, "word_bpe_49k.json"))
    assert [table.encode(t) for t in ("a b c", "d e", "a b c")][0] == table.encode("a b c")
    assert len(table.ids) <= 5


def test_empty_table(no_docs):
    assert tokens.encode_pieces(no_docs, os.path.join(FOLDER, "piece_bpe_32k.model")).count() == 0
