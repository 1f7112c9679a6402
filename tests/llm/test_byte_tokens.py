from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratewise.llm import byte_tokens, jobs
from ratewise.llm.lexicon import Lexicon, automaton, compiled

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_files = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizer files")


@pytest.fixture(scope="module")
def file():
    return os.path.join(FOLDER, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(file):
    return Tokenizer.from_file(file)


def lexicon(folder, ids):
    path = folder / "words"
    path.write_bytes(compiled(ids) + b"\n")
    return Lexicon(str(path))


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.binary(min_size=1, max_size=5), st.lists(st.integers(0, 9), max_size=3), max_size=30), st.lists(st.binary(max_size=6)))
def test_lexicon_equals_a_dictionary(tmp_path_factory, ids, others):
    found = lexicon(tmp_path_factory.mktemp("lexicon"), ids)
    words = [*ids, *others]
    for word, place in zip(words, found.find(words)):
        assert (place >= 0) == (word in ids)
        assert place < 0 or found.ids_at(place).tolist() == ids[word]


def test_common_ends_are_shared():
    arcs, _ = automaton(sorted(a + b for a in (b"r", b"s", b"t") for b in (b"est", b"ested", b"esting")))
    assert len(arcs) == 3 + 3 + 2 + 3  # r, s, t; est; ed; ing


@needs_files
def test_ids_equal_the_library(spark, odd_docs, docs, file, tokenizer):
    for df in (odd_docs, docs):
        texts = {r.doc_id: r.text or "" for r in df.collect()}
        found = byte_tokens.encode_bytes(df, file, words=500).collect()
        assert len(found) == df.count()
        for r in found:
            ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
            assert np.frombuffer(r.ids, "<u4").tolist() == ids
            assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)


ODD = st.sampled_from([" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "a", "B", "'s", "'", "½", "7", "é", "漢", "😀", ".", "<|endoftext|>", "<|", "\x00"])


@needs_files
@settings(max_examples=300, deadline=None)
@given(st.lists(ODD, max_size=12).map("".join))
def test_unusual_texts_equal_the_library(tmp_path_factory, file, tokenizer, text):
    table = byte_tokens.byte_tokenizer(file)
    found = table.encode([text], lexicon(tmp_path_factory.mktemp("lexicon"), {b" a": table.merge(" a")}))
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(found[0], "<u4").tolist() == ids
    assert table.decode(ids) == tokenizer.decode(ids, skip_special_tokens=False) == text


@needs_files
def test_broken_characters_decode_like_the_library(file, tokenizer):
    for ids in ([162], [162, 95], [226, 64, 162]):
        assert byte_tokens.byte_tokenizer(file).decode(ids) == tokenizer.decode(ids, skip_special_tokens=False)


@needs_files
def test_document_digests_and_empty_table(spark, small_dir, no_docs, file, tokenizer):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in jobs.document_byte_tokens(spark, small_dir).collect():
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == sha256(texts[r.doc_id].encode()).hexdigest()
    assert byte_tokens.encode_bytes(no_docs, file).count() == 0


@needs_files
def test_recurring_chunks_are_merged_once(file, tmp_path, monkeypatch):
    found, empty, texts = byte_tokens.ByteTokenizer(file), lexicon(tmp_path, {}), ["some words, again some words"]
    first = found.encode(texts, empty)
    monkeypatch.setattr(found, "merge", lambda word: pytest.fail(f"merged again: {word}"))
    assert found.encode(texts, empty) == first
