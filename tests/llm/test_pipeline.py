from __future__ import annotations

import pytest

from ratewise.llm import exact_dedup, jaccard_join, language_id

pipeline = pytest.importorskip("corpus_pipeline")


def test_each_stage_keeps_clean_documents_and_columns(spark, odd_docs, docs, small_dir, tmp_path):
    # Made-up rows: the stored documents, a repeated row, null columns, and texts without letters.
    df = docs.union(docs.limit(1)).union(spark.createDataFrame([(None, None, None, None, None), (-1, "12 !!", None, None, 5)], docs.schema))
    for n, (_, stage) in enumerate(pipeline.STAGES[:-1]):
        before = df
        stage(spark, df, small_dir).write.parquet(f"{tmp_path}/{n}")
        df = spark.read.parquet(f"{tmp_path}/{n}")
        assert df.columns == docs.columns
        assert 0 < df.count() <= before.count()
    ids = [r.doc_id for r in df.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and None not in ids and -1 not in ids
    assert len(ids) > 0.7 * docs.count()
    assert {r.doc_id for r in pipeline.packed_sequences(spark, df, small_dir).collect()} == set(ids)


def test_cut_texts_keep_columns_and_replacement_characters(spark):
    # Made-up rows: a shared passage that begins with the second byte of é and ĩ, a stored U+FFFD, and columns named like a cut's figures.
    line = "".join(chr(0x3B1 + i * i % 24) for i in range(120))
    rows = [(1, f"one \ufffd \x01ab é{line}", "x", 7), (2, f"two ĩ{line}", "y", 8), (3, "three \ufffd", None, 9), (4, None, "z", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept string, n_removed long")
    found = sorted(map(tuple, pipeline.unrepeated_passages(spark, df, "").collect()))
    assert found == [(1, "one \ufffd \x01ab ", "x", 7), (2, "two ", "y", 8), (3, "three \ufffd", None, 9)]


def test_dropping_keeps_one_of_each_group(spark, odd_docs):
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.count() == exact_dedup.mark_copies(odd_docs).where("kept").count()
    assert jaccard_join.drop_near_duplicates(kept).count() <= kept.count()


def test_empty_tables_pass_through(spark, docs, small_dir):
    df = docs.limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, df, small_dir).count() == 0


def test_no_model_keeps_nothing(odd_docs, no_docs):
    assert language_id.keep_identified(odd_docs, language_id.train(no_docs)).count() == 0
