from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from ratewise.llm.exact_dedup import mark_copies


def brute_force(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append((-len(r.text or ""), r.doc_id))
    out = []
    for text, own in groups.items():
        keep = min(own)[1]
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(doc_id, keep, len(own), digest) for _, doc_id in own]
    return sorted(out)


def check(df):
    found = mark_copies(df).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == brute_force(df.collect())
    kept = [r for r in found if r.kept]
    assert all(r.doc_id == r.keep_id for r in kept)
    assert len(kept) == len({r.text_sha256 for r in found})


def test_groups_match_brute_force(odd_docs, docs):
    check(odd_docs)
    check(docs)


def test_a_group_that_fills_several_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        check(spark.range(400).selectExpr("id doc_id", "if(id % 3 = 0, concat('t', id), 'same text') text"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_empty_table(no_docs):
    assert mark_copies(no_docs).count() == 0
