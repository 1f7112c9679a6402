"""Steps that must stay cheap on large tables: what their plans hold and what their rounds move."""

from __future__ import annotations

import glob
import threading

from pyspark.sql import functions as F

from ratewise.operators import components as co
from ratewise.plans import entity_features as ef
from ratewise.plans import feature_tables as ft
from ratewise.plans import policy_features as pf
from ratewise.plans.folds import stratified_group_folds
from ratewise.session import checkpoint_dir
from ratewise.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().toString().lower()


def test_coverage_pivot_holds_no_slot_for_every_code(spark, odd_dir):
    assert "pivotfirst" not in plan(pf.coverage_premium_pivot(Tables(spark, odd_dir).current_lines()))


def test_text_links_are_joined_up_as_numbers(spark, monkeypatch):
    moved, cut = [], co.cut_lineage
    monkeypatch.setattr(co, "cut_lineage", lambda df: moved.append(dict(df.dtypes)) or cut(df))
    links = spark.createDataFrame([("b", "a"), ("c", "b"), ("x", "y"), ("c", "c"), ("é", "x"), (None, "a")], "a string, b string")
    assert sorted(map(tuple, co.components(links).collect())) == [("b", "a"), ("c", "a"), ("y", "x"), ("é", "x")]
    assert moved[-1] == {"a": "bigint", "b": "bigint"}


def test_folds_group_policies_once(spark, small_dir):
    t = Tables(spark, small_dir)
    assert "windowgrouplimit" not in plan(stratified_group_folds(t.current_lines(), t.renewal_spine))


def test_feature_blocks_read_only_their_columns_without_a_shuffle(spark, small_dir):
    t = Tables(spark, small_dir)
    lines, _ = ft.prepared(t.current_lines(), t.claim_rows())
    steps = lines.groupBy("policy_number").agg(F.sum("premium"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in steps and "struct<policy_number:string,premium:double>" in steps


def test_parts_of_a_feature_table_are_stored_at_the_same_time(spark, monkeypatch):
    both = threading.Barrier(2, timeout=60)
    monkeypatch.setattr(ft, "bucketed", lambda part, key, name: both.wait() < 2 and part)
    policies = spark.createDataFrame([("a", 1), ("b", 2)], "policy_number string, n int")
    blocks = {f"b{i}": policies.where("n = 1").withColumnRenamed("n", f"n{i}") for i in range(ft.BLOCKS_AT_ONCE + 1)}
    rows = sorted(map(tuple, ft._attach_all(policies, blocks).collect()))
    assert rows == [("a", *[1] * (len(blocks) + 1)), ("b", 2, *[None] * len(blocks))]


def test_distinct_counts_of_a_profile_copy_no_measures(spark, odd_dir):
    profile = ef.entity_profile(Tables(spark, odd_dir).current_lines(), "iply_area")
    copies = [line for line in plan(profile).splitlines() if "expand [" in line]
    assert copies and not any("premium" in line for line in copies)


def copies(spark) -> set[str]:
    """Checkpoints of whole tables."""
    return set(glob.glob(f"{checkpoint_dir(spark).removeprefix('file:')}/rdd-*"))
