"""Selection of current lines, and joins that keep every column."""

from __future__ import annotations

from ratewise import jobs
from ratewise.operators.current import latest_per_key
from ratewise.plans.feature_tables import _attach_all
from ratewise.sources.tables import Tables


def test_only_needed_columns_are_read(spark, small_dir):
    plan = jobs.coverage_count(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    schema = plan.split("ReadSchema: struct<")[1].split(">")[0]
    read = {c.split(":")[0] for c in schema.split(",") if not c.startswith("_t")}  # the row's place isn't stored
    assert read == {"policy_number", "insurance_coverage", "premium", "recorded_at"}


def test_one_of_tied_rows_is_taken_whole(spark):
    rows = [("a", 1, 5.0, "x", None), ("a", 2, 5.0, "y", None), ("a", 2, 5.0, None, 7), ("a", 2, None, "b", 1), ("b", None, None, None, None)]
    lines = spark.createDataFrame(rows, "key string, at int, premium double, zip string, seats int")
    out = {tuple(r) for r in latest_per_key(lines, ["key"], ["at", "premium"]).collect()}
    assert out == {("a", 2, 5.0, "y", None), ("b", None, None, None, None)}


def test_every_current_line_is_a_stored_row(spark, odd_dir):
    stored = Tables(spark, odd_dir).policy_lines
    current = Tables(spark, odd_dir).current_lines()
    assert current.columns == stored.columns
    assert current.exceptAll(stored).isEmpty()
    assert current.count() == stored.select("policy_number", "insurance_coverage").distinct().count()


def test_columns_with_taken_names_are_kept(spark):
    policies = spark.createDataFrame([("p", "train"), ("q", "test")], "policy_number string, split string")
    first = spark.createDataFrame([("p", 1)], "policy_number string, age int")
    second = spark.createDataFrame([("p", 2), ("q", 3)], "policy_number string, age int")
    out = _attach_all(policies, {"head": first, "bands": second})
    assert {tuple(r) for r in out.select("policy_number", "split", "age", "bands_age").collect()} == {("p", "train", 1, 2), ("q", "test", None, 3)}
