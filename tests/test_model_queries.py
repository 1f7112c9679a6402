"""Queries without a SQL statement: checked against brute force in pandas,
exact invariants (one row per key, labels in range, determinism) or shape."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ratewise import jobs
from ratewise.plans.entity_features import entity_profile
from ratewise.plans import policy_features as pf
from ratewise.sources.tables import Tables


def test_coverage_pivot_matches_pandas(spark, odd_dir):
    lines = Tables(spark, odd_dir).current_lines()
    got = {r["policy_number"]: r.asDict() for r in pf.coverage_premium_pivot(lines).collect()}
    frame = lines.toPandas()
    want = frame.groupby(["policy_number", "insurance_coverage"])[list(pf.PIVOT_MEASURES.values())].mean()
    assert set(got) == set(frame["policy_number"])
    for (policy, code), row in want.iterrows():
        for measure, column in pf.PIVOT_MEASURES.items():
            value = got[policy][f"mean_{measure}_{pf.code_label(code)}"]
            expected = row[column]
            if expected is None or (isinstance(expected, float) and math.isnan(expected)):
                assert value is None
            else:
                assert value == pytest.approx(float(expected), rel=1e-9, abs=1e-9)


def test_hash_features_are_deterministic(spark, small_dir):
    first = jobs.hash_encode(spark, small_dir)
    second = jobs.hash_encode(spark, small_dir)
    assert first.count() == first.select("policy_number").distinct().count()
    assert first.exceptAll(second).count() == 0
    buckets = [c for c in first.columns if c.startswith("model1_hash_")]
    assert len(buckets) in (5, 10)


@pytest.mark.parametrize(
    "name,key,k",
    [
        ("channel_clusters", "distribution_channel", 8),
        ("area_clusters", "iply_area", 6),
        ("zip_clusters", "aassured_zip", 6),
        ("model1_clusters", "vehicle_make_and_model1", 6),
        ("zip_short_clusters", "aassured_zip", 2),
    ],
)
def test_every_key_gets_one_cluster(spark, small_dir, name, key, k):
    """Every non-null key value gets exactly one cluster id in [0, k); a null key has no profile."""
    out = getattr(jobs, name)(spark, small_dir)
    keys = Tables(spark, small_dir).current_lines().select(key).distinct().where(f"{key} is not null")
    assert out.count() == out.select(key).distinct().count()
    assert keys.exceptAll(out.select(key)).count() == 0
    labels = {r[0] for r in out.select("cluster").distinct().collect()}
    assert labels <= set(range(k))


def test_silhouette_scan_covers_two_to_ten(spark, small_dir):
    rows = {r["k"]: r["silhouette"] for r in jobs.silhouette_scan(spark, small_dir).collect()}
    assert sorted(rows) == list(range(2, 11))
    assert all(-1.0 <= s <= 1.0 for s in rows.values())


@pytest.mark.parametrize("name,n", [("coverage_pca", 7), ("claim_pca", 15)])
def test_components_cover_every_spine_policy(spark, small_dir, name, n):
    out = getattr(jobs, name)(spark, small_dir)
    spine = Tables(spark, small_dir).renewal_spine
    assert [c for c in out.columns if c.startswith("pc")] == [f"pc{i}" for i in range(1, n + 1)]
    assert out.count() == spine.count()
    assert spine.select("policy_number").exceptAll(out.select("policy_number")).count() == 0


def test_renewal_classifier_scores_every_test_policy(spark, small_dir):
    out = jobs.renewal_classifier(spark, small_dir)
    spine = Tables(spark, small_dir).renewal_spine
    tests = spine.where("split = 'test'").select("policy_number")
    assert out.count() == tests.count()
    assert tests.exceptAll(out.select("policy_number")).count() == 0
    bad = out.where("renew_prob < 0 or renew_prob > 1 or renew_class not in (0, 1)").count()
    assert bad == 0
