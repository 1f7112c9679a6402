"""Folds that keep linked policies together must stay balanced."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewise.plans.folds import deal_groups, stratified_group_folds
from ratewise.plans.portfolio import linked_policy_groups
from ratewise.sources.tables import Tables

KINDS = st.tuples(st.integers(0, 6), st.integers(0, 6)).filter(any)


def check_balance(counts, plan, k):
    assert {kind: sum(n) for kind, n in plan.items()} == counts
    largest = max(map(sum, counts), default=0)
    alone = min(counts.get((1, 0), 0), counts.get((0, 1), 0))
    for sort in (0, 1):
        sizes = [sum(kind[sort] * n[fold] for kind, n in plan.items()) for fold in range(k)]
        assert max(sizes) - min(sizes) <= (1 if alone >= 2 * largest else largest)


@settings(max_examples=500, deadline=None)
@given(st.dictionaries(KINDS, st.integers(1, 40), max_size=12))
def test_groups_of_any_sizes_are_balanced(counts):
    check_balance(counts, deal_groups(counts, 3), 3)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_folds_of_stored_policies(spark, request, folder):
    t = Tables(spark, request.getfixturevalue(folder))
    spine = {r.policy_number: r.next_premium for r in t.renewal_spine.where("split = 'train' and next_premium is not null").collect()}
    groups = {r.policy_number: r.group_id for r in linked_policy_groups(t.current_lines()).collect()}
    found = {r.policy_number: r for r in stratified_group_folds(t.current_lines(), t.renewal_spine).collect()}
    assert set(found) == set(spine)
    assert all(r.group_id == groups.get(p, p) for p, r in found.items())
    assert len({(r.group_id, r.fold) for r in found.values()}) == len({r.group_id for r in found.values()})
    members: dict = {}
    for p, r in found.items():
        members.setdefault((r.group_id, r.fold), []).append(spine[p] > 500)
    kinds = {g: (sum(m), len(m) - sum(m)) for g, m in members.items()}
    plan: dict = {kind: [0, 0, 0] for kind in kinds.values()}
    for (_, fold), kind in kinds.items():
        plan[kind][fold] += 1
    check_balance(dict(Counter(kinds.values())), plan, 3)
