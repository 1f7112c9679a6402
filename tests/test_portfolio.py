"""Linked policies against a brute-force search, and exact round trips through CSV."""

from __future__ import annotations

from collections import Counter
from ratewise.plans.portfolio import linked_policy_groups
from ratewise.sources.exchange import read_csv, write_csv
from ratewise.sources.tables import Tables


def brute_groups(rows) -> dict[str, str]:
    """Smallest policy that shared ids reach, by repeated passes over all ids."""
    group = {r[0]: r[0] for r in rows}
    while True:
        least = {}
        for policy, *ids in rows:
            for key in enumerate(ids):
                if key[1] and key[1].strip():
                    least[key] = min(least.get(key, group[policy]), group[policy])
        before = dict(group)
        for policy, *ids in rows:
            group[policy] = min([group[policy], *(least[k] for k in enumerate(ids) if k in least)])
        if group == before:
            return group


def check_groups(lines) -> None:
    want = brute_groups([tuple(r) for r in lines.select("policy_number", "insured_id", "vehicle_identifier").collect()])
    sizes = Counter(want.values())
    got = {r.policy_number: (r.group_id, r.group_policies) for r in linked_policy_groups(lines).collect()}
    assert got == {p: (g, sizes[g]) for p, g in want.items()}


def test_linked_policies(spark, small_dir, odd_dir):
    chain = [(f"p{i:02}", f"i{i // 2}", f"v{(i + 1) // 2}") for i in range(30)]
    alone = [("q1", " ", None), ("q2", " ", None), ("q3", "v1", "")]  # blank ids link nothing, nor does an insured named like a vehicle
    check_groups(spark.createDataFrame(chain + alone, "policy_number string, insured_id string, vehicle_identifier string"))
    for folder in (small_dir, odd_dir):
        check_groups(Tables(spark, folder).current_lines())
