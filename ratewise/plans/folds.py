"""Validation folds that keep linked policies together and balance renewals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.codes import rank_sorted
from ratewise.plans.portfolio import linked_policy_groups
from ratewise.plans.targets import RENEW_THRESHOLD
from ratewise.session import cut_lineage

PN = "policy_number"
Kind = tuple[int, int]  # renewing and other training policies of a group


def deal_groups(counts: dict[Kind, int], k: int) -> dict[Kind, list[int]]:
    """How many groups of each kind go to each of ``k`` folds, so that folds have about equal numbers of both sorts of policies.

    Every kind is dealt evenly. The few groups left over go, the largest first,
    where they leave the folds most alike; single policies come last and level
    what is still uneven.
    """
    plan = {kind: [n // k] * k for kind, n in counts.items()}
    totals = [[0, 0] for _ in range(k)]  # of what is left over only

    def unevenness(fold: int, kind: Kind) -> tuple[int, int]:
        after = [[t[s] + kind[s] * (i == fold) for s in (0, 1)] for i, t in enumerate(totals)]
        spread = [max(t[s] for t in after) - min(t[s] for t in after) for s in (0, 1)]
        return max(spread), sum(t[0] ** 2 + t[1] ** 2 for t in after)

    def deal(kind: Kind) -> None:
        fold = min(range(k), key=lambda f: unevenness(f, kind))
        plan[kind][fold] += 1
        for s in (0, 1):
            totals[fold][s] += kind[s]

    for kind in sorted((c for c in counts if sum(c) > 1), key=lambda c: (-sum(c), c)):
        for _ in range(counts[kind] % k):
            deal(kind)
    for s, kind in enumerate(((1, 0), (0, 1))):
        left = counts.get(kind, 0)
        if not left:
            continue
        # Single policies fill the folds up to one level, as far as they go.
        have, given = [t[s] for t in totals], [0] * k
        for level in sorted(set(have))[1:]:
            for fold in range(k):
                take = min(left, level - have[fold]) if have[fold] < level else 0
                have[fold], given[fold], left = have[fold] + take, given[fold] + take, left - take
        plan[kind] = [g + left // k + (i < left % k) for i, g in enumerate(given)]
    return plan


def stratified_group_folds(lines: DataFrame, spine: DataFrame, k: int = 3) -> DataFrame:
    """Fold (from 0) and group of every training policy with a known next premium.

    Policies linked by an insured or a vehicle, also through scoring policies,
    share a fold. Groups are dealt by how many renewing and other training
    policies they have: only counts by kind are planned in one place, and a
    group's rank among its kind decides its fold.
    """
    renews = (F.col("next_premium") > RENEW_THRESHOLD).cast("int")
    train = spine.where((F.col("split") == "train") & F.col("next_premium").isNotNull()).select(PN, renews.alias("renews"))
    placed = cut_lineage(train.join(linked_policy_groups(lines).select(PN, "group_id"), PN, "left").withColumn("group_id", F.coalesce("group_id", PN)))
    groups = placed.groupBy("group_id").agg(F.sum("renews").cast("long").alias("yes"), F.sum(1 - F.col("renews")).cast("long").alias("no"))
    ranked = rank_sorted(groups, [F.col("yes"), F.col("no"), F.col("group_id")], "rank")
    kinds = ranked.groupBy("yes", "no").agg(F.count("*").alias("n"), F.min("rank").alias("first")).collect()  # sizes that occur
    plan = deal_groups({(r.yes, r.no): r.n for r in kinds}, k)
    ends = []
    for r in kinds:
        end = r["first"]
        for fold, n in enumerate(plan[r.yes, r.no]):
            ends += [(r.yes, r.no, end, end + n, fold)]
            end += n
    bounds = lines.sparkSession.createDataFrame(ends, "yes long, no long, low long, high long, fold int")
    folds = ranked.join(bounds, ["yes", "no"]).where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))).select("group_id", "fold")
    return placed.join(folds, "group_id").select(PN, "group_id", "fold")
