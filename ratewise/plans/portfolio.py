"""Portfolio reports and per-policy summaries: loss ratios, premium tiers, premium history, linked policies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import scalars as fx
from ratewise.operators.codes import contiguous_part, rank_sorted
from ratewise.operators.components import components
from ratewise.operators.current import POLICY_KEY, claim_rows, latest_per_key
from ratewise.operators.stats import null_safe_join
from ratewise.plans.targets import PN, RENEW_THRESHOLD, training_policies
from ratewise.session import cut_lineage


def _or_zero(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0.0))


def _paid() -> Column:
    return _or_zero("paid_loss_amount") + _or_zero("paid_expenses_amount")


def loss_ratio_by_coverage(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Premium, claims paid and recovered and their ratio per coverage code; the row without a code is the total."""
    code = "insurance_coverage"

    def by_code(rows: DataFrame, *aggs: Column) -> DataFrame:
        return rows.rollup(code).agg(*aggs, F.grouping(code).alias("_all")).where(f"_all = 1 or {code} is not null").drop("_all")

    earned = by_code(lines, F.count_distinct(PN).alias("policies"), F.sum("premium").alias("premium"))
    lost = by_code(
        claims.withColumnRenamed("coverage", code),
        F.count_distinct("claim_number").alias("claims"),
        F.sum(_paid()).alias("paid"),
        F.sum("salvage_or_subrogation").alias("recovered"),
    )
    both = earned.unionByName(lost, allowMissingColumns=True).groupBy(code).agg(*[F.max(c).alias(c) for c in ("policies", "premium", "claims", "paid", "recovered")])
    both = both.fillna(0)
    return both.withColumn("loss_ratio", F.try_divide(F.col("paid") + F.col("recovered"), F.col("premium")))


def premium_tier_summary(lines: DataFrame, spine: DataFrame) -> DataFrame:
    """Renewals and mean next-year premium of training policies by coverage group and premium decile.

    Places come from one range sort over all groups, since a few groups hold
    nearly all policies.
    """
    group = "coverage_group"
    held = lines.groupBy(PN, fx.trimmed("main_insurance_coverage_group").alias(group)).agg(F.sum("premium").alias("premium"))
    ranked = rank_sorted(held.join(training_policies(spine), PN), [F.col(c).asc() for c in (group, "premium", PN)], "place")
    sizes = ranked.groupBy(group).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tier = contiguous_part(F.col("place") - F.col("first"), F.col("n"), 10) + 1
    return null_safe_join(ranked, sizes, [group]).groupBy(group, tier.cast("int").alias("premium_decile")).agg(
        F.count("*").alias("policies"), F.count_if(F.col("next_premium") > RENEW_THRESHOLD).alias("renewals"), F.avg("next_premium").alias("mean_next_premium")
    )


def policy_line_history(policy_lines: DataFrame) -> DataFrame:
    """Every recorded premium of each policy coverage with the time span in which it was the current one."""
    key = [PN, "insurance_coverage"]
    versions = policy_lines.groupBy(*key, "recorded_at").agg(F.max("premium").alias("premium"))
    w = Window.partitionBy(*key).orderBy("recorded_at")
    until = F.lead("recorded_at").over(w)
    return versions.select(
        *key,
        F.row_number().over(w).alias("version"),
        "premium",
        (F.col("premium") - F.lag("premium").over(w)).alias("premium_change"),
        F.col("recorded_at").alias("valid_from"),
        until.alias("valid_to"),
        F.lead(F.lit(True), 1, False).over(w).alias("_later"),
    ).withColumn("is_current", ~F.col("_later")).drop("_later")


def linked_policy_groups(lines: DataFrame) -> DataFrame:
    """Groups of policies that share an insured or a vehicle, directly or through others.

    Each policy is linked to the smallest one with the same id, so an id that
    many policies share gives as many links, not all their pairs.
    """
    held = cut_lineage(lines.select(PN, "insured_id", "vehicle_identifier").distinct())
    ids = held.unpivot(PN, ["insured_id", "vehicle_identifier"], "kind", "id")
    ids = ids.where(fx.blank_to_null("id").isNotNull()).distinct()
    shared = ids.groupBy("kind", "id").agg(F.min(PN).alias("b"), F.max(PN).alias("_last")).where("b <> _last").drop("_last")
    links = ids.join(shared, ["kind", "id"]).select(F.col(PN).alias("a"), "b")
    roots = components(links).withColumnRenamed("key", PN)
    placed = cut_lineage(held.select(PN).distinct().join(roots, PN, "left").select(PN, F.coalesce("root", PN).alias("group_id")))
    return placed.join(placed.groupBy("group_id").agg(F.count("*").alias("group_policies")), "group_id").select(PN, "group_id", "group_policies")


def policy_summary(policy_lines: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Current coverages, their premium, distinct claims and the amount paid of every policy, from raw lines."""
    # Rows that tie have one premium, so any of them will do.
    current = latest_per_key(policy_lines.select(*POLICY_KEY, "recorded_at", "premium").repartition(PN), POLICY_KEY, ["recorded_at", "premium"])
    held = current.groupBy(PN).agg(F.count("*").alias("coverages"), F.sum("premium").alias("premium_total"))
    lost = claim_rows(claim_lines).groupBy(PN).agg(F.count_distinct("claim_number").alias("claims"), F.sum(_paid()).alias("paid_total"))
    return held.join(lost, PN, "left").fillna(0, ["claims", "paid_total"])


def refreshed_summary(stored: DataFrame, policy_lines: DataFrame, claim_lines: DataFrame, since: str) -> DataFrame:
    """``stored`` with the policies that have lines from ``since`` on computed anew, and the flag ``refreshed``."""
    touched = policy_lines.where(F.col("recorded_at") >= since).select(PN).union(claim_lines.where(F.col("reported_at") >= since).select(PN)).distinct()
    anew = policy_summary(policy_lines.join(touched, PN, "left_semi"), claim_lines.join(touched, PN, "left_semi"))
    return stored.join(touched, PN, "left_anti").withColumn("refreshed", F.lit(False)).unionByName(anew.withColumn("refreshed", F.lit(True)))
