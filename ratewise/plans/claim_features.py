"""Per-policy features from claim rows, attached to every spine policy.

Claim rows are claim lines with exact repeats counted once, partitioned by
``policy_number``; each feature is one aggregate on that key followed by a left
join from the spine, so claims naming unknown policies drop out and policies
without claims get zero counts and null statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import scalars as fx
from ratewise.operators.attributes import earliest
from ratewise.operators.stats import count_if, mean_sum, stats6, wide_by_code

PN = "policy_number"


def _per_spine(spine: DataFrame, feats: DataFrame, zero: list[str] | None = None) -> DataFrame:
    out = spine.select(PN).join(feats, PN, "left")
    return out.fillna(0, subset=zero) if zero else out


def _by_policy(claims: DataFrame, *aggs: Column) -> DataFrame:
    return claims.groupBy(PN).agg(*aggs)


def paid_total() -> Column:
    return F.col("paid_loss_amount") + F.col("paid_expenses_amount")


def claim_count(claims: DataFrame, spine: DataFrame) -> DataFrame:
    feats = _by_policy(claims, F.count("*").alias("n_claim_rows"), F.count_distinct("claim_number").alias("n_claims"))
    return _per_spine(spine, feats, ["n_claim_rows", "n_claims"])


def claim_loss_stats(claims: DataFrame, spine: DataFrame) -> DataFrame:
    feats = _by_policy(
        claims,
        *stats6("paid_loss_amount", "loss"),
        *stats6("paid_expenses_amount", "expenses"),
        *stats6(paid_total(), "paid_total"),
        *stats6("number_of_claimants", "claimants"),
    )
    return _per_spine(spine, feats)


def claim_recovery(claims: DataFrame, spine: DataFrame) -> DataFrame:
    s = F.col("salvage_or_subrogation")
    feats = _by_policy(
        claims,
        F.sum(s).alias("sum_recovery"),
        F.avg(s).alias("mean_recovery"),
        count_if(s.isNotNull() & (s != 0), "n_recovery"),
    )
    return _per_spine(spine, feats, ["n_recovery"])


def claim_deductible_fault(claims: DataFrame, spine: DataFrame) -> DataFrame:
    feats = _by_policy(claims, *mean_sum("deductible", "claim_deductible"), *mean_sum("at_fault", "at_fault"))
    return _per_spine(spine, feats)


def driver_age() -> Column:
    return fx.age_from_birth("dob_of_driver")


def claim_driver_age(claims: DataFrame, spine: DataFrame) -> DataFrame:
    age = driver_age()
    feats = _by_policy(
        claims,
        F.avg(age).alias("mean_driver_age"),
        F.min(age).cast("int").alias("min_driver_age"),
        F.max(age).cast("int").alias("max_driver_age"),
    )
    return _per_spine(spine, feats)


CATEGORY_COUNTS = [
    ("relation", "drivers_relationship_with_insured", range(1, 8)),
    ("nature", "nature_of_the_claim", (1, 2)),
    ("driver_gender", "drivers_gender", (1, 2)),
    ("driver_marital", "marital_status_of_driver", (1, 2)),
]


def claim_category_counts(claims: DataFrame, spine: DataFrame) -> DataFrame:
    aggs = [count_if(F.col(c) == k, f"n_{name}_{k}") for name, c, values in CATEGORY_COUNTS for k in values]
    status = F.lower(fx.trimmed("claim_status"))
    aggs += [count_if(status == "closed", "n_status_closed"), count_if(status == "open", "n_status_open")]
    feats = _by_policy(claims, *aggs)
    return _per_spine(spine, feats, [c for c in feats.columns if c != PN])


def _claims(claims: DataFrame, *aggs: Column) -> DataFrame:
    """One row per distinct (claim_number, policy_number)."""
    return claims.groupBy(PN, "claim_number").agg(*aggs)


def claimants_per_claim(claims: DataFrame, spine: DataFrame) -> DataFrame:
    per_claim = _claims(claims, F.max("number_of_claimants").cast("double").alias("c"))
    feats = per_claim.groupBy(PN).agg(
        F.sum("c").alias("sum_claimants_per_claim"), F.avg("c").alias("mean_claimants_per_claim")
    )
    return _per_spine(spine, feats)


def no_fault_share(claims: DataFrame, spine: DataFrame) -> DataFrame:
    feats = _by_policy(claims, count_if(F.col("at_fault") == 0, "n_no_fault"), F.count("*").alias("_n"))
    feats = feats.select(PN, "n_no_fault", (F.col("n_no_fault") / F.col("_n")).alias("no_fault_share"))
    return _per_spine(spine, feats, ["n_no_fault"])


def claim_gap_stats(claims: DataFrame, spine: DataFrame) -> DataFrame:
    """Months between successive claims (ordered by accident month, then claim number)."""
    year, month = fx.year_month_parts("accident_date")
    per_claim = _claims(claims, F.min(year * 12 + month).alias("m")).where(F.col("m").isNotNull())
    w = Window.partitionBy(PN).orderBy("m", "claim_number")
    gaps = per_claim.withColumn("gap", F.col("m") - F.lag("m").over(w))
    feats = gaps.groupBy(PN).agg(
        F.min("gap").cast("int").alias("min_gap"),
        F.max("gap").cast("int").alias("max_gap"),
        F.avg("gap").alias("mean_gap"),
    )
    return _per_spine(spine, feats)


def distinct_values(df: DataFrame, column: str) -> list:
    """Sorted distinct non-null values of a small categorical column (pivot headers)."""
    return sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect())


def cause_flags(claims: DataFrame, spine: DataFrame, causes: list[str] | None = None) -> DataFrame:
    """Number of distinct causes of loss and a 0/1 flag per cause (``cause_<rank>``, rank in sorted causes)."""
    causes = causes if causes is not None else distinct_values(claims, "cause_of_loss")
    flags = [
        F.max(fx.flag(F.col("cause_of_loss") == c)).alias(f"cause_{i}") for i, c in enumerate(causes)
    ]
    feats = _by_policy(claims, F.count_distinct("cause_of_loss").alias("n_causes"), *flags)
    return _per_spine(spine, feats, [c for c in feats.columns if c != PN])


CLAIM_MEASURES = {
    "deductible": "deductible",
    "loss": "paid_loss_amount",
    "expenses": "paid_expenses_amount",
    "recovery": "salvage_or_subrogation",
    "fault": "at_fault",
    "claimants": "number_of_claimants",
}


def claim_coverage_pivots(claims: DataFrame, spine: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Per claim coverage code: claim-row count and sums of six claim measures (null-safe sums, 0 when absent)."""
    from ratewise.plans.policy_features import code_label

    codes = codes if codes is not None else distinct_values(claims, "coverage")
    aggs = {"count": F.count(F.lit(1))} | {m: F.sum(c) for m, c in CLAIM_MEASURES.items()}
    names = {(c, m): f"claim_{m}_{code_label(c)}" for c in codes for m in aggs}
    feats = wide_by_code(claims, PN, "coverage", codes, aggs, names)
    return _per_spine(spine, feats, [c for c in feats.columns if c != PN])


def paid_totals(claims: DataFrame, spine: DataFrame) -> DataFrame:
    feats = _by_policy(
        claims, F.sum("paid_loss_amount").alias("paid_loss"), F.sum("paid_expenses_amount").alias("paid_expenses")
    )
    out = _per_spine(spine, feats).fillna(0.0, subset=["paid_loss", "paid_expenses"])
    return out.withColumn("paid_tot", F.col("paid_loss") + F.col("paid_expenses"))


def claims_by_nature_relation(claims: DataFrame, spine: DataFrame) -> DataFrame:
    per_claim = _claims(
        claims,
        F.min("nature_of_the_claim").alias("nature"),
        F.min("drivers_relationship_with_insured").alias("relation"),
    )
    aggs = [count_if(F.col("nature") == k, f"claims_nature_{k}") for k in (1, 2)]
    aggs += [count_if(F.col("relation") == k, f"claims_relation_{k}") for k in range(1, 8)]
    feats = per_claim.groupBy(PN).agg(*aggs)
    return _per_spine(spine, feats, [c for c in feats.columns if c != PN])


def cleaning_claim(claims: DataFrame) -> DataFrame:
    bm, by = fx.month_year_parts("dob_of_driver")
    ay, am = fx.year_month_parts("accident_date")
    return claims.select(
        *claims.columns,
        by.alias("birth_year"),
        bm.alias("birth_month"),
        ay.alias("accident_year"),
        am.alias("accident_month"),
        (ay - by).alias("driver_age_at_accident"),
        paid_total().alias("paid_total"),
    )


def at_fault_premium(claims: DataFrame, lines: DataFrame, spine: DataFrame) -> DataFrame:
    matched = claims.select(PN, F.col("coverage").alias("insurance_coverage"), "at_fault").join(
        lines.select(PN, "insurance_coverage", "premium"), [PN, "insurance_coverage"]
    )
    feats = matched.groupBy(PN).agg(*mean_sum(F.col("at_fault") * F.col("premium"), "at_fault_premium"))
    return _per_spine(spine, feats)


def claim_to_coverage(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Per current line: claim rows on the same policy and (trimmed) coverage, and their deductible sum."""
    per_code = claims.groupBy(PN, fx.trimmed("coverage").alias("_code")).agg(
        F.count("*").alias("n_claim_rows"), F.sum("deductible").alias("sum_claim_deductible")
    )
    keyed = lines.select(PN, "insurance_coverage").withColumn("_code", fx.trimmed("insurance_coverage"))
    out = keyed.join(per_code, [PN, "_code"], "left").drop("_code")
    return out.fillna(0, subset=["n_claim_rows"])


def _differs(a: Column, b: Column) -> Column:
    """1 when trimmed texts differ or either side is null."""
    return F.when(a.isNull() | b.isNull(), 1).when(fx.trimmed(a) != fx.trimmed(b), 1).otherwise(0)


def status_change(claims: DataFrame, lines: DataFrame, spine: DataFrame) -> DataFrame:
    policy = lines.groupBy(PN).agg(
        earliest("ibirth", "ibirth"), earliest("fmarriage", "fmarriage"), earliest("vehicle_identifier", "p_vehicle")
    )
    own = claims.where(F.col("drivers_relationship_with_insured") == 1).join(policy, PN, "left")
    feats = own.groupBy(PN).agg(
        F.max(_differs(F.col("dob_of_driver"), F.col("ibirth"))).alias("birth_changed"),
        F.max(_differs(F.col("marital_status_of_driver").cast("string"), F.col("fmarriage"))).alias("marriage_changed"),
        F.max(_differs(F.col("vehicle_identifier"), F.col("p_vehicle"))).alias("vehicle_changed"),
    )
    return _per_spine(spine, feats)


# ---- claim x policy products ----------------------------------------------


def _policy_values(lines: DataFrame) -> DataFrame:
    """Per policy: premium and amount totals, and attributes from its earliest non-null line."""
    return lines.groupBy(PN).agg(
        F.sum("premium").alias("sum_premium"),
        F.sum("insured_amount1").alias("sum_amount1"),
        F.sum("insured_amount2").alias("sum_amount2"),
        F.sum("insured_amount3").alias("sum_amount3"),
        earliest("replacement_cost_of_insured_vehicle", "repl"),
        earliest("qpt", "qpt"),
        earliest("engine_displacement_cc", "engine"),
        earliest("pdmg_acc", "pdmg_acc"),
        earliest("lia_class", "lia_class"),
        earliest("plia_acc", "plia_acc"),
        earliest("manafactured_year_and_month", "year"),
        earliest(fx.age_from_birth("ibirth"), "age"),
        earliest(fx.trimmed("fsex").try_cast("int"), "sex"),
    )


def _claim_totals(claims: DataFrame) -> DataFrame:
    return claims.groupBy(PN).agg(
        F.count("*").alias("n_claim_rows"), F.sum("number_of_claimants").cast("double").alias("sum_claimants")
    )


def _policy_claims(claims: DataFrame, lines: DataFrame, spine: DataFrame) -> DataFrame:
    base = spine.select(PN).join(_policy_values(lines), PN, "left").join(_claim_totals(claims), PN, "left")
    return base.fillna(0, subset=["n_claim_rows", "sum_claimants"])


def claim_exposure_products(claims: DataFrame, lines: DataFrame, spine: DataFrame) -> DataFrame:
    """Claim-row count and claimant total times premium, amounts, vehicle value, seats and engine
    (each vehicle product also times the premium total); policies without claims give 0."""
    b = _policy_claims(claims, lines, spine)
    out = [F.col(PN)]
    for count in ("n_claim_rows", "sum_claimants"):
        c = F.col(count)
        for m in ("sum_premium", "sum_amount1", "sum_amount2", "sum_amount3"):
            out.append((c * F.col(m)).alias(f"{count}_x_{m}"))
        for m in ("repl", "qpt", "engine"):
            out.append((c * F.col(m)).alias(f"{count}_x_{m}"))
            out.append((c * F.col(m) * F.col("sum_premium")).alias(f"{count}_x_{m}_x_premium"))
    return b.select(*out)


def premium_coefficient_products(claims: DataFrame, lines: DataFrame, spine: DataFrame) -> DataFrame:
    """Total premium times tariff coefficients, sex, engine, claims and claimants, and over age;
    plus car age times age and vehicle value times claim rows."""
    b = _policy_claims(claims, lines, spine)
    tot, pdmg, lia, plia = F.col("sum_premium"), F.col("pdmg_acc"), F.col("lia_class"), F.col("plia_acc")
    eng, sex, age = F.col("engine"), F.col("sex"), F.col("age")
    return b.select(
        PN,
        (tot * pdmg).alias("tot_premium_pdmg"),
        (tot * pdmg * lia).alias("tot_premium_pdmg_lia_class"),
        (tot * pdmg * plia).alias("tot_premium_pdmg_plia"),
        (tot * lia * plia).alias("tot_premium_lia_class_plia"),
        (tot * pdmg * lia * plia).alias("tot_premium_pdmg_lia_class_plia"),
        (tot * sex).alias("tot_premium_sex"),
        (tot * eng).alias("tot_premium_engine"),
        (tot * F.col("n_claim_rows")).alias("tot_premium_claims"),
        (tot * F.col("sum_claimants")).alias("tot_premium_claimants"),
        F.try_divide(tot, age).alias("tot_premium_per_age"),
        (tot * sex * age).alias("tot_premium_sex_age"),
        (tot * eng * pdmg).alias("tot_premium_engine_pdmg"),
        (tot * eng * lia).alias("tot_premium_engine_lia_class"),
        (tot * eng * plia).alias("tot_premium_engine_plia"),
        ((F.lit(fx.AS_OF_YEAR) - F.col("year")) * age).alias("car_age_x_age"),
        (F.col("repl") * F.col("n_claim_rows")).alias("repl_x_claims"),
    )


def ratios(claims: DataFrame, lines: DataFrame, spine: DataFrame) -> DataFrame:
    status = F.lower(fx.trimmed("claim_status"))
    close = claims.groupBy(PN).agg((count_if(status == "closed", "_c") / F.count("*")).alias("claim_close_rate"))
    pol = lines.groupBy(PN).agg(
        F.sum("premium").alias("_tot"),
        earliest(fx.age_from_birth("ibirth"), "_age"),
        earliest("manafactured_year_and_month", "_year"),
    )
    out = spine.select(PN).join(close, PN, "left").join(pol, PN, "left")
    age = F.col("_age")
    return out.select(
        PN,
        "claim_close_rate",
        F.when(age.isNotNull() & (age != 0), F.col("_tot") / age).alias("premium_per_age"),
        (F.col("_year").cast("bigint") * F.col("_year").cast("bigint")).alias("year_squared"),
    )
