"""Entity statistics: insured party, vehicle, distribution channel, policy area,
vehicle model, and catalogue profiles of the current policy lines.

Entity groups are large and skewed (one channel carries about a tenth of all
lines), so medians and quartiles use the skew-safe exact quantiles of
``operators.stats`` and distinct counts use Spark's two-phase distinct
aggregation; nothing gathers a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions import scalars as fx
from ratewise.functions.scalars import COVERAGE_GROUPS
from ratewise.operators.attributes import earliest
from ratewise.operators.codes import dense_codes_by, rank_sorted
from ratewise.operators.stats import (
    count_if,
    null_safe_join,
    stats6_additive,
    wide_quantiles,
)

PN = "policy_number"
QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


# ---- insured and vehicle ---------------------------------------------------


def policy_entities(lines: DataFrame) -> DataFrame:
    """Per policy: insured and vehicle of its earliest current line."""
    return lines.groupBy(PN).agg(earliest("insured_id", "insured_id"), earliest("vehicle_identifier", "vehicle"))


def _claimed_policies(claims: DataFrame) -> DataFrame:
    return claims.select(PN).distinct().withColumn("claimed", F.lit(1))


def entity_claim_history(lines: DataFrame, claims: DataFrame) -> DataFrame:
    per_claim = claims.groupBy(PN, "claim_number").agg(
        F.bool_and(F.coalesce(F.col("at_fault") == 0, F.lit(False))).alias("no_fault")
    )
    per_policy = per_claim.groupBy(PN).agg(
        F.count("*").alias("n_claims"), count_if(F.col("no_fault"), "n_no_fault")
    )
    ent = policy_entities(lines)
    with_claims = ent.join(per_policy, PN, "left").fillna(0, subset=["n_claims", "n_no_fault"])
    by_insured = with_claims.groupBy("insured_id").agg(
        F.sum("n_claims").alias("insured_claims"), F.sum("n_no_fault").alias("insured_no_fault_claims")
    )
    by_vehicle = with_claims.groupBy("vehicle").agg(
        F.sum("n_claims").alias("vehicle_claims"), F.sum("n_no_fault").alias("vehicle_no_fault_claims")
    )
    out = ent.join(by_insured, "insured_id", "left").join(by_vehicle, "vehicle", "left")
    return out.select(
        PN,
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("insured_claims", "insured_no_fault_claims", "vehicle_claims", "vehicle_no_fault_claims")
        ],
    )


def is_claim_flags(lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Claim flags for the policy, and through any insured or vehicle its lines share."""
    claimed = _claimed_policies(claims)
    policies = lines.select(PN).distinct().join(claimed, PN, "left").select(
        PN, F.coalesce("claimed", F.lit(0)).alias("is_claim")
    )

    def through(column: str, name: str) -> DataFrame:
        pairs = lines.select(PN, column).where(F.col(column).isNotNull()).distinct()
        flagged = pairs.join(policies, PN)
        by_entity = flagged.groupBy(column).agg(F.max("is_claim").alias("_e"))
        return pairs.join(by_entity, column).groupBy(PN).agg(F.max("_e").alias(name))

    out = policies.join(through("insured_id", "is_claim_by_person"), PN, "left").join(
        through("vehicle_identifier", "is_claim_by_car"), PN, "left"
    )
    return out.select(
        PN,
        F.col("is_claim").cast("int"),
        F.greatest(F.coalesce("is_claim_by_person", F.lit(0)), "is_claim").cast("int").alias("is_claim_by_person"),
        F.greatest(F.coalesce("is_claim_by_car", F.lit(0)), "is_claim").cast("int").alias("is_claim_by_car"),
    )


def insured_portfolio(lines: DataFrame) -> DataFrame:
    ent = policy_entities(lines)
    per_insured = lines.groupBy("insured_id").agg(
        F.count_distinct("vehicle_identifier").alias("insured_vehicles"),
        F.count_distinct(PN).alias("insured_policies"),
        F.count("*").alias("insured_lines"),
    )
    return ent.join(per_insured, "insured_id", "left").select(PN, "insured_vehicles", "insured_policies", "insured_lines")


def vehicle_portfolio(lines: DataFrame) -> DataFrame:
    ent = policy_entities(lines)
    per_vehicle = lines.groupBy(F.col("vehicle_identifier").alias("vehicle")).agg(
        F.count_distinct(PN).alias("vehicle_policies")
    )
    return ent.join(per_vehicle, "vehicle", "left").select(PN, "vehicle_policies")


# ---- line-level entity profiles (channel, area, zip, model) ----------------

PROFILE_MEASURES = {
    "premium": "premium",
    "repl": "replacement_cost_of_insured_vehicle",
    "engine": "engine_displacement_cc",
    "amount1": "insured_amount1",
    "amount2": "insured_amount2",
    "amount3": "insured_amount3",
}


def _distinct_holders(keyed: DataFrame, key: str) -> DataFrame:
    """Distinct policies and insured per ``key``. Counted apart from other statistics, which would be computed on a copy of each line for every distinct count."""
    return keyed.groupBy(key).agg(F.count_distinct(PN).alias("n_policies"), F.count_distinct("insured_id").alias("n_insured"))


def entity_profile(lines: DataFrame, key: str) -> DataFrame:
    """Per non-null ``key``: rows, distinct policies and insured, and six statistics of
    premium, replacement cost, engine and amounts 1-3; null statistics become 0."""
    keyed = lines.where(F.col(key).isNotNull())
    aggs: list[Column] = [F.count("*").alias("n_rows")]
    for m, c in PROFILE_MEASURES.items():
        aggs += stats6_additive(c, m)
    additive = keyed.groupBy(key).agg(*aggs)
    medians = wide_quantiles(keyed, [key], PROFILE_MEASURES, {"median": 0.5})
    out = additive.join(_distinct_holders(keyed, key), key).join(medians, key, "left")
    ordered = [key, "n_rows", "n_policies", "n_insured"] + [
        f"{s}_{m}" for m in PROFILE_MEASURES for s in ("mean", "std", "median", "sum", "min", "max")
    ]
    return out.select(*ordered).fillna(0.0)


def channel_profile(lines: DataFrame) -> DataFrame:
    return entity_profile(lines, "distribution_channel")


SHORT_MEASURES = ["n_rows", "sum_premium", "mean_premium", "std_premium", "median_premium", "min_premium", "max_premium", "n_policies", "n_insured"]


def short_premium_profile(lines: DataFrame, key: str) -> DataFrame:
    """Rows, six premium statistics, distinct policies and insured per non-null ``key``."""
    keyed = lines.where(F.col(key).isNotNull())
    additive = keyed.groupBy(key).agg(
        F.count("*").alias("n_rows"),
        *stats6_additive("premium", "premium"),
    )
    medians = wide_quantiles(keyed, [key], {"premium": "premium"}, {"median": 0.5})
    return additive.join(_distinct_holders(keyed, key), key).join(medians, key, "left").select(key, *SHORT_MEASURES).fillna(0.0)


# ---- policy-level entity statistics ----------------------------------------


def policy_frame(lines: DataFrame) -> DataFrame:
    """One row per policy: entity keys and values from its earliest non-null line,
    and in-force premium totals (overall and per coverage group)."""
    in_force = F.col("insured_amount3") != 0
    group_aggs = []
    for g, label in COVERAGE_GROUPS.items():
        hit = in_force & (fx.trimmed("main_insurance_coverage_group") == label)
        group_aggs += [
            F.sum(F.when(hit, F.col("premium"))).alias(f"premium_{g}"),
            count_if(hit, f"_n_{g}"),
        ]
    return lines.groupBy(PN).agg(
        earliest("iply_area", "iply_area"),
        earliest("distribution_channel", "distribution_channel"),
        earliest("vehicle_make_and_model1", "vehicle_make_and_model1"),
        earliest("aassured_zip", "aassured_zip"),
        earliest("replacement_cost_of_insured_vehicle", "repl"),
        earliest("engine_displacement_cc", "engine"),
        earliest("qpt", "qpt"),
        F.sum(F.when(in_force, F.col("premium"))).alias("premium_total"),
        count_if(in_force, "_n_total"),
        F.sum("premium").alias("premium_all"),
        *group_aggs,
    )


def _in_force(name: str) -> Column:
    """Policy premium for a group; null (left out) when it has no in-force line there."""
    return F.when(F.col(f"_n_{name}") > 0, F.col(f"premium_{name}"))


def area_premium_quartiles(lines: DataFrame) -> DataFrame:
    pol = policy_frame(lines)
    measures = {"total": _in_force("total"), **{g: _in_force(g) for g in COVERAGE_GROUPS}}
    q = wide_quantiles(pol, ["iply_area"], measures, QUARTILES)
    areas = pol.select("iply_area").distinct()
    cols = [f"{p}_{m}" for m in measures for p in QUARTILES]
    out = null_safe_join(areas, q, ["iply_area"], "left")
    return out.select("iply_area", *[F.col(c).alias(f"{c.split('_')[0]}_premium_{c.split('_', 1)[1]}") for c in cols])


def _claim_rate(pol: DataFrame, claims: DataFrame, key: str) -> DataFrame:
    flagged = pol.select(PN, key).join(_claimed_policies(claims), PN, "left")
    return flagged.groupBy(key).agg(
        F.count("*").alias("n_policies"), F.count("claimed").alias("n_claimed")
    ).withColumn("claim_rate", F.col("n_claimed") / F.col("n_policies"))


def area_claim_rate(lines: DataFrame, claims: DataFrame) -> DataFrame:
    return _claim_rate(policy_frame(lines), claims, "iply_area")


def _mean_quartiles(pol: DataFrame, key: str, measures: dict[str, str], keep_all: bool = True) -> DataFrame:
    """Per key: mean and exact quartiles of each policy-level measure (nulls skipped)."""
    means = pol.groupBy(key).agg(*[F.avg(c).alias(f"mean_{m}") for m, c in measures.items()])
    q = wide_quantiles(pol, [key], measures, QUARTILES)
    out = null_safe_join(means, q, [key], "left")
    cols = []
    for m in measures:
        cols += [f"mean_{m}", *[f"{p}_{m}" for p in QUARTILES]]
    return out.select(key, *cols)


def area_replacement_cost(lines: DataFrame) -> DataFrame:
    return _mean_quartiles(policy_frame(lines), "iply_area", {"repl": "repl"})


def model_group_premium(lines: DataFrame) -> DataFrame:
    pol = policy_frame(lines)
    key = "vehicle_make_and_model1"
    measures = {g: F.coalesce(_in_force(g), F.lit(0.0)) for g in COVERAGE_GROUPS}
    valued = pol.select(key, *[v.alias(f"premium_{g}") for g, v in measures.items()])
    stats = valued.groupBy(key).agg(
        *[F.avg(f"premium_{g}").alias(f"mean_premium_{g}") for g in COVERAGE_GROUPS],
        *[F.max(f"premium_{g}").alias(f"max_premium_{g}") for g in COVERAGE_GROUPS],
    )
    med = wide_quantiles(valued, [key], {g: f"premium_{g}" for g in COVERAGE_GROUPS}, {"median": 0.5})
    out = null_safe_join(stats, med, [key], "left")
    cols = []
    for g in COVERAGE_GROUPS:
        cols += [f"mean_premium_{g}", F.col(f"median_{g}").alias(f"median_premium_{g}"), f"max_premium_{g}"]
    return out.select(key, *cols)


def model_claim_rate(lines: DataFrame, claims: DataFrame) -> DataFrame:
    key = "vehicle_make_and_model1"
    rates = _claim_rate(policy_frame(lines), claims, key)
    ranked = rank_sorted(rates, [F.col("claim_rate").desc(), F.col(key).asc_nulls_last()], "_rank")
    return ranked.select(key, "n_policies", "n_claimed", "claim_rate", (F.col("_rank") + 1).cast("int").alias("rate_rank"))


def model_profile(lines: DataFrame) -> DataFrame:
    return _mean_quartiles(
        policy_frame(lines), "vehicle_make_and_model1", {"engine": "engine", "qpt": "qpt", "repl": "repl"}
    )


def channel_premium(lines: DataFrame) -> DataFrame:
    key = "distribution_channel"
    pol = policy_frame(lines).where(F.col("_n_total") > 0)
    counts = pol.groupBy(key).agg(F.count("*").alias("n_policies"))
    mq = _mean_quartiles(pol, key, {"premium": "premium_total"})
    return null_safe_join(counts, mq, [key], "inner").select(
        key, "n_policies", "mean_premium", "q1_premium", "q2_premium", "q3_premium"
    )


def channel_replacement_cost(lines: DataFrame) -> DataFrame:
    return _mean_quartiles(policy_frame(lines), "distribution_channel", {"repl": "repl"})


def channel_claim_rate(lines: DataFrame, claims: DataFrame) -> DataFrame:
    return _claim_rate(policy_frame(lines), claims, "distribution_channel")


def channel_policies_approx(policy_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per channel over all raw rows (repeats do not matter)."""
    return (
        policy_lines.where(F.col("distribution_channel").isNotNull())
        .groupBy("distribution_channel")
        .agg(
            F.approx_count_distinct(PN, rsd).alias("approx_policies"),
            F.approx_count_distinct("insured_id", rsd).alias("approx_insured"),
        )
    )


def area_premium_quantiles_approx(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of policy premium per area from a mergeable sketch
    (rank error at most 1/accuracy of the area's policies)."""
    pol = policy_frame(lines).where(F.col("iply_area").isNotNull())
    q = F.percentile_approx("premium_all", [0.25, 0.5, 0.75], accuracy)
    return pol.groupBy("iply_area").agg(q.alias("_q")).select(
        "iply_area", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q2"), F.col("_q")[2].alias("q3")
    )


# ---- catalogue of the current lines ----------------------------------------


def coverage_code_histogram(lines: DataFrame) -> DataFrame:
    counts = lines.groupBy("insurance_coverage").agg(F.count("*").alias("n_lines"))
    total = lines.agg(F.count("*").alias("_total"))
    # The total is one row: broadcast it next to every code.
    return counts.join(F.broadcast(total), how="inner").select(
        "insurance_coverage", "n_lines", (F.col("n_lines") / F.col("_total")).alias("share")
    )


SUMMARY_COLUMNS = [
    "engine_displacement_cc",
    "qpt",
    "insured_amount1",
    "insured_amount2",
    "insured_amount3",
    "coverage_deductible_if_applied",
    "premium",
    "replacement_cost_of_insured_vehicle",
    "lia_class",
    "plia_acc",
    "pdmg_acc",
    "multiple_products",
    "manafactured_year_and_month",
]


def policy_line_summary(lines: DataFrame) -> DataFrame:
    from ratewise.operators.stats import long_form

    long = long_form(lines, [], {c: c for c in SUMMARY_COLUMNS})
    return long.groupBy(F.col("_m").alias("column_name")).agg(
        F.count("_v").alias("n"),
        F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("stddev"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
    )


CARDINALITY_COLUMNS = [
    "vehicle_make_and_model1",
    "vehicle_make_and_model2",
    "coding_of_vehicle_branding_type",
    "iply_area",
    "aassured_zip",
    "distribution_channel",
    "insurance_coverage",
]


def _text_long(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return df.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, value)")


def category_cardinality(lines: DataFrame) -> DataFrame:
    return _text_long(lines, CARDINALITY_COLUMNS).groupBy("column_name").agg(
        F.count_distinct("value").alias("n_distinct")
    )


CODE_COLUMNS = [
    "distribution_channel",
    "vehicle_make_and_model1",
    "vehicle_make_and_model2",
    "coding_of_vehicle_branding_type",
    "iply_area",
    "aassured_zip",
    "vehicle_identifier",
    "insured_id",
]


def category_codes(lines: DataFrame, claims: DataFrame) -> DataFrame:
    long = _text_long(lines, CODE_COLUMNS).unionByName(_text_long(claims, ["cause_of_loss"]))
    return dense_codes_by(long, "column_name", "value", "code")
