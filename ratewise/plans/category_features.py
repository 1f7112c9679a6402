"""Features from category codes: import codes, coverage groups, claim categories, and products of codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions import scalars as fx
from ratewise.operators.attributes import earliest
from ratewise.operators.codes import dense_codes_by
from ratewise.operators.stats import count_if, mean_sum
from ratewise.plans.claim_features import CATEGORY_COUNTS, PN

IMPORT_CODES = (10, 20, 21, 22, 23, 24, 30, 40, 50, 90)


def import_code_counts(lines: DataFrame) -> DataFrame:
    """Per policy: lines with each import code, and whether it has any."""
    counts = lines.groupBy(PN).agg(*[count_if(F.col("imported_or_domestic_car") == k, f"n_import_{k}") for k in IMPORT_CODES])
    return counts.select("*", *[fx.flag(F.col(f"n_import_{k}") > 0).alias(f"has_import_{k}") for k in IMPORT_CODES])


def group_amount_pivot(lines: DataFrame) -> DataFrame:
    """Per policy: mean and sum of insured amounts and deductible within each main coverage group."""
    amounts = ["insured_amount1", "insured_amount2", "insured_amount3"]
    measures = {"insured_amount_total": sum(map(F.col, amounts[1:]), F.col(amounts[0])), **{a: F.col(a) for a in amounts}, "deductible": F.col("coverage_deductible_if_applied")}
    group = fx.trimmed("main_insurance_coverage_group")
    aggs = [c for m, v in measures.items() for g, label in fx.COVERAGE_GROUPS.items() for c in mean_sum(F.when(group == label, v), f"{m}_{g}")]
    return lines.groupBy(PN).agg(*aggs)


def _coded(text: str, codes: dict[str, int], blank: int) -> Column:
    """The code of a trimmed text; ``blank`` for null or blank text, null for any other."""
    value = fx.trimmed(text)
    out = F.when(value.isNull() | (value == ""), blank)
    for label, code in codes.items():
        out = out.when(value == label, code)
    return out


def cleaning_policy(lines: DataFrame) -> DataFrame:
    """Every line with cleaned codes, ages, coefficient sums and the total insured amount."""
    insured = fx.trimmed("fassured")
    return lines.select(
        "*",
        _coded("fsex", {"1": 1, "2": 2}, 0).alias("sex_code"),
        _coded("fmarriage", {"1": 1, "2": 2}, 0).alias("marriage_code"),
        _coded("cancellation", {"Y": 0}, 1).alias("cancellation_code"),
        F.when(insured == "6", "2").when(insured != "", insured).alias("insured_type"),
        fx.age_from_birth("ibirth").alias("age"),
        fx.age_from_birth("dbirth").alias("d_age"),
        (F.lit(fx.AS_OF_YEAR) - F.col("manafactured_year_and_month")).alias("car_age"),
        (F.col("lia_class") + F.col("plia_acc")).alias("lia"),
        (F.col("pdmg_acc") + F.col("plia_acc")).alias("acc"),
        (F.col("insured_amount1") + F.col("insured_amount2") + F.col("insured_amount3")).alias("insured_amount"),
    )


def claim_category_flags(claims: DataFrame, spine: DataFrame) -> DataFrame:
    """Per spine policy: whether any of its claim rows has each category value; null without claim rows."""
    status = F.lower(fx.trimmed("claim_status"))
    held = {f"{name}_{k}": F.col(c) == k for name, c, values in CATEGORY_COUNTS for k in values}
    held |= {"status_closed": status == "closed", "status_open": status == "open"}
    flags = claims.groupBy(PN).agg(*[F.max(fx.flag(cond)).alias(f"has_{name}") for name, cond in held.items()])
    return spine.select(PN).join(flags, PN, "left")


def claim_code_counts(claims: DataFrame, spine: DataFrame) -> DataFrame:
    """Claim rows of each spine policy by claimed coverage, accident area and cause of loss."""
    known = claims.join(spine.select(PN), PN, "left_semi")
    values = known.unpivot(PN, ["coverage", "accident_area", "cause_of_loss"], "category", "value").where("value is not null")
    return values.groupBy(PN, "category", "value").agg(F.count("*").alias("n_rows"))


CODED = ["vehicle_make_and_model1", "vehicle_make_and_model2", "coding_of_vehicle_branding_type", "distribution_channel"]


def code_interactions(claims: DataFrame, lines: DataFrame, spine: DataFrame) -> DataFrame:
    """Per spine policy: products of its vehicle codes, of channel code and loaded premium, and of claim deductible and premium."""
    codes = dense_codes_by(lines.unpivot([], CODED, "column", "value"), "column", "value")
    loaded = (F.col("pdmg_acc") + F.col("plia_acc")) * F.col("premium")
    policies = lines.groupBy(PN).agg(*[earliest(c, c) for c in CODED], F.sum(loaded).alias("loaded"), F.sum("premium").alias("premium"))
    for c in CODED:
        own = codes.where(F.col("column") == c).select(F.col("value").alias(c), F.col("code").cast("long").alias(f"{c}_code"))
        policies = policies.join(own, c, "left")
    model, submodel, kind, channel = (F.col(f"{c}_code") for c in CODED)
    deductible = claims.groupBy(PN).agg(F.sum("deductible").alias("deductible"))
    return spine.select(PN).join(policies, PN, "left").join(deductible, PN, "left").select(
        PN,
        (model * submodel).alias("model_product"),
        (model * submodel * kind).alias("model_type_product"),
        (channel * F.col("loaded")).alias("channel_x_acc_premium"),
        (F.col("deductible") * F.col("premium")).alias("deductible_x_premium"),
    )
