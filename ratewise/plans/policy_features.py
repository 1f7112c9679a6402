"""Per-policy features from current policy lines.

Every function takes the current-line DataFrame (see ``operators.current``)
and returns one row per ``policy_number``. Each is a single ``groupBy`` on
``policy_number``, which reuses the partitioning of the current lines, so no
extra shuffle is added. Policy-level attributes use ``earliest`` (the value of
the earliest line where it is non-null).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions import scalars as fx
from ratewise.functions.scalars import COVERAGE_GROUPS
from ratewise.operators.attributes import earliest, earliest_text
from ratewise.operators.codes import dense_codes
from ratewise.operators.stats import count_if, grouped_quantiles, mean_sum, stats6, wide_by_code

PN = "policy_number"


def _by_policy(lines: DataFrame, *aggs: Column) -> DataFrame:
    return lines.groupBy(PN).agg(*aggs)


def premium_stats(lines: DataFrame) -> DataFrame:
    return _by_policy(lines, *stats6("premium", "premium"))


def insured_amount_stats(lines: DataFrame) -> DataFrame:
    total = F.col("insured_amount1") + F.col("insured_amount2") + F.col("insured_amount3")
    aggs = []
    for i in (1, 2, 3):
        aggs += stats6(f"insured_amount{i}", f"amount{i}")
    return _by_policy(lines, *aggs, *mean_sum(total, "amount_total"))


def deductible_stats(lines: DataFrame) -> DataFrame:
    return _by_policy(lines, *stats6("coverage_deductible_if_applied", "deductible"))


HEAD_NUMERIC = [
    ("imported_or_domestic_car", "int"),
    ("qpt", "double"),
    ("replacement_cost_of_insured_vehicle", "double"),
    ("engine_displacement_cc", "double"),
    ("manafactured_year_and_month", "int"),
    ("multiple_products", "int"),
    ("lia_class", "double"),
    ("plia_acc", "double"),
    ("pdmg_acc", "double"),
]
HEAD_TEXT = ["fassured", "fsex", "fmarriage", "cancellation"]
EQUIPMENT = [f"fequipment{i}" for i in (1, 2, 3, 4, 5, 6, 9)]


def policy_head(lines: DataFrame) -> DataFrame:
    """Policy-level attributes; blank text counts as null; age from the earliest valid birth."""
    return _by_policy(
        lines,
        *[earliest(c, c) for c, _ in HEAD_NUMERIC],
        *[earliest_text(c) for c in HEAD_TEXT],
        *[earliest(c, c) for c in EQUIPMENT],
        earliest(fx.age_from_birth("ibirth"), "age"),
    )


def _group_is(name: str) -> Column:
    return fx.trimmed("main_insurance_coverage_group") == COVERAGE_GROUPS[name]


def coverage_group_counts(lines: DataFrame) -> DataFrame:
    counts = _by_policy(lines, *[count_if(_group_is(g), f"n_{g}") for g in COVERAGE_GROUPS])
    return counts.select(
        PN,
        *[f"n_{g}" for g in COVERAGE_GROUPS],
        *[fx.flag(F.col(f"n_{g}") > 0).alias(f"has_{g}") for g in COVERAGE_GROUPS],
    )


def coverage_count(lines: DataFrame) -> DataFrame:
    return _by_policy(lines, F.count("*").alias("n_coverages"))


def code_label(code: str) -> str:
    """Coverage code as a column-name fragment (``@`` -> ``at``, other symbols -> ``_``)."""
    return re.sub(r"[^0-9A-Za-z]", "_", code.replace("@", "at"))


PIVOT_MEASURES = {
    "premium": "premium",
    "amount1": "insured_amount1",
    "amount2": "insured_amount2",
    "amount3": "insured_amount3",
    "deductible": "coverage_deductible_if_applied",
}


def coverage_codes(lines: DataFrame) -> list[str]:
    """The distinct coverage codes (a small, fixed domain of tariff codes), sorted."""
    return sorted(r[0] for r in lines.select("insurance_coverage").distinct().collect() if r[0] is not None)


def coverage_premium_pivot(lines: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Mean premium, amounts and deductible per coverage code, one column per code x measure.

    Missing combinations are null.
    """
    codes = codes if codes is not None else coverage_codes(lines)
    names = {(c, m): f"mean_{m}_{code_label(c)}" for c in codes for m in PIVOT_MEASURES}
    return wide_by_code(lines, PN, "insurance_coverage", codes, {m: F.avg(c) for m, c in PIVOT_MEASURES.items()}, names)


def group_premium_pivot(lines: DataFrame) -> DataFrame:
    aggs = []
    for g in COVERAGE_GROUPS:
        aggs += mean_sum(F.when(_group_is(g), F.col("premium")), f"premium_{g}")
    return _by_policy(lines, *aggs)


def zero_amount_no_future(lines: DataFrame) -> DataFrame:
    zero = (F.col("insured_amount1") + F.col("insured_amount2") + F.col("insured_amount3")) == 0
    counts = _by_policy(lines, count_if(zero, "n_zero_amount"), F.count("*").alias("_n"))
    return counts.select(PN, "n_zero_amount", fx.flag(F.col("n_zero_amount") == F.col("_n")).alias("no_future"))


def zero_premium_count(lines: DataFrame) -> DataFrame:
    return _by_policy(lines, count_if(F.col("premium") == 0, "n_zero_premium"))


def withdrawn_counts(lines: DataFrame) -> DataFrame:
    d = F.col("coverage_deductible_if_applied")
    return _by_policy(lines, count_if(d == 0, "n_no_deductible"), count_if(d < 0, "n_withdrawn"))


def _in_force_premium() -> Column:
    """Premium, counted as 0 on coverages not in force (insured amount 3 = 0)."""
    return F.when(F.col("insured_amount3") == 0, F.lit(0.0)).otherwise(F.col("premium"))


def _profile10(v: Column, prefix: str, n: Column) -> list[Column]:
    q = F.percentile(v, [0.25, 0.5, 0.75])
    return [
        F.sum(v).alias(f"{prefix}_sum"),
        F.max(v).alias(f"{prefix}_max"),
        F.min(v).alias(f"{prefix}_min"),
        q[0].alias(f"{prefix}_q1"),
        q[1].alias(f"{prefix}_q2"),
        q[2].alias(f"{prefix}_q3"),
        (q[2] - q[0]).alias(f"{prefix}_iqr"),
        F.when(F.count(v) == 1, F.lit(0.0)).otherwise(F.stddev_samp(v)).alias(f"{prefix}_sd"),
        F.avg(v).alias(f"{prefix}_mean"),
        n.alias(f"{prefix}_n"),
    ]


def premium_profile10(lines: DataFrame) -> DataFrame:
    return _by_policy(lines, *_profile10(_in_force_premium(), "premium", F.count("*")))


def group_profile10(lines: DataFrame) -> DataFrame:
    """Ten premium statistics per main coverage group, spread wide; a group a policy lacks is 0."""
    aggs = []
    for g in COVERAGE_GROUPS:
        in_group = _group_is(g)
        aggs += _profile10(F.when(in_group, _in_force_premium()), f"premium_{g}", count_if(in_group, "_"))
    wide = _by_policy(lines, *aggs)
    return wide.fillna(0)


# Named coverages and the columns kept for each (lines in force only); the
# 05N deductible defaults to 30 when absent, every other missing value to 0.
COVERAGE_DETAIL = {
    "16G": ["amt1", "amt3", "premm", "times"],
    "16P": ["amt", "premm"],
    "29K": ["amt", "premm"],
    "29B": ["amt", "premm"],
    "18@": ["amt1", "amt3", "premm", "times"],
    "12L": ["amt1", "amt3", "premm", "times"],
    "15F": ["amt3", "premm"],
    "04M": ["amt", "premm", "ddctb"],
    "05E": ["amt1", "amt3", "premm"],
    "05N": ["amt", "premm", "ddctb"],
    "09@": ["amt", "premm"],
}
def _detail_value(field: str) -> Column:
    return {
        "amt": F.col("insured_amount3"),
        "amt1": F.col("insured_amount1"),
        "amt3": F.col("insured_amount3"),
        "premm": F.col("premium"),
        "times": F.try_divide(F.col("insured_amount3"), F.col("insured_amount1")),
        "ddctb": F.col("coverage_deductible_if_applied"),
    }[field]


def coverage_detail(lines: DataFrame) -> DataFrame:
    aggs, fills = [], {}
    code = fx.trimmed("insurance_coverage")
    for c, fields in COVERAGE_DETAIL.items():
        hit = (code == c) & (F.col("insured_amount3") != 0)
        for f in fields:
            name = f"IC_{code_label(c)}_{f}"
            aggs.append(F.max(F.when(hit, _detail_value(f))).alias(name))
            fills[name] = 30.0 if (c, f) == ("05N", "ddctb") else 0.0
    return _by_policy(lines, *aggs).fillna(fills)


def _policy_birth(lines: DataFrame) -> DataFrame:
    """Policy ibirth, dbirth and fsex: each the earliest non-null text as written."""
    return _by_policy(lines, earliest("ibirth", "ibirth"), earliest("dbirth", "dbirth"), earliest("fsex", "fsex"))


def policy_age_bands(lines: DataFrame) -> DataFrame:
    base = _policy_birth(lines)
    im, iy = fx.month_year_parts("ibirth")
    dm, dy = fx.month_year_parts("dbirth")
    age = (F.lit(fx.AS_OF_YEAR) - iy).cast("int")
    d_age = (F.lit(fx.AS_OF_YEAR) - dy).cast("int")
    return base.select(
        PN,
        age.alias("age"),
        d_age.alias("d_age"),
        fx.age_class(age).alias("age_class"),
        fx.age_class(d_age).alias("d_age_class"),
        F.coalesce(im, F.lit(0)).alias("ibirth_month"),
        F.coalesce(dm, F.lit(0)).alias("dbirth_month"),
        (d_age - age).alias("d_age_minus_age"),
    )


def sex_age_band(lines: DataFrame) -> DataFrame:
    base = _policy_birth(lines)
    sex = fx.trimmed("fsex")
    age = fx.age_from_birth("ibirth")
    return base.select(
        PN,
        F.when(sex.isin("1", "2"), sex).otherwise(F.lit("1")).alias("sex_gp"),
        fx.age_group_label(age).alias("iage_gp"),
    )


def human_coefficients(lines: DataFrame) -> DataFrame:
    base = _policy_birth(lines)
    cls = fx.age_class(fx.age_from_birth("ibirth"))
    sex = fx.trimmed("fsex")
    return base.select(
        PN,
        fx.tariff(fx.THIRD_HUMAN_COEFFICIENT, sex, cls).alias("third_human_coefficient"),
        fx.tariff(fx.HUMAN_COEFFICIENT, sex, cls).alias("human_coefficient"),
    )


def _vehicle(lines: DataFrame) -> DataFrame:
    return _by_policy(
        lines,
        earliest("engine_displacement_cc", "e"),
        earliest("qpt", "q"),
        earliest("replacement_cost_of_insured_vehicle", "r"),
        earliest("manafactured_year_and_month", "year"),
    )


def engine_class(lines: DataFrame) -> DataFrame:
    return _vehicle(lines).select(PN, fx.engine_class(F.col("e")).alias("engine_class"))


def vehicle_class(lines: DataFrame) -> DataFrame:
    v = _vehicle(lines)
    return v.select(
        PN,
        fx.motor_car_truck(F.col("q")).alias("is_motor_car_truck"),
        fx.motorcycle_type(F.col("q"), F.col("e")).alias("vehicle_type"),
    )


def vehicle_bands(lines: DataFrame) -> DataFrame:
    v = _vehicle(lines)
    car_age = (F.lit(fx.AS_OF_YEAR) - F.col("year")).cast("int")
    return v.select(
        PN,
        car_age.alias("car_age"),
        fx.car_mgf_group(car_age).alias("car_mgf_gp"),
        fx.car_age_group(car_age).alias("car_age_gp"),
        fx.seat_group(F.col("q")).alias("qpt_gp"),
        fx.displacement_group(F.col("e")).alias("ed_gp"),
    )


def legal_person(lines: DataFrame) -> DataFrame:
    base = _by_policy(lines, earliest("fassured", "fassured"))
    return base.select(PN, fx.flag(~F.coalesce(fx.trimmed("fassured").isin("1", "3"), F.lit(False))).alias("legal_person"))


def prior_flag(lines: DataFrame) -> DataFrame:
    base = _by_policy(lines, count_if(fx.blank_to_null("prior_policy_number").isNotNull(), "_n_prior"))
    has = fx.flag(F.col("_n_prior") > 0)
    return base.select(PN, has.alias("has_prior"), (1 - has).alias("is_new"))


def equipment_note(lines: DataFrame) -> DataFrame:
    notes = _by_policy(lines, earliest("nequipment9", "raw_note")).select(
        PN, fx.strip_all_space("raw_note").alias("note")
    )
    codes = dense_codes(notes, "note", "note_code")
    return notes.join(codes, "note", "left").select(
        PN, "note", "note_code", fx.flag(F.col("note").isNotNull()).alias("has_note")
    )


def depreciation_limits(lines: DataFrame) -> DataFrame:
    r = F.col("r")
    base = _by_policy(lines, earliest("replacement_cost_of_insured_vehicle", "r"))
    return base.select(PN, (r * 0.10).alias("repl_10pct"), (r * 0.05).alias("repl_5pct"), (r * 0.02).alias("repl_2pct"))


def _line_ages(lines: DataFrame) -> DataFrame:
    """Lines with the policy's age and d_age attached (policy value over all its lines)."""
    ages = policy_age_bands(lines).select(PN, "age", "d_age")
    return lines.join(ages, PN)


def age_interactions(lines: DataFrame) -> DataFrame:
    """Products of insured and driver age with premium, engine, year, value and tariff coefficients.

    Line-level products with premium get six statistics; the rest are policy-level.
    """
    la = _line_ages(lines)
    age, d_age = F.col("age").cast("double"), F.col("d_age").cast("double")
    return la.groupBy(PN).agg(
        F.first("age").alias("age"),
        F.first("d_age").alias("d_age"),
        (F.first(age) * F.first(d_age)).alias("age_x_d_age"),
        (F.first(age) + F.first(d_age)).alias("age_plus_d_age"),
        *stats6(F.col("premium") * age, "premium_x_age"),
        *stats6(F.col("premium") * d_age, "premium_x_d_age"),
        (earliest("engine_displacement_cc", "_e") * F.first(age)).alias("engine_x_age"),
        (earliest("engine_displacement_cc", "_e") * F.first(d_age)).alias("engine_x_d_age"),
        (earliest("manafactured_year_and_month", "_y") * F.first(age)).alias("year_x_age"),
        (earliest("manafactured_year_and_month", "_y") * F.first(d_age)).alias("year_x_d_age"),
        (earliest("replacement_cost_of_insured_vehicle", "_r") * F.first(age)).alias("repl_x_age"),
        (earliest("replacement_cost_of_insured_vehicle", "_r") * F.first(d_age)).alias("repl_x_d_age"),
        (earliest("lia_class", "_l") * F.first(age)).alias("lia_class_x_age"),
        (earliest("plia_acc", "_p") * F.first(age)).alias("plia_acc_x_age"),
        (earliest("pdmg_acc", "_d") * F.first(age)).alias("pdmg_acc_x_age"),
    )


def premium_interactions(lines: DataFrame) -> DataFrame:
    p, r, e = F.col("premium"), F.col("replacement_cost_of_insured_vehicle"), F.col("engine_displacement_cc")
    return _by_policy(
        lines,
        *stats6(F.try_divide(r, p), "repl_per_premium"),
        *stats6(r * p, "repl_x_premium"),
        *stats6(e * p, "engine_x_premium"),
    )


def coefficient_factors() -> dict[str, Column]:
    lia, plia, pdmg, eng = (F.col(c) for c in ("lia_class", "plia_acc", "pdmg_acc", "engine_displacement_cc"))
    return {
        "lia_class": lia,
        "plia_acc": plia,
        "pdmg_acc": pdmg,
        "acc": pdmg + plia,
        "lia": lia + plia,
        "plia_lia_class": plia * lia,
        "pdmg_lia_class": pdmg * lia,
        "pdmg_plia": pdmg * plia,
        "pdmg_plia_lia_class": pdmg * plia * lia,
        "engine_pdmg": eng * pdmg,
        "engine_plia": eng * plia,
        "engine_lia_class": eng * lia,
    }


def coefficient_premium(lines: DataFrame) -> DataFrame:
    aggs = []
    for name, factor in coefficient_factors().items():
        aggs += mean_sum(factor * F.col("premium"), f"{name}_premium")
    return _by_policy(lines, *aggs)


def seat_engine_interactions(lines: DataFrame) -> DataFrame:
    v = _vehicle(lines)
    q, e, r = F.col("q"), F.col("e"), F.col("r")
    car_age = F.lit(fx.AS_OF_YEAR) - F.col("year")
    return v.select(
        PN,
        (q * e).alias("qpt_engine"),
        (q * r).alias("qpt_repl"),
        (q * car_age).alias("qpt_car_age"),
        (-r * car_age).alias("neg_repl_car_age"),
    )


def code_premium(lines: DataFrame) -> DataFrame:
    area_codes = dense_codes(lines, "iply_area", "area_code")
    coded = lines.join(area_codes, "iply_area", "left")
    p = F.col("premium")
    return coded.groupBy(PN).agg(
        *mean_sum(F.col("imported_or_domestic_car") * p, "import_x_premium"),
        *mean_sum(F.col("area_code") * p, "area_x_premium"),
    )


def age_times_premium(lines: DataFrame) -> DataFrame:
    base = _by_policy(lines, earliest("ibirth", "ibirth"), F.sum("premium").alias("tot_premium")).withColumn(
        "age", fx.age_from_birth("ibirth").cast("double")
    )
    median = grouped_quantiles(base, [], "age", {"median_age": 0.5})
    # The global median is a single row: broadcast it to every policy.
    filled = base.join(F.broadcast(median), how="left")
    age_filled = F.coalesce(F.col("age"), F.col("median_age"))
    return filled.select(
        PN,
        age_filled.alias("age_filled"),
        F.col("tot_premium"),
        (age_filled * F.col("tot_premium")).alias("age_x_premium"),
    )
