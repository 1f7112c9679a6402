"""The three wide feature tables and the join between them.

* ``policy_feature_table``: per spine policy, aggregates of current lines and
  claim rows, entity codes, cluster ids, principal components, hash features
  and out-of-fold target means.
* ``abt_feature_table``: per spine policy, area / model / channel statistics,
  coverage detail, premium profiles, bands, claim flags and portfolio counts.
* ``merged_feature_table``: the two joined, plus tariffs, identifiers,
  differences and claim history.

All take current lines and claim rows as ``prepared`` returns them: stored once,
in buckets of ``policy_number``. Every per-policy block then reads the few columns
that it aggregates, without a shuffle. A few blocks at a time are joined and
stored, so that no task holds the sort and hash buffers of all of them. Parts that
don't need each other are computed at the same time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.codes import dense_codes
from ratewise.operators.stats import null_safe_join
from ratewise.plans import claim_features as cf
from ratewise.plans import clusters as cl
from ratewise.plans import components as pc
from ratewise.plans import encoders as enc
from ratewise.plans import entity_features as ef
from ratewise.plans import policy_features as pf
from ratewise.plans import targets as tg
from ratewise.session import bucketed, together

PN = "policy_number"
BLOCKS_AT_ONCE = 5


def _attach_all(base: DataFrame, blocks: dict[str, DataFrame]) -> DataFrame:
    """Left-join each block on policy_number; a column whose name is taken gets its block's name in front."""
    parts, taken = [], set(base.columns)
    named = list(blocks.items())
    for start in range(0, len(named), BLOCKS_AT_ONCE):
        part = base.select(PN)
        for name, block in named[start : start + BLOCKS_AT_ONCE]:
            names = {c: f"{name}_{c}" if c in taken else c for c in block.columns if c != PN}
            if taken & set(names.values()):
                raise ValueError(f"{name}: columns {sorted(taken & set(names.values()))} exist already")
            part = part.join(block.select(PN, *[F.col(c).alias(n) for c, n in names.items()]), PN, "left")
            taken |= set(names.values())
        parts.append(part)
    for part in together(base.sparkSession, [partial(bucketed, part, PN, "features") for part in parts]):
        base = base.join(part, PN, "left")
    return base


def _blocks(functions: list[Callable[..., DataFrame]], *tables: DataFrame) -> dict[str, DataFrame]:
    return {f.__name__: f(*tables) for f in functions}


def _entity_keys(lines: DataFrame) -> DataFrame:
    """Each policy's entity keys, stored because many blocks join them."""
    keys = ef.policy_frame(lines).select(PN, "distribution_channel", "iply_area", "aassured_zip", "vehicle_make_and_model1")
    return bucketed(keys, PN, "entity_keys")


def _attach_by_key(keys: DataFrame, table: DataFrame, key: str, prefix: str) -> DataFrame:
    renamed = table.select(key, *[F.col(c).alias(f"{prefix}_{c}") for c in table.columns if c != key])
    return null_safe_join(keys.select(PN, key), renamed, [key], "left").drop(key)


def prepared(lines: DataFrame, claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store current lines and claim rows once for a table build."""
    tables = {"current_lines": lines, "claim_rows": claims}
    return tuple(together(lines.sparkSession, [partial(bucketed, table, PN, name) for name, table in tables.items()]))


ENTITY_KEYS = {
    "channel": "distribution_channel",
    "area": "iply_area",
    "zip": "aassured_zip",
    "model1": "vehicle_make_and_model1",
}


def policy_feature_table(lines: DataFrame, claims: DataFrame, spine: DataFrame) -> DataFrame:
    keys = _entity_keys(lines)
    blocks = _blocks(
        [
            pf.premium_stats,
            pf.insured_amount_stats,
            pf.deductible_stats,
            pf.policy_head,
            pf.coverage_group_counts,
            pf.coverage_count,
            pf.group_premium_pivot,
            pf.zero_amount_no_future,
            pf.zero_premium_count,
            pf.withdrawn_counts,
            pf.policy_age_bands,
            pf.vehicle_class,
            pf.legal_person,
            pf.prior_flag,
            pf.age_interactions,
            pf.premium_interactions,
            pf.coefficient_premium,
            pf.seat_engine_interactions,
            pf.code_premium,
            enc.hash_encode,
        ],
        lines,
    )
    blocks |= _blocks(
        [
            cf.claim_count,
            cf.claim_loss_stats,
            cf.claim_recovery,
            cf.claim_deductible_fault,
            cf.claim_driver_age,
            cf.claim_category_counts,
            cf.claimants_per_claim,
            cf.no_fault_share,
            cf.claim_gap_stats,
            cf.claims_by_nature_relation,
        ],
        claims,
        spine,
    )
    blocks |= _blocks([cf.at_fault_premium, cf.status_change, cf.claim_exposure_products, cf.ratios], claims, lines, spine)
    blocks |= _blocks([tg.oof_model_premium_mean, tg.oof_model_next_premium_mean, tg.oof_coverage_profile], lines, spine)
    for name, key in ENTITY_KEYS.items():
        blocks[f"{name}_codes"] = _attach_by_key(keys, dense_codes(lines, key, "code"), key, name)
    clusterings = {"channel": cl.channel_clusters, "area": cl.area_clusters, "zip": cl.zip_clusters, "model1": cl.model1_clusters}
    finds = [partial(find, lines) for find in (*clusterings.values(), cl.zip_short_clusters)]
    projections = [partial(pc.coverage_pca, lines, spine), partial(pc.claim_pca, claims, spine)]
    *clusters, short, coverage, claim = together(spine.sparkSession, [*finds, *projections])
    for (name, find), found in zip(clusterings.items(), clusters):
        blocks[find.__name__] = _attach_by_key(keys, found, ENTITY_KEYS[name], name)
    short = short.withColumnRenamed("cluster", "short_cluster")
    blocks["zip_short_clusters"] = _attach_by_key(keys, short, "aassured_zip", "zip")
    for name, (scores, _) in (("coverage", coverage), ("claim", claim)):
        blocks[f"{name}_pca"] = scores.select(PN, *[F.col(c).alias(f"{name}_{c}") for c in scores.columns if c != PN])
    return _attach_all(spine.select(PN, "split"), blocks)


def abt_feature_table(lines: DataFrame, claims: DataFrame, spine: DataFrame, exclusions: DataFrame) -> DataFrame:
    keys = _entity_keys(lines)
    clean = tg.training_set_clean(spine, exclusions, lines).select(PN, F.lit(1).alias("in_model_spine"), "label")
    blocks = {"training_set_clean": clean}
    blocks |= _blocks(
        [
            pf.coverage_detail,
            pf.group_profile10,
            pf.premium_profile10,
            pf.sex_age_band,
            pf.vehicle_bands,
            pf.age_times_premium,
            ef.insured_portfolio,
        ],
        lines,
    )
    blocks |= _blocks([cf.paid_totals], claims, spine) | _blocks([ef.is_claim_flags], lines, claims)
    by_line = {
        "area": [ef.area_premium_quartiles, ef.area_replacement_cost],
        "model": [ef.model_group_premium, ef.model_profile],
        "channel": [ef.channel_premium, ef.channel_replacement_cost],
    }
    by_claim = {"area": ef.area_claim_rate, "model": ef.model_claim_rate, "channel": ef.channel_claim_rate}
    for name, key in (("area", "iply_area"), ("model", "vehicle_make_and_model1"), ("channel", "distribution_channel")):
        tables = _blocks(by_line[name], lines) | _blocks([by_claim[name]], lines, claims)
        blocks |= {block: _attach_by_key(keys, table, key, name) for block, table in tables.items()}
    return _attach_all(spine.select(PN, "split"), blocks).fillna(0, subset=["in_model_spine"])


# Columns of the second table carried into the first by ``abt_join``: coverage
# detail, premium profile, bands, claim flags and paid totals.
ABT_JOIN_PREFIXES = ("IC_", "premium_sum", "premium_mean", "premium_sd", "premium_n")
ABT_JOIN_COLUMNS = [
    "sex_gp",
    "iage_gp",
    "car_mgf_gp",
    "car_age_gp",
    "qpt_gp",
    "ed_gp",
    "paid_loss",
    "paid_expenses",
    "paid_tot",
    "is_claim",
    "is_claim_by_person",
    "is_claim_by_car",
    "age_x_premium",
]


def abt_join(policy_table: DataFrame, abt_table: DataFrame) -> DataFrame:
    """The first table with the named columns of the second; those whose names are taken start with ``abt_``."""
    named = [c for c in abt_table.columns if c in ABT_JOIN_COLUMNS or c.startswith(ABT_JOIN_PREFIXES)]
    carried = [F.col(c).alias(f"abt_{c}" if c in policy_table.columns else c) for c in named]
    return policy_table.join(abt_table.select(PN, *carried), PN, "left")


def joined_feature_tables(lines: DataFrame, claims: DataFrame, spine: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Both feature tables, computed at the same time, as ``abt_join`` joins them."""
    tables = [partial(policy_feature_table, lines, claims, spine), partial(abt_feature_table, lines, claims, spine, exclusions)]
    return abt_join(*together(spine.sparkSession, tables))


def merged_feature_table(
    lines: DataFrame, claims: DataFrame, spine: DataFrame, exclusions: DataFrame
) -> DataFrame:
    joined = joined_feature_tables(lines, claims, spine, exclusions)
    ids = ef.policy_entities(lines).join(dense_codes(lines, "insured_id", "insured_code"), "insured_id", "left").join(
        dense_codes(lines.withColumnRenamed("vehicle_identifier", "vehicle"), "vehicle", "vehicle_code"), "vehicle", "left"
    )
    blocks = _blocks([pf.human_coefficients, pf.engine_class, pf.depreciation_limits, ef.vehicle_portfolio], lines)
    blocks |= {
        "equipment_note": pf.equipment_note(lines).drop("note"),
        "entity_claim_history": ef.entity_claim_history(lines, claims),
        "cause_flags": cf.cause_flags(claims, spine),
        "premium_coefficient_products": cf.premium_coefficient_products(claims, lines, spine),
        "codes": ids.select(PN, "insured_code", "vehicle_code"),
    }
    return _attach_all(bucketed(joined, PN, "joined"), blocks)
