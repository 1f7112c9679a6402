"""Runnable jobs: each takes (spark, data_dir) and returns a lazy DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``
(policy_lines, claim_lines, renewal_spine, policy_exclusions,
premium_submissions). The jobs read them, apply the cleaning rules and call
the plan functions in ``ratewise.plans``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.plans import claim_features as cf
from ratewise.plans import clusters as cl
from ratewise.plans import components as pc
from ratewise.plans import encoders as enc
from ratewise.plans import feature_tables as ft
from ratewise.plans import folds as fo
from ratewise.plans import meta_store as ms
from ratewise.plans import modelling as md
from ratewise.plans import entity_features as ef
from ratewise.plans import category_features as ca
from ratewise.plans import policy_features as pf
from ratewise.plans import portfolio as po
from ratewise.plans import reconciliation as rc
from ratewise.plans import targets as tg
from ratewise.session import run_folder, stored
from ratewise.sources import exchange, ingest
from ratewise.sources.tables import POLICY_LINES, Tables, table_path
from ratewise.streaming import lines as stream

log = logging.getLogger(__name__)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).current_lines()


# ---- policy features (current lines -> one row per policy) -----------------


def premium_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.premium_stats(_lines(spark, data_dir))


def insured_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.insured_amount_stats(_lines(spark, data_dir))


def deductible_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.deductible_stats(_lines(spark, data_dir))


def policy_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.policy_head(_lines(spark, data_dir))


def coverage_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.coverage_group_counts(_lines(spark, data_dir))


def coverage_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.coverage_count(_lines(spark, data_dir))


def coverage_premium_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.coverage_premium_pivot(_lines(spark, data_dir))


def group_premium_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.group_premium_pivot(_lines(spark, data_dir))


def zero_amount_no_future(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.zero_amount_no_future(_lines(spark, data_dir))


def zero_premium_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.zero_premium_count(_lines(spark, data_dir))


def withdrawn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.withdrawn_counts(_lines(spark, data_dir))


def premium_profile10(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.premium_profile10(_lines(spark, data_dir))


def group_profile10(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.group_profile10(_lines(spark, data_dir))


def coverage_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.coverage_detail(_lines(spark, data_dir))


def policy_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.policy_age_bands(_lines(spark, data_dir))


def sex_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.sex_age_band(_lines(spark, data_dir))


def human_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.human_coefficients(_lines(spark, data_dir))


def engine_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.engine_class(_lines(spark, data_dir))


def vehicle_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.vehicle_class(_lines(spark, data_dir))


def vehicle_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.vehicle_bands(_lines(spark, data_dir))


def legal_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.legal_person(_lines(spark, data_dir))


def prior_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.prior_flag(_lines(spark, data_dir))


def equipment_note(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.equipment_note(_lines(spark, data_dir))


def depreciation_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.depreciation_limits(_lines(spark, data_dir))


def age_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.age_interactions(_lines(spark, data_dir))


def premium_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.premium_interactions(_lines(spark, data_dir))


def coefficient_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.coefficient_premium(_lines(spark, data_dir))


def seat_engine_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.seat_engine_interactions(_lines(spark, data_dir))


def code_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.code_premium(_lines(spark, data_dir))


def age_times_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.age_times_premium(_lines(spark, data_dir))


# ---- claim features (claim rows -> one row per spine policy) ---------------


def _claims_spine(spine_data: str, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, spine_data)
    return t.claim_rows(), t.renewal_spine


def claim_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.claim_count(*_claims_spine(data_dir, spark))


def claim_loss_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.claim_loss_stats(*_claims_spine(data_dir, spark))


def claim_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.claim_recovery(*_claims_spine(data_dir, spark))


def claim_deductible_fault(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.claim_deductible_fault(*_claims_spine(data_dir, spark))


def claim_driver_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.claim_driver_age(*_claims_spine(data_dir, spark))


def claim_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.claim_category_counts(*_claims_spine(data_dir, spark))


def claimants_per_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.claimants_per_claim(*_claims_spine(data_dir, spark))


def no_fault_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.no_fault_share(*_claims_spine(data_dir, spark))


def claim_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.claim_gap_stats(*_claims_spine(data_dir, spark))


def cause_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.cause_flags(*_claims_spine(data_dir, spark))


def claim_coverage_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.claim_coverage_pivots(*_claims_spine(data_dir, spark))


def paid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.paid_totals(*_claims_spine(data_dir, spark))


def claims_by_nature_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.claims_by_nature_relation(*_claims_spine(data_dir, spark))


def cleaning_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.cleaning_claim(Tables(spark, data_dir).claim_rows())


def at_fault_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cf.at_fault_premium(t.claim_rows(), t.current_lines(), t.renewal_spine)


def claim_to_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cf.claim_to_coverage(t.claim_rows(), t.current_lines())


def status_change(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cf.status_change(t.claim_rows(), t.current_lines(), t.renewal_spine)


# ---- entity statistics and catalogue ---------------------------------------


def _lines_claims(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, data_dir)
    return t.current_lines(), t.claim_rows()


def entity_claim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.entity_claim_history(*_lines_claims(spark, data_dir))


def is_claim_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.is_claim_flags(*_lines_claims(spark, data_dir))


def insured_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.insured_portfolio(_lines(spark, data_dir))


def vehicle_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.vehicle_portfolio(_lines(spark, data_dir))


def channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.channel_profile(_lines(spark, data_dir))


def area_premium_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.area_premium_quartiles(_lines(spark, data_dir))


def area_claim_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.area_claim_rate(*_lines_claims(spark, data_dir))


def area_replacement_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.area_replacement_cost(_lines(spark, data_dir))


def model_group_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.model_group_premium(_lines(spark, data_dir))


def model_claim_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.model_claim_rate(*_lines_claims(spark, data_dir))


def model_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.model_profile(_lines(spark, data_dir))


def channel_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.channel_premium(_lines(spark, data_dir))


def channel_replacement_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.channel_replacement_cost(_lines(spark, data_dir))


def channel_claim_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.channel_claim_rate(*_lines_claims(spark, data_dir))


def channel_policies_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.channel_policies_approx(Tables(spark, data_dir).policy_lines)


def area_premium_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.area_premium_quantiles_approx(_lines(spark, data_dir))


def coverage_code_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.coverage_code_histogram(_lines(spark, data_dir))


def policy_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.policy_line_summary(_lines(spark, data_dir))


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.category_cardinality(_lines(spark, data_dir))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.category_codes(*_lines_claims(spark, data_dir))


# ---- claim x policy products -----------------------------------------------


def _claims_lines_spine(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = Tables(spark, data_dir)
    return t.claim_rows(), t.current_lines(), t.renewal_spine


def claim_exposure_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.claim_exposure_products(*_claims_lines_spine(spark, data_dir))


def premium_coefficient_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.premium_coefficient_products(*_claims_lines_spine(spark, data_dir))


def ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.ratios(*_claims_lines_spine(spark, data_dir))


# ---- modelling spine, folds, out-of-fold targets, ensemble -------------------


def training_set_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stored(tg.training_set_clean(t.renewal_spine, t.policy_exclusions, t.current_lines()), "training-set")


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return tg.fold_assignment(Tables(spark, data_dir).renewal_spine, k=5)


def stratified_group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three folds of training policies with equal shares of renewals and no linked policies apart."""
    t = Tables(spark, data_dir)
    return fo.stratified_group_folds(t.current_lines(), t.renewal_spine, k=3)


def oof_model_premium_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return tg.oof_model_premium_mean(t.current_lines(), t.renewal_spine)


def oof_model_next_premium_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return tg.oof_model_next_premium_mean(t.current_lines(), t.renewal_spine)


def oof_coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return tg.oof_coverage_profile(t.current_lines(), t.renewal_spine)


def zero_vote_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(tg.zero_vote_ensemble(Tables(spark, data_dir).premium_submissions), "ensemble")


# ---- ingest (batch and streaming) -------------------------------------------


def policy_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current-line table and the rows without a key to a new shared folder; returns the table."""
    target = run_folder(spark, "policy-lines")
    log.info("policy lines: %s", ingest.ingest_policy_lines(spark, table_path(data_dir, "policy_lines"), target))
    return spark.read.parquet(f"{target}/current")


def claim_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean claim lines and the rows without a key to a new shared folder; returns the table."""
    target = run_folder(spark, "claim-lines")
    counts = ingest.ingest_claim_lines(spark, table_path(data_dir, "claim_lines"), table_path(data_dir, "policy_lines"), target)
    log.info("claim lines: %s", counts)
    return spark.read.parquet(f"{target}/clean")


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an account of all rows of a load: how many were kept, dropped or flagged, by reason."""
    t = Tables(spark, data_dir)
    return stored(rc.load_reconciliation(t.policy_lines, t.claim_lines, t.renewal_spine, t.policy_exclusions, t.current_lines()).coalesce(1), "load-account")


def policy_line_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream.policy_line_stream_upsert(spark, table_path(data_dir, "policy_lines"))


def claim_line_stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream.claim_line_stream_dedupe(spark, table_path(data_dir, "claim_lines"))


def policy_line_stream_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-line table after monthly deliveries, each read in a micro-batch of its own."""
    return stream.policy_line_stream_late(spark, Tables(spark, data_dir).policy_lines)


def claim_line_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The claim table of a dedupe stream that stopped before the deliveries of January 2016 and went on later."""
    return stream.claim_line_stream_restart(spark, Tables(spark, data_dir).claim_lines)


# ---- encodings, clusters, components -----------------------------------------


def hash_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return enc.hash_encode(_lines(spark, data_dir))


def channel_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.channel_clusters(_lines(spark, data_dir))


def area_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.area_clusters(_lines(spark, data_dir))


def zip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.zip_clusters(_lines(spark, data_dir))


def model1_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.model1_clusters(_lines(spark, data_dir))


def zip_short_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.zip_short_clusters(_lines(spark, data_dir))


def silhouette_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.silhouette_scan(_lines(spark, data_dir))


def coverage_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pc.coverage_pca(t.current_lines(), t.renewal_spine)[0]


def claim_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pc.claim_pca(t.claim_rows(), t.renewal_spine)[0]


# ---- renewal models --------------------------------------------------------------


def _modelling_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return md.modelling_frame(t.current_lines(), t.claim_rows(), t.renewal_spine, t.policy_exclusions)


def renewal_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.renewal_classifier(_modelling_frame(spark, data_dir))


def premium_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.premium_regressor(_modelling_frame(spark, data_dir))


def renewal_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(md.renewal_scoring(_modelling_frame(spark, data_dir)), "submission")


def renewal_round_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation results of every boosting round; the model refitted with the best number of rounds is saved beside them."""
    table, model = md.select_rounds(_modelling_frame(spark, data_dir))
    folder = run_folder(spark, "renewal-rounds")
    model.write().save(f"{folder}/model")
    table.coalesce(1).write.parquet(f"{folder}/rounds")
    return spark.read.parquet(f"{folder}/rounds")


def renewal_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the two-part renewal model does on policies that it hasn't seen, by decile of renewal probability."""
    return md.renewal_holdout_report(_modelling_frame(spark, data_dir))


def oof_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return md.oof_purchase_probability(t.current_lines(), t.claim_rows(), t.renewal_spine)


def feature_importance_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.feature_importance_tiers(_modelling_frame(spark, data_dir))


def meta_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold predictions by run and tier: a first session stores run 1 and half of run 2, a second one what is missing."""
    t, folder = Tables(spark, data_dir), run_folder(spark, "meta-features")
    frame = ms.store_frame(t.current_lines(), t.claim_rows(), t.renewal_spine, t.policy_exclusions)
    ms.fit_missing(frame, folder, session=1, parts=ms.PARTS[:9])
    ms.fit_missing(frame, folder, session=2)
    return ms.read_store(frame, folder)


def stacked_meta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return md.stacked_meta_features(t.current_lines(), t.claim_rows(), t.renewal_spine)


# ---- feature tables --------------------------------------------------------------


def _prepared(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = Tables(spark, data_dir)
    return *ft.prepared(t.current_lines(), t.claim_rows()), t.renewal_spine


def policy_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.policy_feature_table(*_prepared(spark, data_dir))


def abt_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.abt_feature_table(*_prepared(spark, data_dir), Tables(spark, data_dir).policy_exclusions)


def abt_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.joined_feature_tables(*_prepared(spark, data_dir), Tables(spark, data_dir).policy_exclusions)


def merged_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.merged_feature_table(*_prepared(spark, data_dir), Tables(spark, data_dir).policy_exclusions)


# ---- category features, reports, exchange ----------------------------------------


def import_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.import_code_counts(_lines(spark, data_dir))


def group_amount_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.group_amount_pivot(_lines(spark, data_dir))


def cleaning_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.cleaning_policy(_lines(spark, data_dir))


def claim_category_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ca.claim_category_flags(t.claim_lines, t.renewal_spine)


def claim_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.claim_code_counts(*_claims_spine(data_dir, spark))


def code_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.code_interactions(*_claims_lines_spine(spark, data_dir))


def loss_ratio_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return po.loss_ratio_by_coverage(t.claim_rows(), t.current_lines())


def premium_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return po.premium_tier_summary(t.current_lines(), t.renewal_spine)


def policy_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.policy_line_history(Tables(spark, data_dir).policy_lines)


def linked_policy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.linked_policy_groups(_lines(spark, data_dir))


def policy_summary_refresh(spark: SparkSession, data_dir: str, since: str = "2016-07-01 00:00:00") -> DataFrame:
    """Write the summary of all lines before ``since``, then one brought up to date with the later lines."""
    t = Tables(spark, data_dir)
    first = po.policy_summary(t.policy_lines.where(F.col("recorded_at") < since), t.claim_lines.where(F.col("reported_at") < since))
    return stored(po.refreshed_summary(stored(first, "summary"), t.policy_lines, t.claim_lines, since), "summary")


def policy_lines_csv_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all policy lines as CSV files and read them back."""
    path = run_folder(spark, "policy-lines-csv")
    exchange.write_csv(Tables(spark, data_dir).policy_lines, path)
    return exchange.read_csv(spark, path, POLICY_LINES)


def exclusion_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both exclusion lists as plain id files, read them back and look their policies up."""
    t, folder = Tables(spark, data_dir), run_folder(spark, "exclusions")
    lists = {}
    for name in ("duplicate_policy", "wrong_dbirth"):
        exchange.write_ids(t.policy_exclusions.where(F.col("list_name") == name).select("policy_number"), f"{folder}/{name}")
        lists[name] = exchange.read_ids(spark, f"{folder}/{name}", "policy_number")
    return exchange.listed_policies(lists, t.renewal_spine)
