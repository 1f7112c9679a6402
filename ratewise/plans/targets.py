"""Modelling spine, folds and leakage-free out-of-fold target statistics.

Folds cut the training policies, sorted by policy number, into k contiguous
blocks (sizes differ by at most one, earlier blocks larger). Ranks come from a
distributed range sort, so no task holds the whole spine.

Out-of-fold means use a closed form: with S, N the target sum and count of a
category over all training lines and S_f, N_f over fold f, a line in fold f
gets (S - S_f) / (N - N_f). Two small aggregates and joins replace a loop over
folds; category tables are small and Spark broadcasts them when they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.codes import contiguous_part, rank_sorted

PN = "policy_number"
RENEW_THRESHOLD = 500.0
TRAIN_PREMIUM_CAP = 200000.0
TARGET_CAP = 100000.0


def spine_outcomes(spine: DataFrame, exclusions: DataFrame, lines: DataFrame) -> DataFrame:
    """``spine`` with ``outcome``: ``scoring``, ``training``, or the first rule by which a training row is dropped."""
    listed = exclusions.select(PN).distinct().withColumn("_listed", F.lit(True))
    totals = lines.where(F.col("insured_amount3") != 0).groupBy(PN).agg(F.sum("premium").alias("_total"))
    outcome = (
        F.when(F.col("split") != "train", "scoring")
        .when(F.col("_listed"), "listed")
        .when(F.col("_total") >= TRAIN_PREMIUM_CAP, "premium_outlier")
        .when(F.col("next_premium").isNull() | (F.col("next_premium") >= TARGET_CAP), "target_outlier")
        .otherwise("training")
    )
    return spine.join(listed, PN, "left").join(totals, PN, "left").select(*spine.columns, outcome.alias("outcome"))


def training_set_clean(spine: DataFrame, exclusions: DataFrame, lines: DataFrame) -> DataFrame:
    """Drop listed, high-premium and bad-target training rows; keep every scoring row; add the label."""
    kept = spine_outcomes(spine, exclusions, lines).where(F.col("outcome").isin("scoring", "training"))
    label = F.when(F.col("outcome") == "scoring", None).when(F.col("next_premium") > RENEW_THRESHOLD, 1).otherwise(0)
    return kept.select(PN, "next_premium", "split", label.cast("int").alias("label"))


def training_policies(spine: DataFrame) -> DataFrame:
    return spine.where((F.col("split") == "train") & F.col("next_premium").isNotNull())


def fold_assignment(spine: DataFrame, k: int = 5) -> DataFrame:
    """Contiguous folds 0..k-1 over training policies sorted by policy number."""
    train = training_policies(spine).select(PN)
    ranked = rank_sorted(train, [F.col(PN).asc()], "_i")
    n = train.agg(F.count("*").alias("_n"))
    # One row holding n: broadcast next to every policy.
    r = ranked.join(F.broadcast(n), how="inner")
    fold = contiguous_part(F.col("_i"), F.col("_n"), k)
    return r.select(PN, fold.cast("int").alias("fold"))


def _oof_values(
    items: DataFrame, spine: DataFrame, folds: DataFrame, category: str, target: str
) -> DataFrame:
    """``items`` (policy, category, target) with an out-of-fold category mean ``oof``.

    Items of training policies use the other folds; items of every other spine
    policy use all training items. Null categories and null targets are skipped
    in the means; items with a null category get a null value.
    """
    with_fold = items.join(folds, PN, "left")
    learn = with_fold.where(
        F.col("fold").isNotNull() & F.col(category).isNotNull() & F.col(target).isNotNull()
    )
    total = learn.groupBy(category).agg(F.sum(target).alias("_S"), F.count(target).alias("_N"))
    per_fold = learn.groupBy(category, "fold").agg(F.sum(target).alias("_Sf"), F.count(target).alias("_Nf"))
    v = with_fold.join(total, category, "left").join(per_fold, [category, "fold"], "left")
    s = F.col("_S") - F.coalesce(F.col("_Sf"), F.lit(0.0))
    n = F.col("_N") - F.coalesce(F.col("_Nf"), F.lit(0))
    return v.withColumn("oof", F.when(n > 0, s / n))


def _spine_lines(lines: DataFrame, spine: DataFrame) -> DataFrame:
    return lines.join(spine.select(PN, "next_premium"), PN)


def oof_model_mean(lines: DataFrame, spine: DataFrame, target: str, name: str, k: int = 3) -> DataFrame:
    folds = fold_assignment(spine, k)
    items = _spine_lines(lines, spine).select(
        PN, F.col("vehicle_make_and_model1").alias("cat"), F.col(target).alias("t")
    )
    vals = _oof_values(items, spine, folds, "cat", "t")
    per_policy = vals.groupBy(PN).agg(F.avg("oof").alias(name))
    return spine.select(PN).join(per_policy, PN, "left")


def oof_model_premium_mean(lines: DataFrame, spine: DataFrame) -> DataFrame:
    return oof_model_mean(lines, spine, "premium", "oof_model1_premium")


def oof_model_next_premium_mean(lines: DataFrame, spine: DataFrame) -> DataFrame:
    return oof_model_mean(lines, spine, "next_premium", "oof_model1_next_premium")


COVERAGE_QUANTILES = [i / 10 for i in range(11)]


def oof_coverage_profile(lines: DataFrame, spine: DataFrame, k: int = 3) -> DataFrame:
    """Per policy: statistics over its distinct coverages of each coverage's out-of-fold
    mean next-year premium (mean, std, range and deciles)."""
    folds = fold_assignment(spine, k)
    items = _spine_lines(lines, spine).select(
        PN, F.col("insurance_coverage").alias("cat"), F.col("next_premium").alias("t")
    )
    vals = _oof_values(items, spine, folds, "cat", "t")
    per_code = vals.groupBy(PN, "cat").agg(F.first("oof").alias("v"))
    qs = F.percentile("v", COVERAGE_QUANTILES)
    stats = per_code.groupBy(PN).agg(
        F.avg("v").alias("mean_cov"),
        F.stddev_samp("v").alias("std_cov"),
        (F.max("v") - F.min("v")).alias("range_cov"),
        qs.alias("_q"),
    )
    cols: list[Column] = [F.col(PN), F.col("mean_cov"), F.col("std_cov"), F.col("range_cov")]
    cols += [F.col("_q")[i].alias(f"q{i * 10:02d}_cov") for i in range(11)]
    return spine.select(PN).join(stats.select(*cols), PN, "left")


def zero_vote_ensemble(submissions: DataFrame, n_files: int = 11, max_zero_votes: int = 6) -> DataFrame:
    """Per policy present in every submission: 0 when more than ``max_zero_votes`` are 0,
    else the mean of the non-zero scores."""
    one_each = submissions.groupBy(PN, "submission").agg(F.max("next_premium").alias("v"))
    per_policy = one_each.where(F.col("submission").between(1, n_files)).groupBy(PN).agg(
        F.count("*").alias("_files"),
        F.count_if(F.col("v") == 0).cast("int").alias("zero_votes"),
        F.avg(F.when(F.col("v") != 0, F.col("v"))).alias("_mean"),
    )
    complete = per_policy.where(F.col("_files") == n_files)
    return complete.select(
        PN,
        "zero_votes",
        F.when(F.col("zero_votes") > max_zero_votes, F.lit(0.0)).otherwise(F.col("_mean")).alias("next_premium"),
    )
