"""The two cleaned fact views every feature job starts from.

``current_lines``: policy lines with exact repeats counted once and, per
(policy_number, insurance_coverage), only the latest row by recorded_at
(ties: highest premium, then the row stored first).

``claim_rows``: claim lines with exact repeats counted once.

Both hash-partition on ``policy_number`` first. The dedupe window and every
later per-policy aggregate or join on ``policy_number`` reuse that one shuffle,
so a whole per-policy feature block costs a single exchange of the fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POLICY_KEY = ["policy_number", "insurance_coverage"]


def latest_per_key(df: DataFrame, key: list[str], order: list[str], ties: list[Column] | None = None) -> DataFrame:
    """One row per ``key``, taken whole: the greatest by ``order``.

    Of rows that tie, the first by ``ties`` is taken; by default that goes
    through all other columns, so that it depends on nothing but the rows.
    """
    ties = ties or [F.col(c).asc_nulls_last() for c in df.columns if c not in {*key, *order}]
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order], *ties)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def current_lines(policy_lines: DataFrame) -> DataFrame:
    """Current lines of a stored table.

    Where a row stands in its file decides ties. That needs no other column, so
    a job reads only those that it uses.
    """
    placed = policy_lines.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    latest = latest_per_key(placed.repartition("policy_number"), POLICY_KEY, ["recorded_at", "premium"], [F.col("_file"), F.col("_row")])
    return latest.drop("_file", "_row")


def claim_rows(claim_lines: DataFrame) -> DataFrame:
    return claim_lines.repartition("policy_number").dropDuplicates()
