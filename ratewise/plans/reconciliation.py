"""An account of every raw row of a load: kept, dropped or flagged, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.current import POLICY_KEY
from ratewise.plans.targets import spine_outcomes
from ratewise.sources.ingest import blank_key

PN = "policy_number"
OUTCOMES = {
    "policy_lines": ["keyless", "repeated", "superseded", "current"],
    "claim_lines": ["keyless", "repeated", "orphan", "known"],
    "renewal_spine": ["scoring", "listed", "premium_outlier", "target_outlier", "training"],
}


def versions(rows: DataFrame) -> DataFrame:
    """Distinct rows and how often each occurs (``_n``). Rows are dealt by policy, which later steps go by as well."""
    return rows.repartition(PN).groupBy(*rows.columns).agg(F.count("*").alias("_n"))


def policy_line_outcomes(lines: DataFrame) -> DataFrame:
    """One row: how many lines have no key, repeat another, are superseded by another line of their key, or are current."""
    by_key = versions(lines).groupBy(*POLICY_KEY).agg(F.sum("_n").alias("rows"), F.count("*").alias("versions"))
    keyed = ~blank_key(*POLICY_KEY)
    return by_key.agg(
        F.sum(F.when(~keyed, F.col("rows"))).alias("keyless"),
        F.sum(F.when(keyed, F.col("rows") - F.col("versions"))).alias("repeated"),
        F.sum(F.when(keyed, F.col("versions") - 1)).alias("superseded"),
        F.count_if(keyed).alias("current"),
    )


def claim_line_outcomes(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """One row: how many claim lines have no key, repeat another, or name an unknown or a known policy."""
    known = lines.select(PN).distinct().withColumn("_known", F.lit(True))
    keyed, named = ~blank_key("claim_number", PN), F.col("_known").isNotNull()
    return versions(claims).join(known, PN, "left").agg(
        F.sum(F.when(~keyed, F.col("_n"))).alias("keyless"),
        F.sum(F.when(keyed, F.col("_n") - 1)).alias("repeated"),
        F.count_if(keyed & ~named).alias("orphan"),
        F.count_if(keyed & named).alias("known"),
    )


def load_reconciliation(policy_lines: DataFrame, claim_lines: DataFrame, spine: DataFrame, exclusions: DataFrame, current: DataFrame) -> DataFrame:
    """source_table, outcome, row_count: every outcome of ``OUTCOMES``, also those that no row has."""
    fates = spine_outcomes(spine, exclusions, current)
    counts = {
        "policy_lines": policy_line_outcomes(policy_lines),
        "claim_lines": claim_line_outcomes(claim_lines, policy_lines),
        "renewal_spine": fates.agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES["renewal_spine"]]),
    }
    parts = [
        row.unpivot([], OUTCOMES[table], "outcome", "row_count").select(F.lit(table).alias("source_table"), "outcome", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))
        for table, row in counts.items()
    ]
    return parts[0].union(parts[1]).union(parts[2])
