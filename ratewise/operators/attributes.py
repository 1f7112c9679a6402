"""Policy-level attributes taken from line-level data, and attaching results to a spine.

A policy's attribute is the value on its current line with the earliest
``recorded_at`` among lines where that attribute is non-null (ties: smallest
value). It is one ``min`` over a struct per attribute, so it folds into the same
per-policy aggregate as every other statistic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.scalars import blank_to_null, col


def earliest(value: str | Column, name: str, order: str = "recorded_at") -> Column:
    """Value from the earliest row where it is non-null (ties: smallest value)."""
    v = col(value)
    return F.min(F.when(v.isNotNull(), F.struct(F.col(order).alias("o"), v.alias("v"))))["v"].alias(name)


def earliest_text(value: str, name: str | None = None) -> Column:
    """``earliest`` for text, where empty or blank text counts as null."""
    return earliest(blank_to_null(value), name or value)


def attach(spine: DataFrame, features: DataFrame, key: str = "policy_number") -> DataFrame:
    """Left-join per-key features onto a spine; ``features`` must be unique on ``key``."""
    return spine.join(features, on=key, how="left")


def spine_keys(spine: DataFrame) -> DataFrame:
    return spine.select("policy_number")
