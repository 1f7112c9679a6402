"""Connected components of links between keys of any one type, by alternating stars.

Text keys are numbered in their order first, so that the rounds move whole
numbers only. Each round hooks a node's larger neighbours, then its smaller ones, to the
smallest neighbour, until every component is a star around its smallest key.
The links stay distributed; rounds grow with the logarithm of their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ratewise.operators.codes import rank_sorted
from ratewise.session import cut_lineage


def _hooked(links: DataFrame, larger: bool) -> DataFrame:
    """Links (a > b) after one half of a round."""
    around = links.union(links.select(F.col("b"), F.col("a"))) if larger else links
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    hooked = around.join(least, "a")
    if larger:
        found = hooked.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        found = hooked.select(F.col("b").alias("a"), F.col("root").alias("b")).union(least.select("a", "root"))
    return found.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``key`` and ``root`` (the component's smallest key) of every linked key but the roots themselves.

    ``links`` has the columns ``a`` and ``b`` of one type; repeated links, both
    directions and links of a key with itself are fine.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    if isinstance(links.schema["a"].dataType, StringType):
        return _text_components(links)
    state = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            return links.select(F.col("a").alias("key"), F.col("b").alias("root"))
        state = mark
        links = cut_lineage(_hooked(_hooked(links, True), False))


def _text_components(links: DataFrame) -> DataFrame:
    keys = rank_sorted(links.select(F.explode(F.array("a", "b")).alias("key")).distinct(), [F.col("key")], "number")
    keys = cut_lineage(keys.select("key", "number"))
    for end in ("a", "b"):
        links = links.join(keys.select(F.col("key").alias(end), F.col("number").alias(f"_{end}")), end)
    found = components(links.select(F.col("_a").alias("a"), F.col("_b").alias("b")))
    for end in ("key", "root"):
        found = found.withColumnRenamed(end, "number").join(keys.withColumnRenamed("key", f"_{end}"), "number").drop("number")
    return found.select(F.col("_key").alias("key"), F.col("_root").alias("root"))
