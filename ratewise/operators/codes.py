"""Sorted integer codes (0-based rank of each row in a sort order) computed
without a single-task global sort.

Rows are range-partitioned on the sort keys (Spark samples the bounds), tagged
with their partition id and materialised in the checkpoint folder so the tags
are stable. Per-partition counts (one row per partition, a proven small bound)
give each partition's starting rank; a row number inside each partition
finishes it. Coalesced partitions stay contiguous ranges, so AQE may merge them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import cut_lineage


def rank_sorted(rows: DataFrame, order: list[Column], code: str = "code") -> DataFrame:
    """``rows`` with a long column ``code``: each row's 0-based position in ``order``.

    ``order`` must be a total order over ``rows`` (ties get arbitrary but
    consistent positions).
    """
    tagged = cut_lineage(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_size"))
    upto = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.withColumn("_off", F.sum("_size").over(upto) - F.col("_size")).drop("_size")
    within = Window.partitionBy("_part").orderBy(*order)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(code, F.col("_off") + F.row_number().over(within) - 1)
        .drop("_part", "_off")
    )


def dense_codes(df: DataFrame, column: str, code: str = "code") -> DataFrame:
    """(value, code) for every distinct non-null value of ``column`` in ``df`` (binary order)."""
    distinct = df.select(column).where(F.col(column).isNotNull()).distinct()
    return rank_sorted(distinct, [F.col(column).asc()], code).withColumn(code, F.col(code).cast("int"))


def dense_codes_by(long: DataFrame, group: str, value: str, code: str = "code") -> DataFrame:
    """Codes restarting at 0 within each ``group`` for (group, value) pairs.

    One global rank over (group, value); each group's first rank is subtracted.
    """
    distinct = long.select(group, value).where(F.col(value).isNotNull()).distinct()
    ranked = rank_sorted(distinct, [F.col(group).asc(), F.col(value).asc()], "_g")
    starts = ranked.groupBy(group).agg(F.min("_g").alias("_start"))
    return ranked.join(starts, group).select(group, value, (F.col("_g") - F.col("_start")).cast("int").alias(code))


def contiguous_part(place: Column, n: Column, k: int) -> Column:
    """Which of ``k`` contiguous parts of ``n`` rows holds ``place`` (both from 0); sizes differ by one at most, earlier parts are larger."""
    size = F.floor(n / k)
    larger = n - size * k  # so many parts hold one row more
    edge = larger * (size + 1)
    return F.when(place < edge, F.floor(place / (size + 1))).otherwise(larger + F.floor((place - edge) / size))
