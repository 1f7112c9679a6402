"""Grouped statistics.

Small groups (one policy) use Spark's exact ``percentile`` aggregate directly.
Large or skewed groups (a channel, an area, the whole table) use
``grouped_quantiles``: exact order statistics computed without ever holding a
whole group in one task (see its docstring).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.scalars import col

STATS6 = ("mean", "std", "median", "sum", "min", "max")


def stats6(value: str | Column, suffix: str) -> list[Column]:
    """mean, sample std, exact median, sum, min, max of ``value`` (nulls skipped)."""
    v = col(value).cast("double")
    return [
        F.avg(v).alias(f"mean_{suffix}"),
        F.stddev_samp(v).alias(f"std_{suffix}"),
        F.percentile(v, 0.5).alias(f"median_{suffix}"),
        F.sum(v).alias(f"sum_{suffix}"),
        F.min(v).alias(f"min_{suffix}"),
        F.max(v).alias(f"max_{suffix}"),
    ]


def stats6_additive(value: str | Column, suffix: str) -> list[Column]:
    """The five statistics of ``stats6`` that combine by partial aggregation."""
    v = col(value).cast("double")
    return [
        F.avg(v).alias(f"mean_{suffix}"),
        F.stddev_samp(v).alias(f"std_{suffix}"),
        F.sum(v).alias(f"sum_{suffix}"),
        F.min(v).alias(f"min_{suffix}"),
        F.max(v).alias(f"max_{suffix}"),
    ]


def mean_sum(value: str | Column, suffix: str) -> list[Column]:
    v = col(value).cast("double")
    return [F.avg(v).alias(f"mean_{suffix}"), F.sum(v).alias(f"sum_{suffix}")]


def count_if(cond: Column, name: str) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).alias(name)


def interpolated_quantile(value: Column, p: float) -> Column:
    """Exact quantile, linear interpolation at position (n-1)p (small groups)."""
    return F.percentile(value.cast("double"), float(p))


def wide_by_code(df: DataFrame, key: str, code: str, codes: list[str], aggs: dict[str, Column], names: dict[tuple[str, str], str]) -> DataFrame:
    """One row per ``key`` with each of ``aggs`` per code; ``names`` maps (code, agg) to the columns, null where a key lacks the code.

    A key's results travel as a map of the codes that it has. The wide row is
    only written out at the end, so no aggregate holds a slot for every code.
    """
    each = df.groupBy(key, code).agg(*[c.alias(m) for m, c in aggs.items()])
    entry = F.when(F.col(code).isNotNull(), F.struct(F.col(code), F.struct(*aggs)))
    held = each.groupBy(key).agg(F.map_from_entries(F.collect_list(entry)).alias("_held"))
    return held.select(key, *[F.col("_held")[c][m].alias(names[c, m]) for c in codes for m in aggs])


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where null keys match each other (null is a group key)."""
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def grouped_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: dict[str, float],
    buckets: int = 64,
) -> DataFrame:
    """Exact quantiles of ``value`` per group, linear interpolation at (n-1)p.

    Skew-safe: no group is ever sorted or collected in one task.

    1. Count each distinct (group, value); the shuffle spreads a hot group over
       its values and partial aggregation folds repeats map-side.
    2. Per group: n and ``buckets - 1`` approximate splitters (a fixed-size
       sketch, partially aggregated).
    3. Each distinct value falls in a splitter bucket; bucket totals give each
       bucket's starting rank (a table of at most groups x buckets rows).
    4. A running count inside each (group, bucket) yields every value's exact
       rank range; only the rows holding the ranks floor/ceil((n-1)p) are kept.

    Null values are skipped; groups with no value are absent from the result.
    Null group keys form a group. Output: keys + one double column per prob.
    """
    gkeys = keys if keys else ["_all"]
    base = df.select(*[F.col(k) for k in keys], F.col(value).cast("double").alias("_v"))
    if not keys:
        base = base.withColumn("_all", F.lit(0))
    base = base.where(F.col("_v").isNotNull() & ~F.isnan("_v"))

    counts = base.groupBy(*gkeys, "_v").agg(F.count("*").alias("_c"))
    fracs = [i / buckets for i in range(1, buckets)]
    groups = counts.groupBy(*gkeys).agg(
        F.sum("_c").alias("_n"),
        F.percentile_approx("_v", fracs, 10 * buckets).alias("_split"),
    )
    placed = null_safe_join(counts, groups, gkeys, "inner").withColumn(
        "_b", F.size(F.filter("_split", lambda s: s < F.col("_v")))
    )
    per_bucket = placed.groupBy(*gkeys, "_b").agg(F.sum("_c").alias("_bc"))
    run = Window.partitionBy(*gkeys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = per_bucket.withColumn("_off", F.sum("_bc").over(run) - F.col("_bc")).drop("_bc")
    ranked = null_safe_join(placed.drop("_split"), offsets, gkeys + ["_b"], "inner")
    within = Window.partitionBy(*gkeys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranked.withColumn("_hi", F.col("_off") + F.sum("_c").over(within)).withColumn(
        "_lo", F.col("_hi") - F.col("_c")
    )  # the value occupies 0-based ranks [_lo, _hi)

    aggs = []
    needed = None
    for name, p in probs.items():
        pos = (F.col("_n") - 1) * F.lit(float(p))
        r_lo, r_hi = F.floor(pos), F.ceil(pos)
        has_lo = (F.col("_lo") <= r_lo) & (r_lo < F.col("_hi"))
        has_hi = (F.col("_lo") <= r_hi) & (r_hi < F.col("_hi"))
        keep = has_lo | has_hi
        needed = keep if needed is None else needed | keep
        aggs += [
            F.max(F.when(has_lo, F.col("_v"))).alias(f"_{name}_lo"),
            F.max(F.when(has_hi, F.col("_v"))).alias(f"_{name}_hi"),
            F.first(pos - r_lo).alias(f"_{name}_frac"),
        ]
    picked = ranked.where(needed).groupBy(*gkeys).agg(*aggs)
    out = picked.select(
        *gkeys,
        *[
            (F.col(f"_{n}_lo") + F.col(f"_{n}_frac") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))).alias(n)
            for n in probs
        ],
    )
    return out.drop("_all") if not keys else out


def grouped_stats6(df: DataFrame, keys: list[str], value: str, suffix: str) -> DataFrame:
    """stats6 per (possibly large, skewed) group: additive stats plus a skew-safe median."""
    additive = df.groupBy(*keys).agg(*stats6_additive(value, suffix))
    med = grouped_quantiles(df, keys, value, {f"median_{suffix}": 0.5})
    out = null_safe_join(additive, med, keys, "left")
    return out.select(*keys, *[f"{s}_{suffix}" for s in STATS6])


def long_form(df: DataFrame, keys: list[str], measures: dict[str, Column | str]) -> DataFrame:
    """(keys, _m, _v): one row per input row and measure, via a JVM-side ``stack``."""
    cols = [col(v).cast("double").alias(f"_x{i}") for i, v in enumerate(measures.values())]
    pairs = ", ".join(f"'{name}', _x{i}" for i, name in enumerate(measures))
    return df.select(*keys, *cols).selectExpr(*[f"`{k}`" for k in keys], f"stack({len(measures)}, {pairs}) as (_m, _v)")


def wide_quantiles(
    df: DataFrame, keys: list[str], measures: dict[str, Column | str], probs: dict[str, float]
) -> DataFrame:
    """Exact, skew-safe quantiles of several measures per group in one pass.

    Output: keys + ``{prob}_{measure}`` for every prob and measure (null when a
    group has no value of that measure). Groups with no value at all are absent.
    """
    long = long_form(df, keys, measures)
    q = grouped_quantiles(long, keys + ["_m"], "_v", probs)
    aggs = [F.max(F.when(F.col("_m") == m, F.col(p))).alias(f"{p}_{m}") for p in probs for m in measures]
    if keys:
        return q.groupBy(*keys).agg(*aggs)
    return q.agg(*aggs)
