"""Exact, linearly interpolated quantiles that scale past the memory of one task.

Spark's ``percentile`` keeps every distinct value of a group (with its count) in one
aggregation buffer, which suits groups with few distinct values.  For others the wanted ranks
are narrowed down: approximate quantiles cut each group into ranges, the rows of every range are
counted exactly, and only the ranges that hold a wanted rank are cut again, until what is left
of each is small enough to sort.  The approximation decides where the cuts lie, never the result.

:func:`quantile_values` picks the form per call from an approximate distinct count (one pass).
Both forms interpolate the same way: the value at position ``p * (n - 1)`` counted from 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.operators.relate import join_per_group, null_safe_join
from tablelens.session import write_table

# Above this many distinct values in one group (about 10 MB), quantiles are narrowed down.
IN_MEMORY_DISTINCT = 250_000
# Rows of one range that are sorted together in the end.
ROWS_AT_ONCE = 250_000
# Approximate quantiles taken of each range that is cut; a cut leaves about three steps of it.
STEPS = 200


def in_memory_quantiles(df: DataFrame, col: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """(by..., prob, value) from Spark's ``percentile`` aggregate."""
    ps = [float(p) for p in probs]
    x = F.col(col).cast("double")
    grouped = df.groupBy(*by) if by else df.groupBy()
    agg = grouped.agg(F.percentile(x, ps).alias("__q"))
    return agg.select(*by, F.posexplode("__q").alias("__i", "value")).select(
        *by, F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("__i") + 1).alias("prob"), F.col("value").cast("double")
    )


def _steps(steps: int) -> Column:
    """The approximate quantiles of ``__x`` at equal steps from 0 to 1; all are values that occur."""
    return F.percentile_approx("__x", [i / steps for i in range(steps + 1)], 5 * steps)


def _cut(rows: DataFrame, targets: DataFrame, keys: Sequence[str], steps: int) -> DataFrame:
    """Number the range (``__range``) of each row between its group's cuts, in the order of the values.

    A target's own range is cut at its ends and, if it was sketched, closely around the target.
    A value at a cut has a range to itself, so every cut leaves fewer rows than before."""
    step = F.floor((F.col("__rank") - F.col("__before")) / F.col("__rows") * steps).cast("int")
    near = F.array("__lo", F.get("__q", F.greatest(step - 1, F.lit(0))), F.get("__q", F.least(step + 2, F.lit(steps))), "__hi")
    cuts = targets.select(*keys, F.explode(near).alias("__c")).dropna(subset=["__c"]).groupBy(*keys).agg(F.collect_set("__c").alias("__cuts"))
    if keys == ["__all"]:
        found = cuts.first()
        return _between(rows, sorted(found["__cuts"]) if found else [])
    held = join_per_group(rows, cuts, keys)
    passed = F.aggregate("__cuts", F.lit(0), lambda n, c: n + F.when(c < F.col("__x"), 2).when(c == F.col("__x"), 1).otherwise(0))
    return held.withColumn("__range", passed).drop("__cuts")


def _between(rows: DataFrame, cuts: Sequence[float]) -> DataFrame:
    """The ranges of one group: each row finds its place among the finite cuts by binary search."""
    finite, x = [c for c in cuts if math.isfinite(c)], F.col("__x")
    passed = F.lit(0)
    if finite:
        search = Bucketizer(splits=[-math.inf, *finite, math.inf], inputCol="__x", outputCol="__upto", handleInvalid="keep")
        rows = search.transform(rows)
        upto = F.when(F.isnan(x), len(finite)).otherwise(F.col("__upto").cast("int"))
        at_cut = F.coalesce(F.get(F.array(*[F.lit(c) for c in finite]), upto - 1) == x, F.lit(False))
        passed = 2 * upto - at_cut.cast("int")
    for c in (F.lit(c) for c in cuts if not math.isfinite(c)):
        passed = passed + F.when(c < x, 2).when(c == x, 1).otherwise(0)
    return rows.withColumn("__range", passed).drop("__upto")


def distributed_quantiles(df: DataFrame, col: str, probs: Sequence[float], by: Sequence[str] = (),
                          rows_at_once: int = ROWS_AT_ONCE, steps: int = STEPS) -> DataFrame:
    """(by..., prob, value) by narrowing: no task holds more than ``rows_at_once`` values of a group.

    Nulls are left out; a group without values has no rows."""
    keys = list(by) or ["__all"]
    # Adding 0 makes a negative zero equal to zero for the search too.
    rows = df.select(*by, (F.col(col).cast("double") + F.lit(0.0)).alias("__x")).where(F.col("__x").isNotNull())
    if not by:
        rows = rows.withColumn("__all", F.lit(0))
    groups = write_table(rows.groupBy(*keys).agg(F.count("__x").alias("__rows"), F.min("__x").alias("__lo"), F.max("__x").alias("__hi"),
                                                  _steps(steps).alias("__q")), "quantile_groups")
    position = F.col("prob") * (F.col("__rows") - 1)
    wanted = groups.withColumn("prob", F.explode(F.array(*[F.lit(float(p)) for p in probs]))).withColumn("__pos", position)
    targets = wanted.withColumns({"__rank": F.explode(F.array_distinct(F.array(F.floor("__pos"), F.ceil("__pos")))), "__before": F.lit(0)})

    in_range, before = [*keys, "__range"], Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    inside = (F.col("__before") <= F.col("__rank")) & (F.col("__rank") < F.col("__before") + F.col("__rows"))
    several = F.col("__lo") < F.col("__hi")
    while True:
        cut = _cut(rows, targets, keys, steps)
        ranges = cut.groupBy(*in_range).agg(F.count(F.lit(1)).alias("__rows"), F.min("__x").alias("__lo"), F.max("__x").alias("__hi"))
        ranges = ranges.withColumn("__before", F.coalesce(F.sum("__rows").over(before), F.lit(0)))
        targets = write_table(null_safe_join(targets.select(*keys, "prob", "__pos", "__rank"), ranges, keys).where(inside), "quantile_ranges")
        wide = targets.where(several & (F.col("__rows") > rows_at_once)).select(*in_range).distinct()
        if wide.isEmpty():
            break
        sketches = join_per_group(cut, wide, in_range).groupBy(*in_range).agg(_steps(steps).alias("__q"))
        targets = write_table(null_safe_join(targets, sketches, in_range, "left"), "quantile_ranges")

    left = join_per_group(cut, targets.where(several).select(*in_range).distinct(), in_range)
    counts = left.groupBy(*in_range, "__x").agg(F.count(F.lit(1)).alias("__n"))
    upto = F.sum("__n").over(Window.partitionBy(*in_range).orderBy("__x"))
    sought = F.col("__rank") - F.col("__before")
    sorted_out = null_safe_join(targets.where(several), counts.withColumn("__upto", upto), in_range).where(
        (F.col("__upto") - F.col("__n") <= sought) & (sought < F.col("__upto")))
    found = sorted_out.select(*keys, "prob", "__pos", "__x").union(targets.where(~several).select(*keys, "prob", "__pos", "__lo"))
    part = F.col("__pos") - F.floor("__pos")
    ends = found.groupBy(*keys, "prob", "__pos").agg(F.min("__x").alias("__lower"), F.max("__x").alias("__upper"))
    return ends.select(*by, "prob", F.when(part == 0, F.col("__lower")).otherwise(
        (1 - part) * F.col("__lower") + part * F.col("__upper")).alias("value"))


def group_widths(df: DataFrame, col: str, by: Sequence[str] = ()) -> tuple[int, int]:
    """(number of groups, largest approximate count of distinct ``col`` values in one group),
    from one pass."""
    x = F.col(col).cast("double")
    grouped = df.groupBy(*by) if by else df.groupBy()
    row = grouped.agg(F.approx_count_distinct(x).alias("__d")).agg(F.count(F.lit(1)), F.max("__d")).first()
    return int(row[0] or 0), int(row[1] or 0)


def fits_in_memory(df: DataFrame, col: str, by: Sequence[str] = (), in_memory_limit: int = IN_MEMORY_DISTINCT) -> bool:
    """Whether every group has few enough distinct values of ``col`` for ``percentile``
    (one pass of approximate distinct counts)."""
    return group_widths(df, col, by)[1] <= in_memory_limit


def quantile_values(df: DataFrame, col: str, probs: Sequence[float], by: Sequence[str] = (),
                    in_memory_limit: int = IN_MEMORY_DISTINCT, widest: int | None = None) -> DataFrame:
    """Exact quantiles (by..., prob, value), in memory for groups with few distinct values, narrowed down otherwise.
    ``widest`` (from :func:`group_widths`) saves the measuring pass when already known."""
    if widest is None:
        widest = group_widths(df, col, by)[1]
    if widest <= in_memory_limit:
        return in_memory_quantiles(df, col, probs, by)
    return distributed_quantiles(df, col, probs, by)
