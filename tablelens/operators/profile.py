"""Profiles, grouped summaries and chart-ready distribution tables.

Whole-table profiles are one global aggregate (partial results per task, merged once) whose
single row is then spread into long form with ``inline``; raw rows never move.  Grouped
figures are hash aggregates with map-side combining, so a hot group costs one partial row
per task.  Exact quantiles use ``percentile``; ``exact=False`` switches to
``percentile_approx`` with a bounded rank error for very large groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import percent_of
from tablelens.operators.ordered import row_numbers
from tablelens.operators.quantiles import IN_MEMORY_DISTINCT, distributed_quantiles, group_widths, quantile_values
from tablelens.operators.relate import join_per_group, share_of_total
from tablelens.operators.scalars import aggregate_row

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _rows(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Spread a one-row aggregate into one output row per struct."""
    return one_row.select(F.inline(F.array(*structs)))


def schema_profile(df: DataFrame) -> DataFrame:
    """Position (from 1), name, Spark type and non-null count of every column."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    return _rows(
        counts,
        [
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"c{i}").cast("bigint").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ],
    )


def count_where(df: DataFrame, conds: Mapping[str, Column], label: str = "segment") -> DataFrame:
    """Row count of each named condition and its share of all rows (in percent)."""
    names = list(conds)
    agg = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(c).alias(f"c{i}") for i, c in enumerate(conds.values())])
    return _rows(
        agg,
        [
            F.struct(
                F.lit(name).alias(label),
                F.col(f"c{i}").alias("rows"),
                percent_of(F.col(f"c{i}"), F.col("__n")).alias("pct"),
            )
            for i, name in enumerate(names)
        ],
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and null percentage of every column (empty text is not null)."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    return _rows(
        agg,
        [
            F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("nulls"), percent_of(F.col(f"c{i}"), F.col("__n")).alias("pct"))
            for i, c in enumerate(cols)
        ],
    )


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of ``col`` (null, if present, is one value)."""
    return df.select(col).distinct()


def column_quartiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75),
                     exact: bool = True) -> DataFrame:
    """(column_name, q0, q1, ...) with the quantiles of each column at ``probs``.

    One pass counts distinct values of every column (approximately); the columns that fit in
    memory share one ``percentile`` aggregate, the others use the distributed form."""
    ps = [float(p) for p in probs]
    if exact:
        widths = df.agg(*[F.approx_count_distinct(F.col(c).cast("double")).alias(f"d{i}") for i, c in enumerate(cols)]).first()
        small = [c for i, c in enumerate(cols) if (widths[f"d{i}"] or 0) <= IN_MEMORY_DISTINCT]
    else:
        small = list(cols)
    parts = []
    if small:
        fn = (lambda x: F.percentile(x, ps)) if exact else (lambda x: F.percentile_approx(x, ps, 10000))
        agg = df.agg(*[fn(F.col(c).cast("double")).alias(f"a{i}") for i, c in enumerate(small)])
        parts.append(_rows(agg, [
            F.struct(F.lit(c).alias("column_name"), *[F.col(f"a{i}")[j].cast("double").alias(f"q{j}") for j in range(len(ps))])
            for i, c in enumerate(small)
        ]))
    for c in cols:
        if c in small:
            continue
        q = distributed_quantiles(df, c, ps)
        parts.append(q.groupBy().agg(*[F.max(F.when(F.col("prob") == p, F.col("value"))).alias(f"q{j}")
                                       for j, p in enumerate(ps)]).select(F.lit(c).alias("column_name"), *[f"q{j}" for j in range(len(ps))]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_numeric(df: DataFrame, cols: Sequence[str], exact: bool = True) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each column.

    Moments and extremes come from one pass; quartiles from :func:`column_quartiles`."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    moments = _rows(df.agg(*aggs), [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"), F.col(f"m{i}").alias("mean"),
                 F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(cols)
    ])
    q = column_quartiles(df, cols, exact=exact)
    out = moments.join(q, "column_name", "left")
    return out.select("column_name", "count", "mean", "std", "min", F.col("q0").alias("p25"), F.col("q1").alias("p50"),
                      F.col("q2").alias("p75"), "max")


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) for each listed column, values as text."""
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("kv")
    ).select("kv.column_name", "kv.value")


def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, n) for every non-null value of each listed column."""
    return _long_values(df, cols).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


# Most levels a factor may have: each level becomes a model column, so more means the column
# is not a factor.  Only this many (plus one, to detect the excess) reach the driver.
MAX_LEVELS = 10_000


def level_list(df: DataFrame, col: str, max_levels: int = MAX_LEVELS) -> list[str]:
    """Sorted distinct non-null values of ``col`` (the levels of a factor).  Raises when the
    column has more than ``max_levels`` levels."""
    values = df.where(F.col(col).isNotNull()).select(F.col(col).cast("string").alias("v")).distinct()
    rows = values.orderBy("v").limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise ValueError(f"{col} has more than {max_levels} levels; it cannot be used as a factor")
    return [r["v"] for r in rows]


def level_array(df: DataFrame, col: str) -> Column:
    """The sorted levels of ``col`` as one array that any query can use; they need no limit, as
    they become rows there and not columns."""
    values = df.where(F.col(col).isNotNull()).select(F.col(col).cast("string").alias("v")).distinct()
    return values.agg(F.array_sort(F.collect_list("v"))).scalar()


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, distinct values, most frequent value (ties: smallest value) and its frequency."""
    counts = level_counts(df, cols)
    best = F.min_by(F.struct(F.col("value"), F.col("n")), F.struct(-F.col("n"), F.col("value")))
    out = counts.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"), F.count(F.lit(1)).cast("bigint").alias("unique"), best.alias("__top")
    )
    # A column with only nulls has no levels, but still a row.
    listed = F.broadcast(df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string"))
    zero = F.lit(0).cast("bigint")
    return listed.join(out, "column_name", "left").select(
        "column_name", F.coalesce("count", zero).alias("count"), F.coalesce("unique", zero).alias("unique"),
        F.col("__top.value").alias("top"), F.col("__top.n").alias("freq"))


def summarize_table(df: DataFrame, max_rows: int = 7) -> DataFrame:
    """Column-by-column summary in long form (column_name, stat, value).

    Numeric columns: Min., 1st Qu., Median, Mean, 3rd Qu., Max. and NA's when nulls exist.
    Text columns: one row per value and NA's, but at most ``max_rows`` in all; with more values
    the most frequent stay (ties by value) and '(Other)' sums the rest.  Booleans count FALSE
    and TRUE.
    """
    num = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    txt = [f.name for f in df.schema.fields if f.name not in num]
    parts = []
    if num:
        aggs = []
        for i, c in enumerate(num):
            x = F.col(c).cast("double")
            aggs += [F.min(x).alias(f"lo{i}"), F.avg(x).alias(f"m{i}"), F.max(x).alias(f"hi{i}"), F.count_if(x.isNull()).alias(f"na{i}")]
        agg = df.agg(*aggs)
        structs = []
        for i, c in enumerate(num):
            stats = [("Min.", F.col(f"lo{i}")), ("Mean", F.col(f"m{i}")), ("Max.", F.col(f"hi{i}")),
                     ("NA's", F.when(F.col(f"na{i}") > 0, F.col(f"na{i}")))]
            structs += [F.struct(F.lit(c).alias("column_name"), F.lit(s).alias("stat"), v.cast("double").alias("value")) for s, v in stats]
        parts.append(_rows(agg, structs).where(F.col("value").isNotNull() | (F.col("stat") != "NA's")))
        q = column_quartiles(df, num)
        parts.append(q.select("column_name", F.inline(F.array(*[
            F.struct(F.lit(label).alias("stat"), F.col(f"q{i}").cast("double").alias("value"))
            for i, label in enumerate(["1st Qu.", "Median", "3rd Qu."])]))))
    if txt:
        bools = {f.name for f in df.schema.fields if isinstance(f.dataType, T.BooleanType)}
        shown = df.select(*[F.upper(F.col(c).cast("string")).alias(c) if c in bools else F.col(c).cast("string").alias(c) for c in txt])
        counts = level_counts(shown, txt).withColumn("__neg", -F.col("n"))
        # Positions by falling count (ties by value) come from bucketed row numbers, so a column
        # with very many levels is ranked across tasks; the level count of each column joins
        # back as a broadcast of one row per column.
        ranked = row_numbers(counts, "__neg", by=["column_name"], name="__pos", tie_break=["value"])
        nulls = null_profile(df.select(*txt)).select("column_name", F.col("nulls").cast("double").alias("value"))
        sizes = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("__levels")).join(nulls, "column_name").select(
            "column_name", "__levels", F.when(F.col("value") > 0, max_rows - 1).otherwise(max_rows).alias("__room"))
        ranked = join_per_group(ranked, sizes, ["column_name"], groups=len(txt))
        shown = (F.col("__levels") <= F.col("__room")) | (F.col("__pos") < F.col("__room"))
        label = F.when(shown, F.col("value")).otherwise(F.lit("(Other)"))
        levels = ranked.groupBy("column_name", label.alias("stat")).agg(F.sum("n").cast("double").alias("value"))
        parts += [levels, nulls.where("value > 0").select("column_name", F.lit("NA's").alias("stat"), "value")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(df: DataFrame, col: str, name: str = "n", pct: str = "pct", dropna: bool = True) -> DataFrame:
    """Count and percentage of each value of ``col`` (non-null values unless ``dropna=False``)."""
    src = df.where(F.col(col).isNotNull()) if dropna else df
    counts = src.groupBy(col).agg(F.count(F.lit(1)).alias(name))
    return share_of_total(counts, name, name=pct)


def group_count(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Row count by one or more keys (null keys form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def crosstab(df: DataFrame, row: str, col: str, values: Sequence[str] | None = None, total: str | None = "total") -> DataFrame:
    """Wide count table: one row per ``row`` value, one zero-filled column per listed ``col``
    value (by default every observed value, in sorted order; a listed value with no rows
    still gets its column of zeros)."""
    if values is None:
        values = level_list(df, col)
    aggs = [F.count_if(F.col(col) == F.lit(v)).alias(v) for v in values]
    out = df.groupBy(row).agg(*aggs)
    if total:
        out = out.withColumn(total, sum((F.col(v) for v in values), F.lit(0)).cast("bigint"))
    return out


def group_sum(df: DataFrame, keys: Sequence[str], col: str, name: str = "total") -> DataFrame:
    """Sum of ``col`` by zero or more keys; nulls are skipped."""
    return df.groupBy(*keys).agg(F.sum(col).alias(name))


def group_mean(df: DataFrame, keys: Sequence[str], col: str, name: str = "mean") -> DataFrame:
    """Mean of ``col`` by group, over non-null values."""
    return df.groupBy(*keys).agg(F.avg(col).alias(name))


def group_median(df: DataFrame, keys: Sequence[str], col: str, name: str = "median", exact: bool = True) -> DataFrame:
    """Median by group; exact (middle pair averaged) unless ``exact=False``."""
    if not exact:
        return df.groupBy(*keys).agg(F.percentile_approx(F.col(col).cast("double"), 0.5, 10000).cast("double").alias(name))
    q = quantile_values(df, col, [0.5], keys)
    return q.select(*keys, F.col("value").alias(name))


def quantiles(df: DataFrame, col: str, probs: Sequence[float], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """One row per probability: linearly interpolated quantile, or with ``exact=False`` a
    value whose rank is within ``n / accuracy`` of the target."""
    if exact:
        return quantile_values(df, col, probs)
    x = F.col(col).cast("double")
    ps = [float(p) for p in probs]
    agg = df.agg(F.percentile_approx(x, ps, accuracy).alias("__q"))
    return agg.select(F.posexplode(F.col("__q")).alias("__i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("__i") + 1).alias("prob"), F.col("value").cast("double").alias("value")
    )


def rate_by_group(df: DataFrame, keys: Sequence[str], cond: Column, total: str = "total", hits: str = "hits", pct: str = "pct") -> DataFrame:
    """Total, hits and hit percentage of each group, in one aggregate."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(total), F.count_if(cond).alias(hits)).withColumn(
        pct, percent_of(F.col(hits), F.col(total))
    )


def segment_summary(df: DataFrame, cond: Column, col: str, count: str = "rows", mean: str = "mean") -> DataFrame:
    """Size of the segment where ``cond`` holds and the mean of ``col`` over it."""
    return df.where(cond).agg(F.count(F.lit(1)).alias(count), F.avg(col).alias(mean))


def removal_audit(df: DataFrame, rule: Column, scope: Column | None = None) -> DataFrame:
    """Rows that a cleaning rule removes and keeps (within ``scope``), with shares."""
    src = df.where(scope) if scope is not None else df
    removed = F.coalesce(rule, F.lit(False))
    return count_where(src, {"removed": removed, "kept": ~removed}, label="outcome")


def histogram_bins(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width bins over [min, max]: left-closed, the last bin also closed; empty bins kept."""
    x = F.col(col).cast("double")
    mm = aggregate_row(df, lo=F.min(x), hi=F.max(x))
    width = (mm["hi"] - mm["lo"]) / F.lit(float(bins))
    b = F.when(mm["hi"] == mm["lo"], F.lit(1)).otherwise(
        F.least(F.floor((x - mm["lo"]) * F.lit(float(bins)) / (mm["hi"] - mm["lo"])).cast("int") + 1, F.lit(bins))
    )
    counts = df.where(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left")
    return out.select(
        "bin",
        (mm["lo"] + (F.col("bin") - 1) * width).alias("bin_start"),
        (mm["lo"] + F.col("bin") * width).alias("bin_end"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def histogram_width(df: DataFrame, col: str, width: float, by: Sequence[str] | None = None) -> DataFrame:
    """Fixed-width bins centred on multiples of ``width``, closed on the right; only bins
    holding rows are returned."""
    x = F.col(col).cast("double")
    idx = F.ceil(x / F.lit(float(width)) - F.lit(0.5)).cast("bigint")
    out = df.where(x.isNotNull()).groupBy(*(by or []), idx.alias("bin_index")).agg(F.count(F.lit(1)).alias("n"))
    return out.withColumn("bin_center", F.lit(float(width)) * F.col("bin_index"))


def box_stats(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR of the quartiles, and the
    number of rows outside that range, for each group.

    Two passes: grouped percentiles, then conditional min / max / count over the rows joined
    to their group's figures (broadcast when the number of groups is small, see
    :func:`~tablelens.operators.relate.join_per_group`).
    """
    x = F.col(col).cast("double")
    groups, widest = group_widths(df, col, by)
    q = quantile_values(df, col, [0.25, 0.5, 0.75], by, widest=widest)
    stats = q.groupBy(*by).agg(*[F.max(F.when(F.col("prob") == p, F.col("value"))).alias(n)
                                 for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    stats = stats.withColumns(
        {"__lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")), "__hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))}
    )
    rows = df.select(*by, x.alias("__x")).where(F.col("__x").isNotNull())
    joined = join_per_group(rows, stats, list(by), groups=groups)
    inside = (F.col("__x") >= F.col("__lo")) & (F.col("__x") <= F.col("__hi"))
    return joined.groupBy(*by).agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(inside, F.col("__x"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("__x"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
    )


def scatter_grid(df: DataFrame, by: str, y: str, size: str, log_y: bool = True) -> DataFrame:
    """Count, mean and max of ``size`` per group and power-of-ten band of ``y`` (``y <= 0``
    or null gets a null band); with ``log_y=False`` each distinct ``y`` is its own band."""
    band = F.when(F.col(y) > 0, F.floor(F.log10(F.col(y)))).cast("bigint") if log_y else F.col(y)
    return df.groupBy(by, band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(size).alias("mean"), F.max(size).alias("max")
    )
