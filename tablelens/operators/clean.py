"""Projections, filters and cleaning rules.

Filters are plain Catalyst predicates so they merge and reach the Parquet scan.  Negated
tests keep rows whose outcome is unknown (null), as a spreadsheet user expects when removing
labelled rows.  Outlier trims take their statistics from one global aggregate per step (map-side
partial results, merged once) and compare every row with the resulting literals, so no raw
rows move between nodes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.operators.quantiles import quantile_values
from tablelens.operators.scalars import aggregate_row
from tablelens.session import work_dir

# Keys on several rows whose hashes are sent to every task (about 60 MB there).
REPEATED_AT_ONCE = 2_000_000


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove the named columns."""
    return df.drop(*cols)


def derive_columns(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add or overwrite computed columns in one projection."""
    return df.withColumns(exprs)


def filter_rows(df: DataFrame, *conds: Column) -> DataFrame:
    """Keep rows where every condition holds (conditions that are null drop the row)."""
    if not conds:
        return df
    return df.where(reduce(lambda a, b: a & b, conds))


def keep_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Keep rows whose ``col`` is one of ``values`` (exact comparison; null goes)."""
    return df.where(F.col(col).isin(list(values)))


def exclude_values(df: DataFrame, mapping: Mapping[str, Iterable]) -> DataFrame:
    """Remove rows whose column holds one of the listed labels; nulls stay."""
    conds = [~F.coalesce(F.col(c).isin(list(v)), F.lit(False)) for c, v in mapping.items()]
    return filter_rows(df, *conds)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove rows with a null in any of the given columns."""
    return df.dropna(subset=list(cols))


def drop_violations(df: DataFrame, rule: Column) -> DataFrame:
    """Remove rows where ``rule`` is true; rows where it is unknown stay."""
    return df.where(~F.coalesce(rule, F.lit(False)))


def split_by_level(df: DataFrame, col: str, levels: Sequence[str]) -> dict[str, DataFrame]:
    """One lazy table per level of ``col``; each is a pushed-down filter of the same scan."""
    return {level: df.where(F.col(col) == F.lit(level)) for level in levels}


def drop_repeats(df: DataFrame) -> DataFrame:
    """Keep one row of each group of exact repeats.

    Runs as a hash aggregate keyed by the whole row, which collapses copies inside each task
    before the shuffle, so a row repeated in a third of the table costs one row per task.
    Project to the needed columns first: when the data promises that rows equal in a key are
    copies, distinct projected rows are then exactly one row per key.
    """
    return df.distinct()


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column], max_repeated: int = REPEATED_AT_ONCE) -> DataFrame:
    """Keep, for each ``key``, the row that is greatest in ``order`` (ties broken by the
    remaining columns, so the choice is deterministic).

    Only hashes of the keys are shuffled to find those on several rows.  A row that has its key to
    itself stays where it is; the others are compared.  With more than ``max_repeated`` such keys,
    all rows are.
    """
    hashed = df.withColumn("__key", F.xxhash64(F.col(key)))
    work_dir(df.sparkSession)  # names the folder for the checkpoint
    # A checkpoint, unlike a written table, doesn't add to the files that the result is read from.
    repeated = hashed.groupBy("__key").count().where("count > 1").select("__key").checkpoint()
    if repeated.count() > max_repeated:
        return _greatest_per_key(df, key, order)
    several = hashed.join(F.broadcast(repeated), "__key", "left_semi").select(*df.columns)
    alone = hashed.join(F.broadcast(repeated), "__key", "left_anti").select(*df.columns)
    return alone.union(_greatest_per_key(several, key, order))


def _greatest_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Runs as one aggregate of ``max(struct(...))``, which Spark pre-aggregates in each task: a hot
    key never gathers its rows in one place."""
    others = [c for c in df.columns if c != key]
    ranked = F.struct(
        *[o.alias(f"__o{i}") for i, o in enumerate(order)],
        *[F.col(c).alias(c) for c in others],
    )
    best = df.groupBy(key).agg(F.max(ranked).alias("__best"))
    return best.select(key, *[F.col("__best")[c].alias(c) for c in others]).select(*df.columns)


def zscore_bounds(df: DataFrame, col: str) -> tuple[Column, Column]:
    """Mean and sample deviation of ``col``, from one aggregate, as literals."""
    stats = aggregate_row(df, m=F.avg(col), s=F.stddev_samp(col))
    return stats["m"], stats["s"]


def zscore_within(df: DataFrame, col: str, k: float) -> Column:
    """True when ``|z| <= k`` or z is unknown (null value, one row, or zero spread)."""
    mean, sd = zscore_bounds(df, col)
    z = F.try_divide(F.col(col) - mean, sd)
    return F.coalesce(F.abs(z) <= F.lit(float(k)), F.lit(True))


def trim_zscore(df: DataFrame, steps: Sequence[tuple[str, float]]) -> DataFrame:
    """Remove rows with ``abs(z) > k``, step by step; each step's statistics come from the
    survivors of the previous steps.  Rows whose z is unknown stay."""
    out = df
    for col, k in steps:
        out = out.where(zscore_within(out, col, k))
    return out


def iqr_fence(df: DataFrame, col: str, k: float = 1.5) -> dict[str, Column]:
    """Quartiles (linear interpolation) and upper fence ``Q3 + k * IQR``, from one aggregate."""
    got = {r["prob"]: r["value"] for r in quantile_values(df, col, [0.25, 0.75]).collect()}
    q1, q3 = (F.lit(got.get(p)).cast("double") for p in (0.25, 0.75))
    return {"q1": q1, "q3": q3, "fence": q3 + F.lit(float(k)) * (q3 - q1)}


def trim_iqr(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Keep rows with ``col <= Q3 + k * IQR`` (upper fence only; nulls go)."""
    return df.where(F.col(col) <= iqr_fence(df, col, k)["fence"])
