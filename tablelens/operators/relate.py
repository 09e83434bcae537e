"""Joins, shares, scaling, stacked segments and sorted views.

Windows here run over aggregated tables (one row per group or level), never over raw rows
without a partition key.  Whole-table totals come from scalar subqueries, which Spark
computes once with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import percent_of
from tablelens.operators.scalars import aggregate_row
from tablelens.session import write_table

# Largest per-group table (rows) that is broadcast to every task: a few columns per group,
# so well under the usual broadcast size even with long text keys.
BROADCAST_MAX_ROWS = 200_000


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; the keys appear once, from the left."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def join_per_group(rows: DataFrame, per_group: DataFrame, keys: Sequence[str], how: str = "inner",
                   max_rows: int = BROADCAST_MAX_ROWS, groups: int | None = None) -> DataFrame:
    """Null-safe join of raw rows to a table with one row per group (figures, offsets,
    targets).

    A per-group table of at most ``max_rows`` rows is broadcast, so a group that holds a large
    share of the rows never lands in one task.  ``groups`` is the table's row count when the
    caller has already measured it; otherwise the table is written once under the work folder
    and counted from its files.  A larger table is joined by shuffle, where adaptive execution
    splits skewed partitions.
    """
    if groups is not None and groups <= max_rows:
        return null_safe_join(rows, F.broadcast(per_group), keys, how)
    stored = write_table(per_group, "per_group")
    if stored.count() <= max_rows:
        stored = F.broadcast(stored)
    return null_safe_join(rows, stored, keys, how)


def aligned_ratio(num: DataFrame, den: DataFrame, on: Sequence[str], num_col: str, den_col: str, name: str = "ratio") -> DataFrame:
    """``100 * num / den`` for two keyed series; a key present on one side only gives null."""
    return num.join(den, list(on), "full").withColumn(name, percent_of(num_col, den_col))


def lookup(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Fetch the columns of ``other`` at the keys of ``df`` (left join)."""
    return df.join(other, list(on), "left")


def keep_matching(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other`` (semi join)."""
    return df.join(other.select(*key), list(key), "left_semi")


def exclude_matching(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``other`` (anti join)."""
    return df.join(other.select(*key), list(key), "left_anti")


def share_of_total(df: DataFrame, col: str, by: Sequence[str] | None = None, name: str = "pct") -> DataFrame:
    """``100 * x / sum(x)``, over the whole table or within ``by`` groups.

    Meant for aggregated tables.  The whole-table total is a scalar subquery, so no window
    gathers the table into one partition.
    """
    if by:
        total = F.sum(col).over(Window.partitionBy(*by))
    else:
        total = df.select(F.sum(col)).scalar()
    return df.withColumn(name, percent_of(F.col(col), total))


def minmax_scale(df: DataFrame, col: str, name: str = "scaled") -> DataFrame:
    """``(x - min) / (max - min)`` over the table; 0 everywhere when max equals min."""
    mm = aggregate_row(df, lo=F.min(col), hi=F.max(col))
    scaled = F.when(mm["hi"] == mm["lo"], F.lit(0.0)).otherwise(
        (F.col(col) - mm["lo"]) / (mm["hi"] - mm["lo"])
    )
    return df.withColumn(name, scaled)


def stack_segments(df: DataFrame, bar: Sequence[str], segment: str, value: str, prefix: str = "seg") -> DataFrame:
    """Start, end and midpoint of each segment within its bar, segments in ascending order."""
    w = Window.partitionBy(*bar).orderBy(F.col(segment).asc_nulls_first())
    start = F.coalesce(F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    out = df.withColumn(f"{prefix}_start", start)
    out = out.withColumn(f"{prefix}_end", F.col(f"{prefix}_start") + F.col(value))
    return out.withColumn(f"{prefix}_mid", (F.col(f"{prefix}_start") + F.col(f"{prefix}_end")) / F.lit(2.0))


def head(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``key`` order (a top-n: each task keeps only n rows)."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


def sort_by(df: DataFrame, col: str, tie_break: Sequence[str], descending: bool = True) -> DataFrame:
    """Full sort on ``col`` (nulls last), ties broken by ``tie_break`` ascending."""
    first = F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()
    return df.orderBy(first, *[F.col(t).asc_nulls_last() for t in tie_break])


def rank_rows(df: DataFrame, col: str, tie_break: Sequence[str], by: Sequence[str] | None = None,
              descending: bool = True, name: str = "rank") -> Column:
    """Gap-free rank 1..n by ``col`` (ties broken by ``tie_break``), within ``by`` groups.

    For aggregated tables (one row per level); ranking raw rows should use the
    bucketed running totals in :mod:`tablelens.operators.ordered`.
    """
    first = F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()
    w = Window.partitionBy(*(by or [])).orderBy(first, *[F.col(t).asc_nulls_last() for t in tie_break])
    return F.row_number().over(w).alias(name)


def top_k(df: DataFrame, col: str, tie_break: Sequence[str], k: int = 5, by: Sequence[str] | None = None,
          descending: bool = True, name: str = "position") -> DataFrame:
    """The ``k`` highest rows by ``col`` (within each ``by`` group), with their position."""
    if not by:
        first = F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()
        top = df.orderBy(first, *[F.col(t).asc_nulls_last() for t in tie_break]).limit(k)
        return top.withColumn(name, rank_rows(top, col, tie_break, None, descending))
    ranked = df.withColumn(name, rank_rows(df, col, tie_break, by, descending))
    return ranked.where(F.col(name) <= k)
