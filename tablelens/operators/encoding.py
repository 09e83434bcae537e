"""Factor levels, indicator (one-hot) columns and treatment-coded design matrices.

Level lists are the only thing collected to Python: they are model metadata, bounded by a
factor's number of levels, and they fix the column layout of a design.  Indicators are
built as ``(c == level)`` expressions in one projection, so encoding is a narrow, codegen'd
map with no join and no shuffle.  Levels seen only outside the training rows get all-zero
indicators instead of failing.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.operators.profile import level_counts


def factor_levels(df: DataFrame, cols: Sequence[str], levels: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """(column_name, level, code): distinct non-null values of each column, coded from 0 in
    ascending binary order.  A column listed in ``levels`` takes the given levels in the
    given order instead (including levels absent from the data)."""
    given = dict(levels or {})
    found = [c for c in cols if c not in given]
    parts = []
    if found:
        seen = level_counts(df, found).select("column_name", F.col("value").alias("level"))
        code = F.row_number().over(Window.partitionBy("column_name").orderBy("level")) - 1
        parts.append(seen.withColumn("code", code.cast("int")))
    if given:
        rows = [(c, str(lv), i) for c in cols if c in given for i, lv in enumerate(given[c])]
        parts.append(df.sparkSession.createDataFrame(rows, "column_name string, level string, code int"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sanitize(name: str) -> str:
    """Column-safe name: '&' becomes 'and', other non-word characters '_'."""
    return re.sub(r"\W", "_", name.replace("&", "and"))


def one_hot(df: DataFrame, col: str, levels: Sequence[str], drop_first: bool = True, prefix: str | None = None) -> DataFrame:
    """Add an indicator column ``<prefix>_<level>`` per level (first level dropped)."""
    pre = prefix if prefix is not None else col
    use = list(levels)[1:] if drop_first else list(levels)
    names = [sanitize(f"{pre}_{lv}") for lv in use]
    if len(set(names)) != len(names):
        raise ValueError(f"indicator names collide for {col}: {names}")
    return df.withColumns({n: F.coalesce((F.col(col) == F.lit(lv)).cast("int"), F.lit(0)) for n, lv in zip(names, use)})


def one_hot_long(df: DataFrame, key: str, col: str, levels: Sequence[str] | Column, extra: Sequence[Column] = ()) -> DataFrame:
    """Long form of :func:`one_hot`: one row per (key, level) for every level but the first.
    ``levels`` is a list or an array column, such as :func:`profile.level_array` gives."""
    known = levels if isinstance(levels, Column) else F.array(*[F.lit(lv) for lv in levels]).cast("array<string>")
    others = F.slice(known, 2, F.size(known))
    indicator = F.coalesce((F.col("__value") == F.col("level")).cast("int"), F.lit(0))
    return (df.select(key, *extra, F.col(col).cast("string").alias("__value"), F.explode(others).alias("level"))
            .withColumn("indicator", indicator).drop("__value"))


def align_columns(df: DataFrame, cols: Sequence[str], fill: int | float = 0) -> DataFrame:
    """Give a table exactly the columns ``cols``: missing ones filled, extra ones dropped."""
    have = set(df.columns)
    return df.select(*[F.col(c) if c in have else F.lit(fill).alias(c) for c in cols])


@dataclass
class Design:
    """Treatment-coded design: ``columns`` are (term label, Column) pairs, intercept first."""

    columns: list[tuple[str, Column]] = field(default_factory=list)
    term_of: dict[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]


def crossed(*variables: str) -> list[tuple[str, ...]]:
    """Terms of ``a * b * ...``: every non-empty combination, smaller combinations first."""
    out: list[tuple[str, ...]] = []
    for r in range(1, len(variables) + 1):
        out += list(itertools.combinations(variables, r))
    return out


def design_matrix(terms: Sequence[tuple[str, ...]], factors: dict[str, Sequence[str]], intercept: bool = True,
                  prefixed: bool = False) -> Design:
    """Columns of a treatment-coded model.

    ``terms`` are tuples of variable names; a variable listed in ``factors`` is categorical
    with the given levels (the first is the baseline and gets no column), any other variable
    is numeric.  An interaction term's columns are the products of its variables' columns,
    labelled ``a:b``.  Indicator columns are labelled by their level, or ``var_level`` when
    ``prefixed``.
    """
    design = Design()
    if intercept:
        design.columns.append(("intercept", F.lit(1.0)))
        design.term_of["intercept"] = "intercept"
    seen: set[str] = set()
    for term in terms:
        parts = []
        for var in term:
            if var in factors:
                parts.append([(f"{var}_{lv}" if prefixed else lv, F.coalesce((F.col(var) == F.lit(lv)).cast("double"), F.lit(0.0)))
                              for lv in list(factors[var])[1:]])
            else:
                parts.append([(var, F.col(var).cast("double"))])
        for combo in itertools.product(*parts):
            label = ":".join(lbl for lbl, _ in combo)
            if label in seen:
                continue
            seen.add(label)
            expr = combo[0][1]
            for _, c in combo[1:]:
                expr = expr * c
            design.columns.append((label, expr))
            design.term_of[label] = ":".join(term)
    return design
