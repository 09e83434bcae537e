"""Whole-table statistics as literals.

A statistic that several expressions need (a mean and a deviation, two quartiles, a min and
a max) is computed by one global aggregate -- partial results in every task, merged once --
and its single row is turned into typed literals.  That is one small job per statistic set,
and every later expression sees the same values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_row(df: DataFrame, **aggs: Column) -> dict[str, Column]:
    """Run the named aggregates in one pass and return each result as a typed literal."""
    one = df.agg(*[a.alias(n) for n, a in aggs.items()])
    types = {f.name: f.dataType for f in one.schema.fields}
    row = one.first()
    return {n: F.lit(row[n]).cast(types[n]) for n in aggs}
