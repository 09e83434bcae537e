"""How many others run at the same time as each row that spans some days.

Comparing every row with all that overlap it grows with the square of the rows.  Here the days of
each group become one small calendar with running counts of rows begun and over.  What a
row needs of its days follows from the calendar at its first and last day, however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.operators.relate import join_per_group
from tablelens.session import write_table


def _calendar(spans: DataFrame, by: str, longest: int) -> DataFrame:
    """One row for each group and day: rows ``begun`` until then, ``over`` before it, ``active`` on it and
    on all days until then (``summed``), and ``peaks``, the most active on one of the next 1, 2, 4, ... days."""
    one, none = F.lit(1), F.lit(0)
    changes = spans.select(by, F.inline(F.array(*[
        F.struct(day.alias("day"), begun.alias("begun"), over.alias("over"))
        for day, begun, over in ((F.col("__first"), one, none), (F.col("__last") + 1, none, one))])))
    every = changes.groupBy(by).agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        by, F.explode(F.sequence("lo", "hi")).alias("day"), none.alias("begun"), none.alias("over"))
    days = changes.groupBy(by, "day").agg(F.sum("begun").alias("begun"), F.sum("over").alias("over")).union(every)
    in_order = Window.partitionBy(by).orderBy("day")
    days = days.groupBy(by, "day").agg(F.sum("begun").alias("begun"), F.sum("over").alias("over"))
    days = days.withColumns({c: F.sum(c).over(in_order) for c in ("begun", "over")}).withColumn("active", F.col("begun") - F.col("over"))
    days = days.withColumns({"summed": F.sum("active").over(in_order), "peak0": F.col("active")})
    levels = longest.bit_length()
    for k in range(1, levels):
        half = f"peak{k - 1}"
        days = days.withColumn(f"peak{k}", F.greatest(half, F.lead(half, 1 << (k - 1)).over(in_order)))
    return days.select(by, "day", "begun", "over", "active", "summed", F.array(*[f"peak{k}" for k in range(max(1, levels))]).alias("peaks"))


def count_rivals(runs: DataFrame, by: str, first: str, last: str) -> DataFrame:
    """Add to each row the length of its run (``days``), the number of other rows of its group that run
    on any of these days (``rivals``), their number on an average day (``mean_rivals``) and on the
    fullest (``peak_rivals``).

    ``first`` and ``last`` are dates, both included; rows without either or with ``last`` before
    ``first`` are left out and rival nobody.  Nulls in ``by`` are a group."""
    spans = runs.withColumns({"__first": F.unix_date(first), "__last": F.unix_date(last)}).where("__last >= __first")
    length = F.col("__last") - F.col("__first") + 1
    longest = spans.agg(F.max(length)).first()[0] or 0
    calendar = write_table(_calendar(spans, by, longest), "calendar")
    size = calendar.count()
    # Two stretches of a power of two days cover the run, one from its first day and one to its last.
    level = F.length(F.bin(length)) - 1
    placed = spans.withColumns({"__level": level, "__later": F.col("__last") + 1 - F.pow(F.lit(2), level).cast("int")})
    for day, figures in (("__first", ("over", "active", "summed", "peaks")), ("__last", ("begun", "summed")), ("__later", ("peaks",))):
        there = calendar.select(by, F.col("day").alias(day), *[F.col(c).alias(f"{day}_{c}") for c in figures])
        placed = join_per_group(placed, there, [by, day], groups=size)
    total = F.col("__last_summed") - F.col("__first_summed") + F.col("__first_active")
    return placed.select(
        *runs.columns, length.alias("days"), (F.col("__last_begun") - F.col("__first_over") - 1).alias("rivals"),
        ((total - length) / length).alias("mean_rivals"),
        (F.greatest(F.get("__first_peaks", "__level"), F.get("__later_peaks", "__level")) - 1).alias("peak_rivals"))
