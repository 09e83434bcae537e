"""Deepest shortage and highest surplus of a running balance, for any number of movements.

A running total over all movements of one key would gather a busy key in one task.  Here movements
are summed by instant first, then each stretch of time is reduced to its total and the lowest and
highest balance within it, counted from zero.  Such summaries follow one another by adding the
totals before them, so a key needs one row for each stretch and its rows spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_extremes(movements: DataFrame, key: str, at: str, change: str, stretch: str = "hour") -> DataFrame:
    """For each ``key``: ``gained`` and ``lost`` (sums of positive and of negative changes), ``net``, and
    the ``lowest`` and ``highest`` balance ever reached from 0, with ``lowest_at``, the first time of the
    lowest one.

    Changes at the same time count together.  A null time comes before all others.  ``lowest`` is at
    most 0 and ``highest`` at least 0; ``lowest_at`` is null when the balance never falls below 0.
    Rows with a null key or change are left out.  ``stretch`` is a unit of ``date_trunc``.
    """
    amount = F.col(change)
    instants = movements.where(F.col(key).isNotNull() & amount.isNotNull()).groupBy(key, at).agg(
        F.sum(amount).alias("change"), F.sum(F.greatest(amount, F.lit(0))).alias("gained"), F.sum(F.greatest(-amount, F.lit(0))).alias("lost"))
    placed = instants.withColumn("stretch", F.date_trunc(stretch, at))
    so_far = F.sum("change").over(Window.partitionBy(key, "stretch").orderBy(at))
    # Of equal balances the earliest counts.
    summed = placed.withColumn("balance", so_far).groupBy(key, "stretch").agg(
        F.sum("change").alias("total"), F.sum("gained").alias("gained"), F.sum("lost").alias("lost"),
        F.min(F.struct("balance", F.col(at).alias("at"))).alias("low"), F.max("balance").alias("high"))
    before = F.coalesce(F.sum("total").over(Window.partitionBy(key).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    joined = summed.withColumn("before", before).groupBy(key).agg(
        F.sum("gained").alias("gained"), F.sum("lost").alias("lost"), F.sum("total").alias("net"),
        F.min(F.struct((F.col("before") + F.col("low.balance")).alias("balance"), F.col("low.at").alias("at"))).alias("low"),
        F.max(F.col("before") + F.col("high")).alias("high"))
    return joined.select(key, "gained", "lost", "net", F.least("low.balance", F.lit(0)).alias("lowest"), F.greatest("high", F.lit(0)).alias("highest"),
                         F.when(F.col("low.balance") < 0, F.col("low.at")).alias("lowest_at"))
