"""Logistic models that are tested on the period after the ones they learned from.

There is one model for each period but the first, fitted on all earlier rows.  All of them are
fitted together: a Newton step of every model is one pass over the rows, in which a row adds to the
sums of all later periods.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.operators.encoding import Design
from tablelens.operators.joint import Model, fit_jointly
from tablelens.operators.ordered import ROWS_PER_BUCKET, running_totals
from tablelens.session import write_table


def score_next_period(df: DataFrame, period: str, label: Column, design: Design, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """For each value of ``period`` but the first, fit the design on all earlier rows and score its own.

    Returns ``period``, ``train_rows``, ``test_rows``, ``majority_share``, ``accuracy``, ``sensitivity``,
    ``specificity`` (at a probability above 0.5) and ``auc`` (ties counted half).  Rates without rows to
    count are null.  Rows with a null period, label or design value are left out.
    """
    spark = df.sparkSession
    x = F.array(*[column.cast("double") for _, column in design.columns])
    known = df.select(F.col(period).alias("name"), label.cast("double").alias("y"), x.alias("x")).where(
        F.col("name").isNotNull() & F.col("y").isNotNull() & ~F.exists("x", lambda v: v.isNull()))
    counts = known.groupBy("name").agg(F.count(F.lit(1)).alias("n")).orderBy("name").collect()
    numbers = spark.createDataFrame([(r["name"], i) for i, r in enumerate(counts)], f"name {df.schema[period].dataType.simpleString()}, period int")
    rows = write_table(known.join(F.broadcast(numbers), "name").select("period", "y", "x"), "design_by_period")
    columns = [(i,) for i in range(len(design.columns))]
    fits = fit_jointly(rows, [Model(columns, m) for m in range(1, len(counts))])
    # Columns that the earlier rows leave undetermined don't count.
    fitted = {m: np.nan_to_num(fit.estimates) for m, fit in enumerate(fits, start=1)}
    before = np.cumsum([0, *[r["n"] for r in counts]])
    models = spark.createDataFrame([(counts[m]["name"], m, int(before[m]), b.tolist()) for m, b in fitted.items()],
                                   f"name {df.schema[period].dataType.simpleString()}, period int, train_rows long, b array<double>")
    margin = F.aggregate(F.zip_with("x", "b", lambda v, b: v * b), F.lit(0.0), lambda total, v: total + v)
    scored = rows.join(F.broadcast(models.select("period", "b")), "period").select("period", "y", (1 / (1 + F.exp(-margin))).alias("p"))
    by_score = scored.groupBy("period", "p").agg(F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg"))
    # The running totals read their input several times; stored, it is scored and grouped once.
    by_score = write_table(by_score, "rows_by_score")
    above = running_totals(by_score, "p", {"tp": F.col("pos")}, by=["period"], descending=True, rows_per_bucket=rows_per_bucket)
    hit = F.col("p") > 0.5
    figures = above.groupBy("period").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.sum(F.when(hit, F.col("pos")).otherwise(0)).alias("tp"), F.sum(F.when(~hit, F.col("neg")).otherwise(0)).alias("tn"),
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2)).alias("area"))
    n = F.col("pos") + F.col("neg")
    return figures.join(F.broadcast(models), "period").select(
        F.col("name").alias(period), "train_rows", n.alias("test_rows"), (F.greatest("pos", "neg") / n).alias("majority_share"), ((F.col("tp") + F.col("tn")) / n).alias("accuracy"),
        F.try_divide("tp", "pos").alias("sensitivity"), F.try_divide("tn", "neg").alias("specificity"),
        F.try_divide(F.col("area"), F.col("pos").cast("double") * F.col("neg")).alias("auc"))
