"""Exact running totals and row numbers over raw rows, without a single-partition window.

A window ordered over a whole table (or over one class) runs in one task.  Instead rows are
cut into key-range buckets from approximate quantiles (``QuantileDiscretizer``, one pass),
summed per bucket, and the bucket totals are turned into offsets.  The running total of a
row is its offset plus a running total inside its own bucket, so every window is
partitioned by bucket and the work spreads over the cluster.  Results are exact: the
quantiles only decide how rows are grouped, never the totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.operators.relate import join_per_group

ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 200_000
# Finest rank precision asked of the bucket edges; the approximate-quantile summary grows with
# its inverse.  Edges only need to be non-decreasing for exact totals, so coarser edges just
# make buckets less even.
FINEST_EDGE_ERROR = 1e-5


def add_range_bucket(df: DataFrame, key: str, rows_per_bucket: int = ROWS_PER_BUCKET,
                     name: str = "__bucket") -> tuple[DataFrame, int]:
    """Add a bucket number that never decreases with ``key`` (equal keys share a bucket), and
    return the number of buckets asked for (1 when the rows fit in one bucket)."""
    n = df.count()
    buckets = int(min(MAX_BUCKETS, max(1, -(-n // max(1, rows_per_bucket)))))
    if buckets <= 1:
        return df.withColumn(name, F.lit(0.0)), 1
    keyd = "__bucket_key"
    staged = df.withColumn(keyd, F.col(key).cast("double"))
    model = QuantileDiscretizer(
        numBuckets=buckets, inputCol=keyd, outputCol=name, relativeError=max(1.0 / (4.0 * buckets), FINEST_EDGE_ERROR),
        handleInvalid="keep",
    ).fit(staged.select(keyd))
    return model.transform(staged).drop(keyd), buckets


def running_totals(
    df: DataFrame,
    key: str,
    values: Mapping[str, Column],
    by: Sequence[str] | None = None,
    descending: bool = False,
    inclusive: bool = True,
    tie_break: Sequence[str] | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add, for each name in ``values``, the sum of that expression over the rows of the same
    ``by`` group that come before this row in ``key`` order (and the row itself when
    ``inclusive``).  ``key`` plus ``tie_break`` must order the rows of a group totally."""
    by = list(by or [])
    tie_break = list(tie_break or [])
    staged = df.withColumns({f"__v_{k}": v for k, v in values.items()})
    staged, buckets = add_range_bucket(staged, key, rows_per_bucket)
    bucket = F.col("__bucket")
    if descending:
        bucket = -bucket
    staged = staged.withColumn("__bucket", bucket)

    if buckets <= 1:
        # All rows fit in one bucket: nothing precedes it, so every offset is zero.
        joined = staged.withColumns({f"__o_{k}": F.lit(0) for k in values})
    else:
        totals = staged.groupBy(*by, "__bucket").agg(*[F.sum(f"__v_{k}").alias(f"__t_{k}") for k in values])
        w_off = Window.partitionBy(*by).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(
            *by, "__bucket", *[F.coalesce(F.sum(f"__t_{k}").over(w_off), F.lit(0)).alias(f"__o_{k}") for k in values]
        )
        joined = join_per_group(staged, offsets, [*by, "__bucket"])
    order = [F.col(key).desc() if descending else F.col(key).asc(), *[F.col(t).asc() for t in tie_break]]
    frame = (Window.unboundedPreceding, 0) if inclusive else (Window.unboundedPreceding, -1)
    w_in = Window.partitionBy(*by, "__bucket").orderBy(*order).rowsBetween(*frame)
    out = joined.withColumns(
        {k: F.col(f"__o_{k}") + F.coalesce(F.sum(f"__v_{k}").over(w_in), F.lit(0)) for k in values}
    )
    return out.drop("__bucket", *[f"__v_{k}" for k in values], *[f"__o_{k}" for k in values])


def row_numbers(df: DataFrame, key: str, by: Sequence[str] | None = None, name: str = "row_number",
                tie_break: Sequence[str] | None = None, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Row number from 1 within each ``by`` group in ascending ``key`` order."""
    return running_totals(df, key, {name: F.lit(1)}, by=by, tie_break=tie_break, rows_per_bucket=rows_per_bucket)
