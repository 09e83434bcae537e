"""Reproducible splits, samples and folds from a seeded hash of each row's key.

``u`` is the first 8 hex digits of ``md5(salt:key)`` over 2^32, in [0, 1).  A row's draw
depends only on its key, the operator and the seed, never on the other rows, the partitioning
or the order of arrival, so results are repeatable on any cluster and survive lost executors
(recomputed partitions draw the same values).  The salt names the operator as well as the
seed, so a sample drawn from a training split is not correlated with the split itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.operators.ordered import ROWS_PER_BUCKET, row_numbers
from tablelens.operators.relate import join_per_group

TWO_32 = 4294967296.0


def unit_hash(key: str | Column, salt: str) -> Column:
    """Uniform draw in [0, 1) from the key and a salt."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").cast("double") / F.lit(TWO_32)


def split_fraction(df: DataFrame, key: str, test_size: float, seed: int = 42, name: str = "split") -> DataFrame:
    """Unstratified train/test split: each row is 'test' with probability ``test_size``."""
    u = unit_hash(key, f"split:{seed}")
    return df.withColumn(name, F.when(u < F.lit(float(test_size)), F.lit("test")).otherwise(F.lit("train")))


def split_count(df: DataFrame, key: str, train_size: int, seed: int = 42, name: str = "split",
                oversample: float = 2.0) -> DataFrame:
    """Exactly ``min(train_size, n)`` rows are 'train' (the smallest hash draws), the rest 'test'.

    The cut-off is the ``train_size``-th smallest (draw, key) pair, found by a top-n and
    applied as a literal, so no row is joined.  A top-n sends ``train_size`` candidates from
    every input partition to one task; since the draws are uniform, rows are first limited to
    draws below a bound expected to hold ``oversample`` times ``train_size`` rows (doubled
    until it holds enough), so that task reads a few thousand rows however large the table
    is.  The ``train_size`` smallest draws all lie below any bound that at least
    ``train_size`` rows pass, so the result is exact.
    """
    u = unit_hash(key, f"count:{seed}")
    ranked = F.struct(u.alias("u"), F.col(key).alias("k"))
    size = int(train_size)
    n = df.count()
    bound = min(1.0, oversample * size / n) if n else 1.0
    while bound < 1.0 and df.where(u < F.lit(bound)).count() < size:
        bound = min(1.0, bound * 2.0)
    candidates = df if bound >= 1.0 else df.where(u < F.lit(bound))
    first = candidates.select(ranked.alias("r")).orderBy(F.col("r").asc()).limit(size)
    cutoff = first.select(F.max("r")).scalar()
    return df.withColumn(name, F.when(ranked <= cutoff, F.lit("train")).otherwise(F.lit("test")))


def sample_fraction(df: DataFrame, key: str, frac: float, seed: int = 42) -> DataFrame:
    """Sample without replacement: each row is kept with probability ``frac``."""
    return df.where(unit_hash(key, f"sample:{seed}") < F.lit(float(frac)))


def random_folds(df: DataFrame, key: str, k: int, seed: int = 42, name: str = "fold") -> DataFrame:
    """Independent uniform fold 0..k-1 for each row (fold sizes vary)."""
    return df.withColumn(name, F.floor(unit_hash(key, f"folds:{seed}") * F.lit(int(k))).cast("int"))


def stratified_folds(df: DataFrame, key: str, label: str, k: int, name: str = "fold",
                     rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Class-balanced folds without shuffling: within each ``label`` class, rows in ``key``
    order are cut into ``k`` consecutive groups whose sizes differ by at most one, larger
    groups first.

    Row numbers within a class come from bucketed running counts, so a large class is
    ranked by many tasks rather than one.
    """
    numbered = row_numbers(df, key, by=[label], name="__rn", rows_per_bucket=rows_per_bucket)
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    joined = join_per_group(numbered, sizes, [label])
    i = F.col("__rn") - 1
    q = F.floor(F.col("__n") / k)
    r = F.col("__n") - q * k
    big = r * (q + 1)
    fold = F.when(i < big, F.floor(i / (q + 1))).otherwise(r + F.floor((i - big) / q))
    return joined.withColumn(name, fold.cast("int")).drop("__rn", "__n")
