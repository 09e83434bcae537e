"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is the repetition
rate of its source.  The draw inverts the distribution at a hash of the document, so it needs
no random state, and a recomputed task repeats the same copies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators.relate import join_per_group
from tablelens.operators.scalars import aggregate_row
from tablelens.session import write_table

# Means above this are drawn as a sum of equal parts: sums of Poisson draws are Poisson, and
# exp(-mean) stays far from underflow.
LARGEST_PART = 200.0


def repetition_rates(df: DataFrame, source: str, weights: Mapping[str, float] | None = None,
                     exponent: float = 0.5, total: int | None = None) -> DataFrame:
    """One row per source: ``documents``, ``share`` (its target share) and ``rate``, the mean
    number of copies that brings it there.

    ``weights`` gives target weights by source; a source that it does not name gets none and
    disappears.  Without it a source weighs its document count to the power ``exponent``.
    ``total`` is the wanted number of documents, by default as many as there are.
    """
    sizes = df.groupBy(F.col(source).alias("__source")).agg(F.count(F.lit(1)).alias("documents"))
    if weights is None:
        weight = F.pow(F.col("documents").cast("double"), F.lit(exponent))
    else:
        named = F.create_map(*[F.lit(x) for item in weights.items() for x in item])
        weight = F.coalesce(F.get(F.map_values(F.map_filter(named, lambda k, v: k == F.col("__source"))), F.lit(0)),
                            F.lit(0.0)).cast("double")
    sizes = write_table(sizes.withColumn("__weight", weight), "source_sizes")
    whole = aggregate_row(sizes, documents=F.sum("documents"), weight=F.sum("__weight"))
    share = F.coalesce(F.try_divide(F.col("__weight"), whole["weight"]), F.lit(0.0))
    wanted = F.lit(float(total)) if total is not None else whole["documents"].cast("double")
    return sizes.select("__source", "documents", share.alias("share"), (share * wanted / F.col("documents")).alias("rate"))


def _cumulative(mean):
    """Array of P(X <= k) for k = 0, 1, ... of a Poisson distribution, as far as doubles tell
    the values from 1."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def step(acc, k):
        p = acc["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["sums"])


def mix_sources(df: DataFrame, source: str = "source", weights: Mapping[str, float] | None = None,
                exponent: float = 0.5, total: int | None = None, seed: int = 0,
                keys: list[str] | None = None) -> DataFrame:
    """Repeat the rows of ``df`` so that the sources reach their target shares on average, and
    return all copies in a globally shuffled order, with the columns of ``df``.

    See ``repetition_rates`` for ``weights``, ``exponent`` and ``total``.  The number of copies
    depends on ``seed`` and on the values in ``keys`` (default: all columns), so exact repeats
    of a row get as many copies each.  A null source is a source of its own when there are no
    ``weights``, and has weight zero when there are.  Null or empty texts count like any other;
    an empty table gives an empty result.
    """
    rates = repetition_rates(df, source, weights, exponent, total)
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_PART)).cast("int")
    draws = rates.select(F.col("__source"), parts.alias("__parts"), _cumulative(F.col("rate") / parts).alias("__sums"))
    rows = df.withColumns({"__source": F.col(source), "__row": F.xxhash64(F.lit(seed), *[F.col(c) for c in keys or df.columns])})
    joined = join_per_group(rows, draws, ["__source"])

    def draw(acc, part):
        uniform = F.shiftrightunsigned(F.xxhash64("__row", part), 11) * F.lit(2.0**-53)
        return acc + F.size(F.filter("__sums", lambda c: c <= uniform))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("__parts")), F.lit(0), draw)
    repeated = joined.withColumn("__copies", copies).where("__copies > 0").withColumn(
        "__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    order = F.xxhash64("__row", "__copy", F.lit(seed + 1))
    return repeated.withColumn("__order", order).repartition("__order").sortWithinPartitions("__order").select(*df.columns)
