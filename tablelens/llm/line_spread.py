"""Removal of boilerplate lines by the number of distinct sites that show them.

Lines are compared by hash.  A HyperLogLog sketch of the sites of each line merges across
tasks like any aggregate, so a line found in a third of all documents costs one sketch per
task.  Where the estimate lies close to the threshold, the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators.relate import null_safe_join
from tablelens.session import write_table

SKETCH_LOG2 = 12
# Relative standard error of a sketch with 2**SKETCH_LOG2 registers.
SKETCH_ERROR = 1.04 / 2 ** (SKETCH_LOG2 / 2)


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The lines of ``lines`` (columns ``line``, ``site``, ``holder``) that at least
    ``min_sites`` distinct sites show, with ``first``, the smallest ``holder`` that has them."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LOG2))).alias("sites"), F.min("holder").alias("first"))
    margin = 1 + 4 * SKETCH_ERROR
    spread = write_table(spread.where(F.col("sites") >= min_sites / margin), "line_spread")
    near = spread.where(F.col("sites") <= min_sites * margin)
    exact = (
        lines.join(near.select("line"), "line", "left_semi").groupBy("line", "site").agg(F.lit(1).alias("one"))
        .groupBy("line").agg(F.count(F.lit(1)).alias("exact_sites"))
        .where(F.col("exact_sites") >= min_sites)
    )
    sure = spread.where(F.col("sites") > min_sites * margin)
    return sure.select("line", "first").unionByName(near.join(exact, "line").select("line", "first"))


def remove_widespread_lines(df: DataFrame, text: str = "text", site: str = "source", doc: str = "doc_id",
                            min_sites: int = 10) -> DataFrame:
    """Remove lines shown by ``min_sites`` or more distinct sites from every document but the
    one with the smallest id that has them, and add ``n_lines`` and ``n_removed``.

    Lines are compared without surrounding blanks, however short they are; blank lines stay.
    Keeping the first holder means that a text copied to many sites
    survives once, whole.  Every input row gives one output row; a text whose lines all go
    becomes empty.  Null texts stay null with 0 lines, null sites count as no site, and rows
    with a null id never hold the kept occurrence unless no other row has the line.  Repeated
    rows are treated alike.  Input columns named ``n_lines`` or ``n_removed`` are replaced.
    """
    # Copies of a row share id and text hash, and so the removed positions.
    keyed = df.withColumns({"__doc": F.col(doc), "__hash": F.xxhash64(text)})
    trimmed = F.trim(F.col("__line"))
    lines = write_table(
        keyed.select("__doc", "__hash", F.col(site).alias("site"), F.posexplode(F.split(text, "\n")).alias("__at", "__line"))
        .where(F.col("__line").rlike(r"\S"))
        .select("__doc", "__hash", "site", "__at", F.xxhash64(trimmed).alias("line")),
        "lines",
    )
    # Rows without an id come last, and the text decides between them.
    holder = F.struct(F.col("__doc").isNull().alias("no_id"), F.col("__doc").alias("id"), F.col("__hash").alias("hash"))
    spread = widespread_lines(lines.select("line", "site", holder.alias("holder")), min_sites)
    removed = (
        lines.join(spread, "line").where(~holder.eqNullSafe(F.col("first")))
        .groupBy("__doc", "__hash").agg(F.collect_set("__at").alias("__removed"))
    )
    kept_columns = [c for c in df.columns if c.lower() not in ("n_lines", "n_removed")]
    # The text travels as its lines, so that the positions index an array made once per row.
    split = keyed.withColumn("__lines", F.split(text, "\n")).drop(text)
    joined = null_safe_join(split, removed, ["__doc", "__hash"], "left")
    last = F.size("__lines") - 1
    kept = F.transform(F.array_except(F.sequence(F.lit(0), last), "__removed"), lambda i: F.get("__lines", i))
    new_text = F.array_join(F.when(F.col("__removed").isNull(), F.col("__lines")).otherwise(kept), "\n")
    return joined.withColumns({
        text: new_text,
        "n_lines": F.coalesce(F.array_size("__lines"), F.lit(0)),
        "n_removed": F.coalesce(F.array_size("__removed"), F.lit(0)),
    }).select(*kept_columns, "n_lines", "n_removed")
