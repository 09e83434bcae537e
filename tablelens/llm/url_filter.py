"""URL filtering against allow and block rules by hashed host and path expressions.

A URL expands into every combination of a host suffix and a path prefix that a rule could
have.  The expressions meet the rules in an equi-join on the first 32 bits of their SHA-256
digests; the full digests then confirm a hit, and the longest rule decides.  The join is an
ordinary Spark join, so a short rule list is broadcast and a list of millions is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
PREFIX_HEX = 8


def url_host(url: str) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased;
    empty for a null or a text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a null or a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def filter_urls(df: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``df``.

    ``rules`` has the columns ``host``, ``path`` and ``action`` (``allow`` or ``block``).  A rule
    fits its host and all subdomains when the URL's path starts with the rule's path.  The
    longest fitting rule wins; of two equal rules, ``block`` does.  Without one, ``rule`` is null
    and ``verdict`` is ``default``.

    Every input row gives one output row: null and malformed URLs get an empty host and path,
    and repeated rows are judged alike.  Input columns named like an added one are replaced.
    Rules with a null host or path are ignored; an empty table gives an empty result.
    """
    rule = F.concat("host", "path")
    listed = (
        rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
        .withColumn("host", F.translate("host", UPPER, LOWER))
        .groupBy("host", "path").agg(F.max("action").alias("__action"))  # block sorts after allow
        .select(rule.alias("__rule"), "__action", F.sha2(rule, 256).alias("__digest"),
                F.size(F.split("host", r"\.")).alias("__labels"), F.length("path").alias("__length"))
    )
    # The expressions that can match: as many host labels and characters of path as some rule has.
    labels, lengths = listed.agg(F.max("__labels"), F.collect_set("__length")).first()

    judged = df.withColumns({"host": url_host(url), "path": url_path(url)})
    expressions = (
        judged.select("host", "path").distinct()
        .withColumn("__suffix", F.explode(F.transform(
            F.sequence(F.lit(1), F.least(F.lit(labels or 1), F.size(F.split("host", r"\.")))),
            lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
        )))
        .withColumn("__length", F.explode(F.array(*[F.lit(n) for n in sorted(lengths)]).cast("array<int>")))
        .where(F.col("__length") <= F.length("path"))
        .select("host", "path", F.sha2(F.concat("__suffix", F.expr("left(path, __length)")), 256).alias("__full"))
        .withColumn("__short", F.substring("__full", 1, PREFIX_HEX))
    )
    short_rules = listed.withColumn("__short", F.substring("__digest", 1, PREFIX_HEX)).drop("__labels", "__length")
    verdicts = (
        expressions.join(short_rules, "__short").where(F.col("__full") == F.col("__digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("__rule"), F.col("__rule"), F.col("__action"))).alias("__best"))
    )
    return (
        judged.join(verdicts, ["host", "path"], "left")
        .withColumns({"rule": F.col("__best.__rule"), "verdict": F.coalesce("__best.__action", F.lit(default))})
        .select(*[c for c in df.columns if c.lower() not in ("host", "path", "rule", "verdict")],
                "host", "path", "rule", "verdict")
    )
