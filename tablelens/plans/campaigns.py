"""Crowdfunding campaign jobs: preparation, success rates, goal and backer profiles,
chart-ready tables, encodings and reproducible splits.

Each job reads the raw ``campaigns`` table from ``data_dir``.  Jobs over "prepared"
campaigns share the prepared table, which is written once per session.  SQL constants state
the same results for DuckDB, with the raw table available as the view ``campaigns``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import encoding, profile, relate, sampling
from tablelens.operators import workflows as wf
from tablelens.functions.columns import calendar_date
from tablelens.operators.clean import iqr_fence
from tablelens.operators.overlaps import count_rivals
from tablelens.plans.tables import distinct_campaigns, prepared_campaigns
from tablelens.sources import read_campaigns

SEED = 42
TEXT_COLUMNS = ["main_category", "currency", "state", "country"]
NUMERIC_COLUMNS = ["backers", "usd_pledged_real", "usd_goal_real", "duration"]
GOAL_PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]
GOAL_PROBS_APPROX = [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]

# Shared SQL building blocks: all campaigns with repeats once, and the prepared campaigns.
DISTINCT_CAMPAIGNS_SQL = "SELECT DISTINCT * FROM campaigns"
PREPARED_CAMPAIGNS_SQL = """
SELECT DISTINCT id, main_category, currency, state, backers, country, usd_pledged_real, usd_goal_real,
       CAST(TRY_CAST(deadline AS DATE) - TRY_CAST(TRY_CAST(launched AS TIMESTAMP) AS DATE) AS INTEGER) AS duration
FROM campaigns
WHERE state IN ('failed', 'successful')
"""


def _with_prepared(body: str) -> str:
    return f"WITH prepared AS ({PREPARED_CAMPAIGNS_SQL})\n{body}"


def _with_distinct(body: str) -> str:
    return f"WITH d AS ({DISTINCT_CAMPAIGNS_SQL})\n{body}"


# ------------------------------------------------------------------ preparation


def prepare_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished campaigns once each with their duration: read with the declared schema,
    drop repeats, write the prepared table and return it."""
    return prepared_campaigns(spark, data_dir)


PREPARE_CAMPAIGNS_SQL = PREPARED_CAMPAIGNS_SQL


# ------------------------------------------------------------------ success rates

LEADERBOARD_SQL_BODY = """
, per AS (
  SELECT main_category, COUNT(*) AS total, COUNT(*) FILTER (WHERE state = 'successful') AS successful,
         quantile_cont(usd_goal_real, 0.5) AS median_goal
  FROM src GROUP BY main_category
), scored AS (
  SELECT *, COALESCE(100.0 * successful / NULLIF(total, 0), 0.0) AS success_pct,
         MIN(median_goal) OVER () AS lo, MAX(median_goal) OVER () AS hi
  FROM per
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY success_pct DESC, main_category) AS INTEGER) AS rank,
       main_category, total, successful, success_pct, median_goal,
       CASE WHEN hi = lo THEN 0.0 ELSE (median_goal - lo) / (hi - lo) END AS goal_scaled
FROM scored
"""


def category_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main categories ranked by success percentage of finished campaigns, with median goal
    and its 0-1 scaling (the flagship report)."""
    return wf.category_leaderboard(prepared_campaigns(spark, data_dir))


CATEGORY_LEADERBOARD_SQL = _with_prepared(", src AS (SELECT * FROM prepared)" + LEADERBOARD_SQL_BODY)


def us_category_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category leaderboard for campaigns from the United States only."""
    return wf.category_leaderboard(prepared_campaigns(spark, data_dir), country="US")


US_CATEGORY_LEADERBOARD_SQL = _with_prepared(", src AS (SELECT * FROM prepared WHERE country = 'US')" + LEADERBOARD_SQL_BODY)


def top_success_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five main categories with the highest success percentage, overall and in the US."""
    prepared = prepared_campaigns(spark, data_dir)
    scoped = prepared.withColumn("scope", F.lit("all")).unionByName(
        prepared.where(F.col("country") == "US").withColumn("scope", F.lit("US"))
    )
    rates = wf.success_rates(scoped, ["scope", "main_category"])
    top = relate.top_k(rates, "success_pct", ["main_category"], k=5, by=["scope"])
    return top.select("scope", F.col("position").cast("int").alias("position"), "main_category", "success_pct")


TOP_SUCCESS_CATEGORIES_SQL = _with_prepared("""
, scoped AS (SELECT 'all' AS scope, * FROM prepared UNION ALL SELECT 'US' AS scope, * FROM prepared WHERE country = 'US'),
rates AS (
  SELECT scope, main_category, 100.0 * COUNT(*) FILTER (WHERE state = 'successful') / COUNT(*) AS success_pct
  FROM scoped GROUP BY scope, main_category
), ranked AS (
  SELECT scope, CAST(ROW_NUMBER() OVER (PARTITION BY scope ORDER BY success_pct DESC, main_category) AS INTEGER) AS position,
         main_category, success_pct
  FROM rates
)
SELECT * FROM ranked WHERE position <= 5
""")


def success_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished campaigns, successes and success percentage for each country."""
    return wf.success_rates(prepared_campaigns(spark, data_dir), ["country"])


SUCCESS_RATE_BY_COUNTRY_SQL = _with_prepared("""
SELECT country, COUNT(*) AS total, COUNT(*) FILTER (WHERE state = 'successful') AS successful,
       100.0 * COUNT(*) FILTER (WHERE state = 'successful') / COUNT(*) AS success_pct
FROM prepared GROUP BY country
""")


def campaign_goal_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each main category's median goal among finished campaigns, min-max scaled to 0-1."""
    medians = profile.group_median(prepared_campaigns(spark, data_dir), ["main_category"], "usd_goal_real", "median_goal")
    return relate.minmax_scale(medians, "median_goal", "scaled")


CAMPAIGN_GOAL_SCALING_SQL = _with_prepared("""
, per AS (SELECT main_category, quantile_cont(usd_goal_real, 0.5) AS median_goal FROM prepared GROUP BY main_category),
mm AS (SELECT *, MIN(median_goal) OVER () AS lo, MAX(median_goal) OVER () AS hi FROM per)
SELECT main_category, median_goal, CASE WHEN hi = lo THEN 0.0 ELSE (median_goal - lo) / (hi - lo) END AS scaled FROM mm
""")


# ------------------------------------------------------------------ cleaning audits


def goal_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean percentage of goal met by failed and by successful campaigns, after removing
    canceled campaigns that pledged more than their goal."""
    return wf.goal_attainment(distinct_campaigns(spark, data_dir))


GOAL_ATTAINMENT_SQL = _with_distinct("""
SELECT state, COUNT(*) AS campaigns, AVG(100.0 * usd_pledged_real / NULLIF(usd_goal_real, 0)) AS mean_percentage_met
FROM d
WHERE state IN ('failed', 'successful')
GROUP BY state
""")


def cancellation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canceled campaigns that pledged above their goal (removed) against the rest (kept)."""
    d = distinct_campaigns(spark, data_dir)
    rule = F.col("usd_pledged_real") > F.col("usd_goal_real")
    return profile.removal_audit(d, rule, scope=F.col("state") == "canceled")


CANCELLATION_AUDIT_SQL = _with_distinct("""
, c AS (SELECT * FROM d WHERE state = 'canceled'),
n AS (SELECT COUNT(*) FILTER (WHERE usd_pledged_real > usd_goal_real) AS removed,
             COUNT(*) FILTER (WHERE NOT COALESCE(usd_pledged_real > usd_goal_real, FALSE)) AS kept, COUNT(*) AS total FROM c)
SELECT 'removed' AS outcome, removed AS rows, 100.0 * removed / NULLIF(total, 0) AS pct FROM n
UNION ALL
SELECT 'kept', kept, 100.0 * kept / NULLIF(total, 0) FROM n
""")


def backer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns with zero backers against those with one or more, with shares."""
    d = distinct_campaigns(spark, data_dir)
    counts = profile.count_where(d, {"zero": F.col("backers") == 0, "one_or_more": F.col("backers") >= 1})
    both = counts.select(F.sum("rows")).scalar()
    return counts.select("segment", "rows", (F.lit(100.0) * F.col("rows") / both).alias("pct"))


BACKER_SEGMENTS_SQL = _with_distinct("""
, n AS (SELECT COUNT(*) FILTER (WHERE backers = 0) AS z, COUNT(*) FILTER (WHERE backers >= 1) AS o FROM d)
SELECT 'zero' AS segment, z AS rows, 100.0 * z / (z + o) AS pct FROM n
UNION ALL SELECT 'one_or_more', o, 100.0 * o / (z + o) FROM n
""")


def single_backer_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful campaigns with exactly one backer, and their mean pledged dollars."""
    d = distinct_campaigns(spark, data_dir)
    cond = (F.col("state") == "successful") & (F.col("backers") == 1)
    return profile.segment_summary(d, cond, "usd_pledged_real", "campaigns", "mean_pledged_usd")


SINGLE_BACKER_SUCCESSES_SQL = _with_distinct("""
SELECT COUNT(*) AS campaigns, AVG(usd_pledged_real) AS mean_pledged_usd FROM d WHERE state = 'successful' AND backers = 1
""")


def backer_outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper interquartile fence on backer counts and how many campaigns lie above it."""
    d = distinct_campaigns(spark, data_dir)
    fence = iqr_fence(d, "backers")
    counts = d.agg(
        F.count_if(~F.coalesce(F.col("backers") > fence["fence"], F.lit(False))).alias("kept"),
        F.count_if(F.col("backers") > fence["fence"]).alias("removed"),
    )
    return counts.select(fence["q1"].alias("q1"), fence["q3"].alias("q3"), fence["fence"].alias("fence"), "kept", "removed")


BACKER_OUTLIER_AUDIT_SQL = _with_distinct("""
, q AS (SELECT quantile_cont(backers, 0.25) AS q1, quantile_cont(backers, 0.75) AS q3 FROM d),
f AS (SELECT q1, q3, q3 + 1.5 * (q3 - q1) AS fence FROM q)
SELECT q1, q3, fence, COUNT(*) FILTER (WHERE NOT COALESCE(backers > fence, FALSE)) AS kept,
       COUNT(*) FILTER (WHERE backers > fence) AS removed
FROM d, f GROUP BY q1, q3, fence
""")


def backers_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of backer counts in 50 equal bins, after removing values above the upper
    interquartile fence; empty bins included."""
    d = distinct_campaigns(spark, data_dir)
    kept = d.where(F.col("backers") <= iqr_fence(d, "backers")["fence"])
    return profile.histogram_bins(kept, "backers", 50).withColumnRenamed("n", "campaigns")


BACKERS_HISTOGRAM_SQL = _with_distinct("""
, q AS (SELECT quantile_cont(backers, 0.25) AS q1, quantile_cont(backers, 0.75) AS q3 FROM d),
k AS (SELECT d.backers FROM d, q WHERE d.backers <= q.q3 + 1.5 * (q.q3 - q.q1)),
mm AS (SELECT CAST(MIN(backers) AS DOUBLE) AS lo, CAST(MAX(backers) AS DOUBLE) AS hi FROM k),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE LEAST(CAST(FLOOR((backers - lo) * 50.0 / (hi - lo)) AS INTEGER) + 1, 50) END AS bin
      FROM k, mm),
c AS (SELECT bin, COUNT(*) AS n FROM b GROUP BY bin),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51))
SELECT g.bin, lo + (g.bin - 1) * ((hi - lo) / 50.0) AS bin_start, lo + g.bin * ((hi - lo) / 50.0) AS bin_end,
       COALESCE(c.n, 0) AS campaigns
FROM g CROSS JOIN mm LEFT JOIN c ON g.bin = c.bin
""")


# ------------------------------------------------------------------ profiles


def campaign_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, type and non-null count of every column of the raw campaign table."""
    return profile.schema_profile(read_campaigns(spark, data_dir))


CAMPAIGN_SCHEMA_PROFILE_SQL = """
SELECT * FROM (VALUES
 (1, 'id', 'bigint', (SELECT COUNT(id) FROM campaigns)),
 (2, 'name', 'string', (SELECT COUNT(name) FROM campaigns)),
 (3, 'category', 'string', (SELECT COUNT(category) FROM campaigns)),
 (4, 'main_category', 'string', (SELECT COUNT(main_category) FROM campaigns)),
 (5, 'currency', 'string', (SELECT COUNT(currency) FROM campaigns)),
 (6, 'deadline', 'string', (SELECT COUNT(deadline) FROM campaigns)),
 (7, 'goal', 'double', (SELECT COUNT(goal) FROM campaigns)),
 (8, 'launched', 'string', (SELECT COUNT(launched) FROM campaigns)),
 (9, 'pledged', 'double', (SELECT COUNT(pledged) FROM campaigns)),
 (10, 'state', 'string', (SELECT COUNT(state) FROM campaigns)),
 (11, 'backers', 'bigint', (SELECT COUNT(backers) FROM campaigns)),
 (12, 'country', 'string', (SELECT COUNT(country) FROM campaigns)),
 (13, 'usd_pledged', 'double', (SELECT COUNT(usd_pledged) FROM campaigns)),
 (14, 'usd_pledged_real', 'double', (SELECT COUNT(usd_pledged_real) FROM campaigns)),
 (15, 'usd_goal_real', 'double', (SELECT COUNT(usd_goal_real) FROM campaigns))
) AS t(position, column_name, data_type, non_null)
"""


def campaign_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of the numeric columns of
    prepared campaigns."""
    return profile.describe_numeric(prepared_campaigns(spark, data_dir), NUMERIC_COLUMNS)


CAMPAIGN_DESCRIBE_NUMERIC_SQL = _with_prepared("\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean, STDDEV_SAMP({c}) AS std,
       CAST(MIN({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
       quantile_cont({c}, 0.75) AS p75, CAST(MAX({c}) AS DOUBLE) AS max FROM prepared"""
    for c in NUMERIC_COLUMNS
))


def campaign_describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct values, most frequent value and its frequency of each text column of
    prepared campaigns."""
    return profile.describe_categorical(prepared_campaigns(spark, data_dir), TEXT_COLUMNS)


CAMPAIGN_DESCRIBE_CATEGORICAL_SQL = _with_prepared("""
, long AS (
""" + "\nUNION ALL\n".join(f"  SELECT '{c}' AS column_name, {c} AS value FROM prepared WHERE {c} IS NOT NULL" for c in TEXT_COLUMNS) + """
), counts AS (SELECT column_name, value, COUNT(*) AS n FROM long GROUP BY column_name, value),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS pos FROM counts)
SELECT column_name, CAST(SUM(n) AS BIGINT) AS count, COUNT(*) AS unique,
       MAX(CASE WHEN pos = 1 THEN value END) AS top, MAX(CASE WHEN pos = 1 THEN n END) AS freq
FROM ranked GROUP BY column_name
""")


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and percentage of prepared campaigns in each main category."""
    return profile.value_counts(prepared_campaigns(spark, data_dir), "main_category", "campaigns", "pct")


CATEGORY_VALUE_COUNTS_SQL = _with_prepared("""
SELECT main_category, COUNT(*) AS campaigns, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct
FROM prepared WHERE main_category IS NOT NULL GROUP BY main_category
""")


def state_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pie-chart data: campaigns in each state before any filtering, with percentages."""
    return profile.value_counts(distinct_campaigns(spark, data_dir), "state", "campaigns", "pct")


STATE_SHARE_SQL = _with_distinct("""
SELECT state, COUNT(*) AS campaigns, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct
FROM d WHERE state IS NOT NULL GROUP BY state
""")


def campaign_distinct_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct campaign states present in the raw table."""
    return profile.distinct_values(read_campaigns(spark, data_dir), "state")


CAMPAIGN_DISTINCT_STATES_SQL = "SELECT DISTINCT state FROM campaigns"


def goal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact, linearly interpolated quantiles of the US-dollar goal of all campaigns."""
    return profile.quantiles(distinct_campaigns(spark, data_dir), "usd_goal_real", GOAL_PROBS)


GOAL_QUANTILES_SQL = _with_distinct("\nUNION ALL\n".join(
    f"SELECT CAST({p} AS DOUBLE) AS prob, quantile_cont(usd_goal_real, {p}) AS value FROM d" for p in GOAL_PROBS
))


def goal_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the US-dollar goal with rank error at most n / 10000."""
    return profile.quantiles(distinct_campaigns(spark, data_dir), "usd_goal_real", GOAL_PROBS_APPROX, exact=False, accuracy=10000)


def goal_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of the US-dollar goal by state for finished campaigns."""
    return profile.box_stats(prepared_campaigns(spark, data_dir), "usd_goal_real", ["state"])


def _box_sql(src: str, col: str, key: str) -> str:
    return f"""
, q AS (SELECT {key}, quantile_cont({col}, 0.25) AS q1, quantile_cont({col}, 0.5) AS median,
               quantile_cont({col}, 0.75) AS q3 FROM {src} WHERE {col} IS NOT NULL GROUP BY {key}),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT b.{key}, b.q1, b.median, b.q3,
       MIN(CASE WHEN s.{col} BETWEEN b.lo AND b.hi THEN s.{col} END) AS lower_whisker,
       MAX(CASE WHEN s.{col} BETWEEN b.lo AND b.hi THEN s.{col} END) AS upper_whisker,
       COUNT(*) FILTER (WHERE NOT (s.{col} BETWEEN b.lo AND b.hi)) AS outliers
FROM b JOIN {src} s ON s.{key} IS NOT DISTINCT FROM b.{key} AND s.{col} IS NOT NULL
GROUP BY b.{key}, b.q1, b.median, b.q3
"""


GOAL_BOX_STATS_SQL = _with_prepared(_box_sql("prepared", "usd_goal_real", "state"))


def pledge_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bubble-chart data by main category and power-of-ten band of pledged dollars."""
    grid = profile.scatter_grid(prepared_campaigns(spark, data_dir), "main_category", "usd_pledged_real", "backers")
    return grid.select("main_category", "band", F.col("n").alias("campaigns"), F.col("mean").alias("mean_backers"),
                       F.col("max").alias("max_backers"))


PLEDGE_SCATTER_GRID_SQL = _with_prepared("""
SELECT main_category, CASE WHEN usd_pledged_real > 0 THEN CAST(FLOOR(LOG10(usd_pledged_real)) AS BIGINT) END AS band,
       COUNT(*) AS campaigns, AVG(backers) AS mean_backers, MAX(backers) AS max_backers
FROM prepared GROUP BY ALL
""")


def outcome_by_category_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide table: one row per main category, zero-filled counts of failed and successful."""
    return profile.crosstab(prepared_campaigns(spark, data_dir), "main_category", "state", ["failed", "successful"])


OUTCOME_BY_CATEGORY_CROSSTAB_SQL = _with_prepared("""
SELECT main_category, COUNT(*) FILTER (WHERE state = 'failed') AS failed,
       COUNT(*) FILTER (WHERE state = 'successful') AS successful,
       COUNT(*) FILTER (WHERE state = 'failed') + COUNT(*) FILTER (WHERE state = 'successful') AS total
FROM prepared GROUP BY main_category
""")


def success_stacked_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked bars by country split by outcome: segment positions and percentages."""
    counts = profile.group_count(prepared_campaigns(spark, data_dir), ["country", "state"], "campaigns")
    stacked = relate.stack_segments(counts, ["country"], "state", "campaigns")
    stacked = relate.share_of_total(stacked, "campaigns", by=["country"], name="pct")
    return stacked.select("country", "state", "campaigns", "seg_start", "seg_end", "seg_mid", "pct")


def _stacks_sql(key: str) -> str:
    return _with_prepared(f"""
, c AS (SELECT {key}, state, COUNT(*) AS campaigns FROM prepared GROUP BY {key}, state),
s AS (SELECT *, COALESCE(SUM(campaigns) OVER (PARTITION BY {key} ORDER BY state
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg_start FROM c)
SELECT {key}, state, campaigns, CAST(seg_start AS BIGINT) AS seg_start, CAST(seg_start + campaigns AS BIGINT) AS seg_end,
       (seg_start + seg_start + campaigns) / 2.0 AS seg_mid,
       100.0 * campaigns / SUM(campaigns) OVER (PARTITION BY {key}) AS pct
FROM s
""")


SUCCESS_STACKED_BARS_SQL = _stacks_sql("country")


def campaign_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five prepared campaigns in id order."""
    return relate.head(prepared_campaigns(spark, data_dir), "id", 5)


CAMPAIGN_HEAD_SQL = _with_prepared("SELECT * FROM prepared ORDER BY id LIMIT 5")


# ------------------------------------------------------------------ encodings and splits


def campaign_factor_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted level lists, coded from 0, of the text columns of prepared campaigns."""
    return encoding.factor_levels(prepared_campaigns(spark, data_dir), TEXT_COLUMNS)


CAMPAIGN_FACTOR_LEVELS_SQL = _with_prepared("""
, long AS (
""" + "\nUNION\n".join(f"  SELECT DISTINCT '{c}' AS column_name, {c} AS level FROM prepared WHERE {c} IS NOT NULL" for c in TEXT_COLUMNS) + """
)
SELECT column_name, level, CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY level) - 1 AS INTEGER) AS code FROM long
""")


def campaign_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator of each main category level (first level dropped) per prepared campaign,
    with the outcome as 0/1, in long form."""
    prepared = prepared_campaigns(spark, data_dir)
    levels = profile.level_array(prepared, "main_category")
    success = (F.col("state") == "successful").cast("int").alias("success")
    return encoding.one_hot_long(prepared, "id", "main_category", levels, extra=[success])


CAMPAIGN_ONE_HOT_SQL = _with_prepared("""
, levels AS (SELECT DISTINCT main_category AS level FROM prepared WHERE main_category IS NOT NULL),
kept AS (SELECT level FROM levels WHERE level > (SELECT MIN(level) FROM levels))
SELECT p.id, CAST(p.state = 'successful' AS INTEGER) AS success, k.level,
       CAST(COALESCE(p.main_category = k.level, FALSE) AS INTEGER) AS indicator
FROM prepared p CROSS JOIN kept k
""")

# The hashed draw u of a campaign id for a given salt, as DuckDB SQL.
def _u_sql(salt: str, key: str = "id") -> str:
    return f"CAST(('0x' || substr(md5('{salt}:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0"


def campaign_split_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible unstratified 80:20 train/test split of prepared campaigns."""
    return sampling.split_fraction(prepared_campaigns(spark, data_dir), "id", 0.2, SEED).select("id", "split")


CAMPAIGN_SPLIT_FRACTION_SQL = _with_prepared(
    f"SELECT id, CASE WHEN {_u_sql(f'split:{SEED}')} < 0.2 THEN 'test' ELSE 'train' END AS split FROM prepared"
)


def campaign_train_800(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 800 training campaigns (fewer if fewer exist), the rest test."""
    return sampling.split_count(prepared_campaigns(spark, data_dir), "id", 800, SEED).select("id", "split")


CAMPAIGN_TRAIN_800_SQL = _with_prepared(f"""
, r AS (SELECT id, ROW_NUMBER() OVER (ORDER BY {_u_sql(f'count:{SEED}')}, id) AS rn FROM prepared)
SELECT id, CASE WHEN rn <= 800 THEN 'train' ELSE 'test' END AS split FROM r
""")


def campaign_sample_5pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 5 percent sample without replacement of US prepared campaigns."""
    us = prepared_campaigns(spark, data_dir).where(F.col("country") == "US")
    return sampling.sample_fraction(us, "id", 0.05, SEED)


CAMPAIGN_SAMPLE_5PCT_SQL = _with_prepared(
    f"SELECT * FROM prepared WHERE country = 'US' AND {_u_sql(f'sample:{SEED}')} < 0.05"
)


def campaign_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced five-fold assignment: within each state, consecutive id ranges."""
    prepared = prepared_campaigns(spark, data_dir).select("id", "state")
    return sampling.stratified_folds(prepared, "id", "state", 5).select("id", "state", "fold")


CAMPAIGN_STRATIFIED_FOLDS_SQL = _with_prepared("""
SELECT id, state, CAST(NTILE(5) OVER (PARTITION BY state ORDER BY id) - 1 AS INTEGER) AS fold FROM prepared
""")


def currency_outcome_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked bars of prepared campaigns by currency split by outcome, with segment
    positions and percentages."""
    counts = profile.group_count(prepared_campaigns(spark, data_dir), ["currency", "state"], "campaigns")
    stacked = relate.stack_segments(counts, ["currency"], "state", "campaigns")
    stacked = relate.share_of_total(stacked, "campaigns", by=["currency"], name="pct")
    return stacked.select("currency", "state", "campaigns", "seg_start", "seg_end", "seg_mid", "pct")


CURRENCY_OUTCOME_STACKS_SQL = _stacks_sql("currency")


def category_outcome_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked bars of prepared campaigns by main category split by outcome, with segment
    positions and percentages."""
    counts = profile.group_count(prepared_campaigns(spark, data_dir), ["main_category", "state"], "campaigns")
    stacked = relate.stack_segments(counts, ["main_category"], "state", "campaigns")
    stacked = relate.share_of_total(stacked, "campaigns", by=["main_category"], name="pct")
    return stacked.select("main_category", "state", "campaigns", "seg_start", "seg_end", "seg_mid", "pct")


CATEGORY_OUTCOME_STACKS_SQL = _stacks_sql("main_category")


def campaign_currency_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide table: one row per currency, zero-filled counts of failed and successful
    campaigns and their total (the wide form of ``currency_outcome_stacks``)."""
    return profile.crosstab(prepared_campaigns(spark, data_dir), "currency", "state", ["failed", "successful"])


CAMPAIGN_CURRENCY_CROSSTAB_SQL = _with_prepared("""
SELECT currency, COUNT(*) FILTER (WHERE state = 'failed') AS failed,
       COUNT(*) FILTER (WHERE state = 'successful') AS successful,
       COUNT(*) FILTER (WHERE state = 'failed') + COUNT(*) FILTER (WHERE state = 'successful') AS total
FROM prepared GROUP BY currency
""")


def outcome_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar and pie data of outcomes: number and percentage of prepared campaigns that failed
    and that succeeded."""
    return profile.value_counts(prepared_campaigns(spark, data_dir), "state", "campaigns", "pct")


OUTCOME_SHARE_SQL = _with_prepared("""
SELECT state, COUNT(*) AS campaigns, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct
FROM prepared WHERE state IS NOT NULL GROUP BY state
""")


def goal_box_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of the US-dollar goal for each main category of prepared campaigns
    (quartiles, whiskers within 1.5 IQR, outlier count)."""
    return profile.box_stats(prepared_campaigns(spark, data_dir), "usd_goal_real", ["main_category"])


GOAL_BOX_BY_CATEGORY_SQL = _with_prepared(_box_sql("prepared", "usd_goal_real", "main_category"))


def backers_goal_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bubble-chart data of outcome against backers: prepared campaigns by state and
    power-of-ten band of backers (zero backers get a null band), with their count and the
    mean and largest US-dollar goal, which size and colour the bubbles."""
    grid = profile.scatter_grid(prepared_campaigns(spark, data_dir), "state", "backers", "usd_goal_real")
    return grid.select("state", "band", F.col("n").alias("campaigns"), F.col("mean").alias("mean_goal"),
                       F.col("max").alias("max_goal"))


BACKERS_GOAL_GRID_SQL = _with_prepared("""
SELECT state, CASE WHEN backers > 0 THEN CAST(FLOOR(LOG10(backers)) AS BIGINT) END AS band,
       COUNT(*) AS campaigns, AVG(usd_goal_real) AS mean_goal, MAX(usd_goal_real) AS max_goal
FROM prepared GROUP BY ALL
""")


def campaign_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many campaigns of its main category ran at the same time as each finished one, to see
    whether crowding lowers success.  Placeholder launches in 1970 are left out."""
    runs = distinct_campaigns(spark, data_dir).select(
        "id", "main_category", "state", calendar_date("launched").alias("first"), calendar_date("deadline").alias("last"))
    counted = count_rivals(runs.where(F.year("first") != 1970), "main_category", "first", "last")
    return counted.where(F.col("state").isin(wf.FINISHED_STATES)).drop("first", "last")


CAMPAIGN_COMPETITION_SQL = _with_distinct("""
, r AS (SELECT id, main_category, state, TRY_CAST(TRY_CAST(launched AS TIMESTAMP) AS DATE) AS a, TRY_CAST(deadline AS DATE) AS b FROM d),
v AS (SELECT * FROM r WHERE b >= a AND YEAR(a) <> 1970),
e AS (SELECT id, main_category, state, UNNEST(generate_series(a, b, INTERVAL 1 DAY)) AS day FROM v),
n AS (SELECT main_category, day, COUNT(*) - 1 AS others FROM e GROUP BY ALL),
m AS (SELECT e.id, AVG(others) AS mean_rivals, MAX(others) AS peak_rivals FROM e JOIN n USING (main_category, day) GROUP BY e.id),
o AS (SELECT x.id, COUNT(y.id) AS rivals FROM v x LEFT JOIN v y
      ON x.main_category = y.main_category AND x.id <> y.id AND y.a <= x.b AND y.b >= x.a GROUP BY x.id)
SELECT v.id, v.main_category, v.state, CAST(v.b - v.a + 1 AS INTEGER) AS days, o.rivals, m.mean_rivals, m.peak_rivals
FROM v JOIN m USING (id) JOIN o USING (id) WHERE v.state IN ('failed', 'successful')
""")
