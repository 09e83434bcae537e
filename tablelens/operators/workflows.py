"""End-to-end preparations of the three raw tables, as DataFrame-to-DataFrame steps.

* campaigns: finished campaigns once each, with their duration in days;
* rides: one row per ride (re-sent rides resolved to the latest end), with distance, duration,
  start period and day type, trimmed of distance and duration outliers;
* participation: the pre-aggregated cube with its embedded subtotal rows removed, so that
  sums count every person once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import (
    booleans_to_int,
    coerce_numeric,
    day_type,
    days_between,
    great_circle_miles,
    minutes_between,
    parse_timestamp,
    percent_of,
    time_period,
)
from tablelens.operators.clean import (
    drop_missing,
    drop_repeats,
    drop_violations,
    exclude_values,
    keep_values,
    latest_per_key,
    trim_zscore,
    zscore_bounds,
    zscore_within,
)
from tablelens.operators.profile import group_median, group_sum, rate_by_group
from tablelens.operators.quantiles import fits_in_memory
from tablelens.operators.relate import minmax_scale, null_safe_join, rank_rows

# ---------------------------------------------------------------- campaigns

FINISHED_STATES = ["failed", "successful"]
CAMPAIGN_COLUMNS = ["id", "main_category", "currency", "state", "backers", "country", "usd_pledged_real", "usd_goal_real", "duration"]


def distinct_campaigns(raw: DataFrame) -> DataFrame:
    """Raw campaigns with exact repeats removed (rows equal in id are copies)."""
    return drop_repeats(raw)


def prepare_campaigns(raw: DataFrame) -> DataFrame:
    """Finished campaigns (state exactly 'failed' or 'successful'), once each, with
    ``duration`` = whole days from the launch date to the deadline date.

    The state filter runs before de-duplication so it reaches the Parquet scan; copies are
    identical, so filtering first changes nothing but the cost.
    """
    finished = keep_values(raw, "state", FINISHED_STATES)
    rows = finished.select(
        "id", "main_category", "currency", "state", "backers", "country", "usd_pledged_real", "usd_goal_real",
        days_between("launched", "deadline").cast("int").alias("duration"),
    )
    return drop_repeats(rows)


def category_leaderboard(prepared: DataFrame, country: str | None = None) -> DataFrame:
    """Main categories ranked by success percentage, with each one's exact median goal and
    that median scaled to 0-1 across the listed categories.

    Counts, successes and medians are one grouped aggregate while every category's goals fit
    in memory; otherwise medians come from the distributed exact quantiles.  Ranking and
    scaling then run over the small per-category result.
    """
    src = prepared if country is None else prepared.where(F.col("country") == F.lit(country))
    counts = [F.count(F.lit(1)).alias("total"), F.count_if(F.col("state") == "successful").alias("successful")]
    if fits_in_memory(src, "usd_goal_real", ["main_category"]):
        per = src.groupBy("main_category").agg(*counts, F.percentile(F.col("usd_goal_real"), 0.5).cast("double").alias("median_goal"))
    else:
        per = src.groupBy("main_category").agg(*counts)
        per = null_safe_join(per, group_median(src, ["main_category"], "usd_goal_real", "median_goal"), ["main_category"], "left")
    per = per.withColumn("success_pct", F.coalesce(percent_of(F.col("successful"), F.col("total")), F.lit(0.0)))
    per = minmax_scale(per, "median_goal", "goal_scaled")
    per = per.withColumn("rank", rank_rows(per, "success_pct", ["main_category"]).cast("int"))
    return per.select("rank", "main_category", "total", "successful", "success_pct", "median_goal", "goal_scaled")


def goal_attainment(distinct: DataFrame) -> DataFrame:
    """Mean percentage of goal met by failed and successful campaigns, after dropping canceled
    campaigns that pledged more than their goal (a zero goal gives a null percentage)."""
    kept = keep_values(distinct, "state", ["failed", "canceled", "successful"])
    kept = drop_violations(kept, (F.col("state") == "canceled") & (F.col("usd_pledged_real") > F.col("usd_goal_real")))
    kept = keep_values(kept, "state", FINISHED_STATES)
    met = percent_of(F.col("usd_pledged_real"), F.col("usd_goal_real"))
    return kept.groupBy("state").agg(F.count(F.lit(1)).alias("campaigns"), F.avg(met).alias("mean_percentage_met"))


def success_rates(prepared: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total, successes and success percentage for each group of finished campaigns."""
    return rate_by_group(prepared, keys, F.col("state") == "successful", "total", "successful", "success_pct")


# ---------------------------------------------------------------- rides

TRIP_COLUMNS = ["ride_id", "rideable_type", "member_casual", "distance_miles", "ride_duration_mins", "start_time_period", "day_type"]
DISTANCE_Z = 3.0
DURATION_Z = 2.0


def with_ride_features(rides: DataFrame) -> DataFrame:
    """Parse the wall-clock times and add distance, duration, start period and day type."""
    started = parse_timestamp("started_at")
    ended = parse_timestamp("ended_at")
    return rides.withColumns({"started": started, "ended": ended}).withColumns(
        {
            "distance_miles": great_circle_miles("start_lat", "start_lng", "end_lat", "end_lng"),
            "ride_duration_mins": minutes_between("started", "ended"),
            "start_time_period": time_period("started"),
            "day_type": day_type("started"),
        }
    )


def latest_rides(raw: DataFrame) -> DataFrame:
    """One row per ride: exact repeats collapse and a re-sent ride keeps its latest end."""
    return latest_per_key(raw, "ride_id", [parse_timestamp("ended_at"), F.col("ended_at")])


def merged_rides(raw: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """One row per ride from its rows with the latest end: ``ended`` and, for each of ``columns``, the
    greatest value that is not null."""
    ended = parse_timestamp("ended_at")
    latest = {name: F.max(F.struct(ended.alias("ended"), value.alias("value"))) for name, value in columns.items()}
    merged = raw.groupBy("ride_id").agg(F.max(ended).alias("ended"), *[best["value"].alias(name) for name, best in latest.items()])
    return merged


def station_movements(raw: DataFrame) -> DataFrame:
    """A row for each bike taken from a station (``change`` -1) or brought to one (+1), with its time."""
    rides = merged_rides(raw, {"started": parse_timestamp("started_at"), "origin": F.col("start_station_id"), "target": F.col("end_station_id")})
    taken = F.struct(F.col("origin").alias("station_id"), F.col("started").alias("at"), F.lit(-1).cast("long").alias("change"))
    brought = F.struct(F.col("target").alias("station_id"), F.col("ended").alias("at"), F.lit(1).cast("long").alias("change"))
    return rides.select(F.inline(F.array(taken, brought))).where("station_id is not null")


def removed_trips(resolved: DataFrame) -> DataFrame:
    """The rides that the preparation leaves out of ``resolved``, the de-duplicated rides with
    features: the step that removes each, its distance and duration, and the z-score that a trim
    judged it by."""
    complete = resolved.where(end_present(resolved))
    distance_mean, distance_sd = zscore_bounds(complete, "distance_miles")
    far = ~zscore_within(complete, "distance_miles", DISTANCE_Z)
    left = complete.where(~far)
    duration_mean, duration_sd = zscore_bounds(left, "ride_duration_mins")
    long = ~zscore_within(left, "ride_duration_mins", DURATION_Z)
    reason = F.when(~end_present(resolved), "no_end").when(far, "distance").when(long, "duration")
    zscore = F.when(F.col("reason") == "distance", (F.col("distance_miles") - distance_mean) / distance_sd).when(
        F.col("reason") == "duration", (F.col("ride_duration_mins") - duration_mean) / duration_sd)
    removed = resolved.withColumn("reason", reason).where("reason is not null")
    return removed.select("ride_id", "reason", F.when(F.col("reason") != "no_end", F.col("distance_miles")).alias("distance_miles"),
                          "ride_duration_mins", zscore.alias("zscore"))


def end_present(df: DataFrame) -> Column:
    return F.col("end_lat").isNotNull() & F.col("end_lng").isNotNull()


def trim_trips(complete: DataFrame) -> DataFrame:
    """Drop distance outliers (|z| > 3), then duration outliers (|z| > 2) on the survivors."""
    return trim_zscore(complete, [("distance_miles", DISTANCE_Z), ("ride_duration_mins", DURATION_Z)])


def prepare_trips(raw: DataFrame) -> DataFrame:
    """Analysis table of trips: de-duplicated, complete, with features, outliers trimmed."""
    complete = drop_missing(with_ride_features(latest_rides(raw)), ["end_lat", "end_lng"])
    return trim_trips(complete).select(*TRIP_COLUMNS)


def trim_audit(raw: DataFrame, resolved: DataFrame) -> DataFrame:
    """Rows left and removed after each preparation step.  ``resolved`` is the de-duplicated
    rides with features; one pass over it counts all four steps, with the z-score statistics
    and the raw row count as scalar subqueries."""
    raw_rows = raw.select(F.count(F.lit(1))).scalar()
    complete = resolved.where(end_present(resolved))
    in_distance = zscore_within(complete, "distance_miles", DISTANCE_Z)
    survivors = complete.where(in_distance)
    in_duration = zscore_within(survivors, "ride_duration_mins", DURATION_Z)
    present = end_present(resolved)
    counts = resolved.agg(
        F.count(F.lit(1)).alias("s1"),
        F.count_if(present).alias("s2"),
        F.count_if(present & in_distance).alias("s3"),
        F.count_if(present & in_distance & in_duration).alias("s4"),
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("step_no"),
                        F.lit(name).alias("step"),
                        F.col(f"s{i}").alias("rows_after"),
                        ((F.col(f"s{i - 1}") if i > 1 else raw_rows) - F.col(f"s{i}")).alias("removed"),
                    )
                    for i, name in enumerate(["deduplicated", "end_present", "distance_trim", "duration_trim"], start=1)
                ]
            )
        )
    )


# ---------------------------------------------------------------- participation

# Program-office labels that are sums of other programs, and the demographic group that sums
# all race groups except White; both must go before summing.
SUBTOTAL_PROGRAMS = ["All Service Members", "Service Member Programs (no CSC)", "Seniors Programs (All)"]
SUBTOTAL_GROUPS = ["Racially Diverse (Non-White)"]
# Members of each subtotal program office.
SUBTOTAL_MEMBERS = {
    "All Service Members": ["Community Grants", "Civic Service Corps", "Outreach Service Corps", "Community Conservation Corps"],
    "Service Member Programs (no CSC)": ["Community Grants", "Outreach Service Corps", "Community Conservation Corps"],
    "Seniors Programs (All)": ["Seniors Mentoring", "Seniors Home Visits", "Seniors Volunteer Network"],
}
PARTICIPATION_KEYS = ["geography", "service_region", "state", "time_period", "dem_cat", "dem_group", "program_office"]


def distinct_participation(raw: DataFrame) -> DataFrame:
    """The cube with exact repeats removed (rows equal in the seven key columns are copies)."""
    return drop_repeats(raw)


def subtotal_free(raw: DataFrame, category: str = "Race", period: str = "2022", level: str | None = None,
                  subtotals: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Subtotal-free rows of one demographic category and period (and geography level).
    ``subtotals`` maps a column to its subtotal labels (by default the program-office and
    race-group subtotals of the participation table).

    Filters come first so they reach the scan; repeats are then removed on the smaller set.
    """
    if subtotals is None:
        subtotals = {"program_office": SUBTOTAL_PROGRAMS, "dem_group": SUBTOTAL_GROUPS}
    rows = exclude_values(raw, subtotals)
    rows = rows.where((F.col("dem_cat") == F.lit(category)) & (F.col("time_period") == F.lit(period)))
    if level is not None:
        rows = rows.where(F.col("geography") == F.lit(level))
    return distinct_participation(rows)


def participation_breakdown(raw: DataFrame, level: str, keys: Sequence[str], category: str = "Race", period: str = "2022",
                            subtotals: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Sum of ``count_dem_group`` by ``keys`` at one geography level, subtotals removed."""
    return group_sum(subtotal_free(raw, category, period, level, subtotals), keys, "count_dem_group", "total")


def single_figures(raw: DataFrame) -> DataFrame:
    """The cube of every place, year and category once, without its program and group subtotals."""
    return distinct_participation(exclude_values(raw, {"program_office": SUBTOTAL_PROGRAMS, "dem_group": SUBTOTAL_GROUPS}))


def representation(raw: DataFrame) -> DataFrame:
    """Each demographic group's share of its program, place and year against its share of the
    population, subtotals removed: both percentages, their odds ratio, and whether the group is
    represented over, under or equal to its population."""
    rows = single_figures(raw)
    base = [k for k in PARTICIPATION_KEYS if k != "dem_group"]
    totals = rows.groupBy(*base).agg(F.sum("count_dem_group").alias("total"))
    joined = null_safe_join(rows, totals, base)
    share, population = F.col("share_pct"), F.col("pop_pct")
    alone = F.col("count_dem_group") == F.col("total")
    odds = F.when(~alone, F.try_divide(F.try_divide(share, 100 - share), F.try_divide(population, 100 - population)))
    grade = F.when(share > population, "over").when(share < population, "under").when(share == population, "equal")
    return joined.withColumn("share_pct", F.try_divide(100 * F.col("count_dem_group"), F.col("total"))).select(
        "geography", "service_region", "state", "time_period", "dem_cat", "dem_group", "program_office", "share_pct", "pop_pct",
        odds.alias("odds_ratio"), grade.alias("represented"))


def yearly_change(raw: DataFrame) -> DataFrame:
    """National total and share of each program's demographic groups, beside those of the year before.

    Each total is sent to its own year and to the next, where one grouping brings the two
    together; a group that is new or gone has nulls on the other side."""
    rows = single_figures(raw.where("geography = 'National' AND time_period RLIKE '^[0-9]{4}$'"))
    keys, whole = ["program_office", "dem_cat", "dem_group"], ["program_office", "dem_cat", "year"]
    totals = group_sum(rows.withColumn("year", F.col("time_period").cast("int")), [*keys, "year"], "count_dem_group", "total")
    shares = null_safe_join(totals, group_sum(totals, whole, "total", "__all"), whole).withColumn(
        "share", F.try_divide(100 * F.col("total"), F.col("__all")))
    sent = shares.select(*keys, F.inline(F.array(*[
        F.struct((F.col("year") + later).alias("year"), F.lit(later).alias("__later"), "total", "share") for later in (0, 1)])))
    figures = [F.max(F.when(F.col("__later") == later, F.col(c))).alias(name + c)
               for later, name in ((0, ""), (1, "previous_")) for c in ("total", "share")]
    years = totals.select("year").distinct().withColumn("__first", F.min("year").over(Window.partitionBy()))
    later_years = years.where("year > __first")
    growth = F.try_divide(100 * (F.col("total") - F.col("previous_total")), F.col("previous_total"))
    return sent.groupBy(*keys, "year").agg(*figures).join(later_years, "year", "left_semi").select(
        *keys, "year", "total", "previous_total", growth.alias("change_pct"), "share", "previous_share",
        (F.col("share") - F.col("previous_share")).alias("share_change"))


def rebuilt_totals(raw: DataFrame) -> DataFrame:
    """Every published total beside the one that its single state figures add up to.

    A state figure is sent to each total that it belongs to: its state, region and the nation, its
    program and the subtotals of that, its group and the subtotal of that.  Published figures
    join them in the same grouping, so totals without figures and figures without a total both show."""
    none, office, group = F.lit(None).cast("string"), F.col("program_office"), F.col("dem_group")
    places = F.array(*[F.struct(F.lit(level).alias("geography"), region.alias("service_region"), state.alias("state")) for level, region, state in (
        ("State", F.col("service_region"), F.col("state")), ("Region", F.col("service_region"), none), ("National", none, none))])
    offices = F.array_compact(F.array(office, *[F.when(office.isin(members), F.lit(total)) for total, members in SUBTOTAL_MEMBERS.items()]))
    groups = F.array_compact(F.array(group, F.when((F.col("dem_cat") == "Race") & (group != "White"), F.lit(SUBTOTAL_GROUPS[0]))))
    sent = single_figures(raw.where("geography = 'State'")).select("time_period", "dem_cat", "count_dem_group", groups.alias("__groups"),
                                                                    offices.alias("__offices"), F.inline(places))
    sent = sent.withColumn("dem_group", F.explode("__groups")).withColumn("program_office", F.explode("__offices"))
    unknown, figure = F.lit(None).cast("double"), F.col("count_dem_group")
    both = sent.select(*PARTICIPATION_KEYS, figure.alias("rebuilt"), unknown.alias("published")).union(
        distinct_participation(raw).select(*PARTICIPATION_KEYS, unknown, figure))
    rebuilt, published = F.col("rebuilt"), F.col("published")
    status = F.when(published.isNull(), "missing").when(rebuilt.isNull(), "unfounded").when(
        F.abs(rebuilt - published) < 0.005, "equal").otherwise("different")
    return both.groupBy(*PARTICIPATION_KEYS).agg(F.sum("rebuilt").alias("rebuilt"), F.max("published").alias("published")).withColumn("status", status)


# Measures of the cube that a model could use; the year is text and significance a boolean.
MEASURES = ["time_period", "count_dem_group", "pop_pct", "odds_ratio_estimate", "lwr_95", "uppr_95", "significant"]


def numeric_measures(raw: DataFrame) -> DataFrame:
    """The cube's measures as numbers, for the rows that have all of them."""
    return coerce_numeric(booleans_to_int(single_figures(raw).select(*MEASURES)), MEASURES).dropna()
