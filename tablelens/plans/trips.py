"""Bike-share trip jobs: preparation and its audit, profiles, rider-type breakdowns,
chart-ready histograms and box figures, raw time features and cross-validation folds.

Every job reads the raw ``rides`` table from ``data_dir``.  The de-duplicated rides with
features and the trimmed analysis table are written once per session and shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import interaction_label, percent_label
from tablelens.operators import profile, relate, sampling
from tablelens.operators import workflows as wf
from tablelens.operators.balance import running_extremes
from tablelens.plans.tables import prepared_trips, resolved_rides
from tablelens.session import is_folder, lasting_path, source_state
from tablelens.sources import read_rides

SEED = 42

# DuckDB SQL for the trip features of every ride, the resolved rides and the prepared trips.
RIDE_FEATURES_SQL = """
SELECT *,
  6378137.0 * atan2(
      sqrt(pow(cos(radians(end_lat)) * sin(radians(end_lng) - radians(start_lng)), 2)
         + pow(cos(radians(start_lat)) * sin(radians(end_lat))
               - sin(radians(start_lat)) * cos(radians(end_lat)) * cos(radians(end_lng) - radians(start_lng)), 2)),
      sin(radians(start_lat)) * sin(radians(end_lat))
        + cos(radians(start_lat)) * cos(radians(end_lat)) * cos(radians(end_lng) - radians(start_lng)))
    / 1000.0 * 0.621371 AS distance_miles,
  date_diff('microsecond', started, ended) / 60000000.0 AS ride_duration_mins,
  CASE WHEN started IS NULL THEN NULL
       WHEN hour(started) >= 4 AND hour(started) < 6 THEN 'Early Morning'
       WHEN hour(started) >= 6 AND hour(started) < 9 THEN 'Morning'
       WHEN hour(started) >= 9 AND hour(started) < 12 THEN 'Mid-Morning'
       WHEN hour(started) >= 12 AND hour(started) < 13 THEN 'Midday'
       WHEN hour(started) >= 13 AND hour(started) < 17 THEN 'Afternoon'
       WHEN hour(started) >= 17 AND hour(started) < 19 THEN 'Evening'
       WHEN hour(started) >= 19 AND hour(started) < 21 THEN 'Late Evening'
       ELSE 'Night' END AS start_time_period,
  CASE WHEN started IS NULL THEN NULL WHEN dayofweek(started) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type
FROM (SELECT *, TRY_CAST(started_at AS TIMESTAMP) AS started, TRY_CAST(ended_at AS TIMESTAMP) AS ended FROM {src})
"""

# A re-sent ride keeps its latest end; remaining ties go to the greatest row, column by column.
_TIE_COLUMNS = ["rideable_type", "started_at", "ended_at", "start_station_name", "start_station_id", "end_station_name",
                "end_station_id", "start_lat", "start_lng", "end_lat", "end_lng", "member_casual"]
RESOLVED_RIDES_SQL = RIDE_FEATURES_SQL.format(
    src="(SELECT * FROM rides QUALIFY ROW_NUMBER() OVER (PARTITION BY ride_id "
    "ORDER BY TRY_CAST(ended_at AS TIMESTAMP) DESC NULLS LAST, ended_at DESC NULLS LAST, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in _TIE_COLUMNS) + ") = 1)"
)

PREPARED_TRIPS_CTES = f"""
resolved AS ({RESOLVED_RIDES_SQL}),
complete AS (SELECT * FROM resolved WHERE end_lat IS NOT NULL AND end_lng IS NOT NULL),
s1 AS (SELECT AVG(distance_miles) AS m, STDDEV_SAMP(distance_miles) AS s FROM complete),
t1 AS (SELECT complete.* FROM complete, s1 WHERE NOT COALESCE(ABS((distance_miles - m) / NULLIF(s, 0)) > 3, FALSE)),
s2 AS (SELECT AVG(ride_duration_mins) AS m, STDDEV_SAMP(ride_duration_mins) AS s FROM t1),
t2 AS (SELECT t1.* FROM t1, s2 WHERE NOT COALESCE(ABS((ride_duration_mins - m) / NULLIF(s, 0)) > 2, FALSE)),
prepared AS (SELECT ride_id, rideable_type, member_casual, distance_miles, ride_duration_mins, start_time_period, day_type FROM t2)
"""


def _with_prepared(body: str) -> str:
    return f"WITH {PREPARED_TRIPS_CTES}\n{body}"


def prepare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw rides (repeats and superseded sends resolved, end point required), derive
    distance, duration, start period and day type, trim distance (|z| > 3) then duration
    (|z| > 2) outliers, and write the analysis table."""
    return prepared_trips(spark, data_dir)


PREPARE_TRIPS_SQL = _with_prepared("SELECT * FROM prepared")


def trip_trim_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left and removed by each step of the trip preparation."""
    return wf.trim_audit(read_rides(spark, data_dir), resolved_rides(spark, data_dir))


TRIP_TRIM_AUDIT_SQL = _with_prepared("""
, c AS (SELECT (SELECT COUNT(*) FROM rides) AS s0, (SELECT COUNT(*) FROM resolved) AS s1, (SELECT COUNT(*) FROM complete) AS s2,
               (SELECT COUNT(*) FROM t1) AS s3, (SELECT COUNT(*) FROM t2) AS s4)
SELECT 1 AS step_no, 'deduplicated' AS step, s1 AS rows_after, s0 - s1 AS removed FROM c
UNION ALL SELECT 2, 'end_present', s2, s1 - s2 FROM c
UNION ALL SELECT 3, 'distance_trim', s3, s2 - s3 FROM c
UNION ALL SELECT 4, 'duration_trim', s4, s3 - s4 FROM c
""")


def trip_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage of every column of the raw ride table."""
    return profile.null_profile(read_rides(spark, data_dir))


_RIDE_COLUMNS = ["ride_id", "rideable_type", "started_at", "ended_at", "start_station_name", "start_station_id",
                 "end_station_name", "end_station_id", "start_lat", "start_lng", "end_lat", "end_lng", "member_casual"]
TRIP_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"100.0 * COUNT(*) FILTER (WHERE {c} IS NULL) / COUNT(*) AS pct FROM rides"
    for c in _RIDE_COLUMNS
)


def rider_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared trips by rider type: count, percentage and a pie-chart label like '6.2%'."""
    shares = profile.value_counts(prepared_trips(spark, data_dir), "member_casual", "rides", "pct", dropna=False)
    return shares.withColumn("label", percent_label(F.col("pct"), 1))


RIDER_SHARE_SQL = _with_prepared("""
, c AS (SELECT member_casual, COUNT(*) AS rides, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct FROM prepared GROUP BY member_casual)
SELECT member_casual, rides, pct, printf('%.1f%%', round_even(pct, 1)) AS label FROM c
""")


def bike_type_by_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared trips by bike type and rider type, with each rider type's share within its bike type."""
    counts = profile.group_count(prepared_trips(spark, data_dir), ["rideable_type", "member_casual"], "rides")
    return relate.share_of_total(counts, "rides", by=["rideable_type"], name="pct_of_type")


BIKE_TYPE_BY_RIDER_SQL = _with_prepared("""
SELECT rideable_type, member_casual, COUNT(*) AS rides,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY rideable_type) AS pct_of_type
FROM prepared GROUP BY rideable_type, member_casual
""")


def period_daytype_rider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared trips by start period, day type and rider type, with a 'period.day' label."""
    counts = profile.group_count(prepared_trips(spark, data_dir), ["start_time_period", "day_type", "member_casual"], "rides")
    return counts.select("start_time_period", "day_type", "member_casual",
                         interaction_label("start_time_period", "day_type").alias("period_day"), "rides")


PERIOD_DAYTYPE_RIDER_COUNTS_SQL = _with_prepared("""
SELECT start_time_period, day_type, member_casual, start_time_period || '.' || day_type AS period_day, COUNT(*) AS rides
FROM prepared GROUP BY start_time_period, day_type, member_casual
""")


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared trip durations in one-minute bins (centred, right-closed) by rider type."""
    h = profile.histogram_width(prepared_trips(spark, data_dir), "ride_duration_mins", 1.0, ["member_casual"])
    return h.select("member_casual", "bin_center", F.col("n").alias("rides"))


DURATION_HISTOGRAM_SQL = _with_prepared("""
SELECT member_casual, CAST(CAST(CEIL(ride_duration_mins / 1.0 - 0.5) AS BIGINT) AS DOUBLE) AS bin_center, COUNT(*) AS rides
FROM prepared WHERE ride_duration_mins IS NOT NULL GROUP BY ALL
""")


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared trip distances in bins of 0.1 mile (centred, right-closed) by rider type."""
    h = profile.histogram_width(prepared_trips(spark, data_dir), "distance_miles", 0.1, ["member_casual"])
    return h.select("member_casual", "bin_index", "bin_center", F.col("n").alias("rides"))


DISTANCE_HISTOGRAM_SQL = _with_prepared("""
, b AS (SELECT member_casual, CAST(CEIL(distance_miles / 0.1 - 0.5) AS BIGINT) AS bin_index FROM prepared WHERE distance_miles IS NOT NULL)
SELECT member_casual, bin_index, CAST(0.1 AS DOUBLE) * bin_index AS bin_center, COUNT(*) AS rides FROM b GROUP BY member_casual, bin_index
""")


def duration_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of prepared trip duration for each rider type."""
    return profile.box_stats(prepared_trips(spark, data_dir), "ride_duration_mins", ["member_casual"])


def distance_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of prepared trip distance for each rider type."""
    return profile.box_stats(prepared_trips(spark, data_dir), "distance_miles", ["member_casual"])


def _box_sql(col: str, key: str = "member_casual") -> str:
    return _with_prepared(f"""
, q AS (SELECT {key}, quantile_cont({col}, 0.25) AS q1, quantile_cont({col}, 0.5) AS median,
               quantile_cont({col}, 0.75) AS q3 FROM prepared WHERE {col} IS NOT NULL GROUP BY {key}),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT b.{key}, b.q1, b.median, b.q3,
       MIN(CASE WHEN s.{col} BETWEEN b.lo AND b.hi THEN s.{col} END) AS lower_whisker,
       MAX(CASE WHEN s.{col} BETWEEN b.lo AND b.hi THEN s.{col} END) AS upper_whisker,
       COUNT(*) FILTER (WHERE NOT (s.{col} BETWEEN b.lo AND b.hi)) AS outliers
FROM b JOIN prepared s ON s.{key} IS NOT DISTINCT FROM b.{key} AND s.{col} IS NOT NULL
GROUP BY b.{key}, b.q1, b.median, b.q3
""")


DURATION_BOX_STATS_SQL = _box_sql("ride_duration_mins")
DISTANCE_BOX_STATS_SQL = _box_sql("distance_miles")


def trip_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time and distance features of every distinct raw ride row, without cleaning or trimming."""
    rows = read_rides(spark, data_dir).dropDuplicates()
    feats = wf.with_ride_features(rows)
    return feats.select("ride_id", "ended_at", "started", "ended", "distance_miles", "ride_duration_mins",
                        "start_time_period", "day_type")


TRIP_TIME_FEATURES_SQL = "WITH f AS (" + RIDE_FEATURES_SQL.format(src="(SELECT DISTINCT * FROM rides)") + """)
SELECT ride_id, ended_at, started, ended, distance_miles, ride_duration_mins, start_time_period, day_type FROM f
"""


def trip_random_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent uniform assignment of prepared trips to five folds."""
    return sampling.random_folds(prepared_trips(spark, data_dir), "ride_id", 5, SEED).select("ride_id", "fold")


TRIP_RANDOM_FOLDS_SQL = _with_prepared(f"""
SELECT ride_id, CAST(FLOOR(CAST(('0x' || substr(md5('folds:{SEED}:' || ride_id), 1, 8)) AS BIGINT) / 4294967296.0 * 5) AS INTEGER) AS fold
FROM prepared
""")


def trip_feature_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read rides as an arriving stream, derive features, and keep an append-only feature
    table (one folder per micro-batch) whose reader resolves re-sent rides to the latest end.

    A table stored as a folder of part files is a stream to which more files may come: the
    feature table and its checkpoint have fixed places, and a later call takes up the new files
    only.  A table that is one file can only be replaced, so a new version starts afresh."""
    from tablelens.streaming.trip_features import run_feature_stream

    rides = f"{data_dir}/rides.parquet"
    if is_folder(spark, rides):
        source, glob, name = rides, "*.parquet", rides
    else:
        source, glob, name = data_dir, "rides.parquet", f"{rides}@{source_state(spark, rides)}"
    place = lasting_path(spark, "ride_features", name)
    return run_feature_stream(spark, source, f"{place}/table", f"{place}/checkpoint", file_glob=glob)


TRIP_FEATURE_STREAM_SQL = "WITH r AS (" + RESOLVED_RIDES_SQL + """)
SELECT ride_id, rideable_type, member_casual, started AS started_at, distance_miles, ride_duration_mins, start_time_period, day_type
FROM r WHERE end_lat IS NOT NULL AND end_lng IS NOT NULL
"""


# ------------------------------------------------------------------ by bike type


def bike_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared trips by bike type (electric against classic)."""
    return profile.group_count(prepared_trips(spark, data_dir), ["rideable_type"], "rides")


BIKE_TYPE_COUNTS_SQL = _with_prepared("SELECT rideable_type, COUNT(*) AS rides FROM prepared GROUP BY rideable_type")


def duration_histogram_by_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared trip durations in two-minute bins (centred, right-closed) by bike type."""
    h = profile.histogram_width(prepared_trips(spark, data_dir), "ride_duration_mins", 2.0, ["rideable_type"])
    return h.select("rideable_type", "bin_center", F.col("n").alias("rides"))


DURATION_HISTOGRAM_BY_BIKE_SQL = _with_prepared("""
SELECT rideable_type, 2.0e0 * CAST(CEIL(ride_duration_mins / 2.0e0 - 0.5) AS BIGINT) AS bin_center, COUNT(*) AS rides
FROM prepared WHERE ride_duration_mins IS NOT NULL GROUP BY ALL
""")


def distance_histogram_by_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared trip distances in bins of 0.3 mile (centred, right-closed) by bike type."""
    h = profile.histogram_width(prepared_trips(spark, data_dir), "distance_miles", 0.3, ["rideable_type"])
    return h.select("rideable_type", "bin_index", "bin_center", F.col("n").alias("rides"))


DISTANCE_HISTOGRAM_BY_BIKE_SQL = _with_prepared("""
, b AS (SELECT rideable_type, CAST(CEIL(distance_miles / 0.3e0 - 0.5) AS BIGINT) AS bin_index FROM prepared WHERE distance_miles IS NOT NULL)
SELECT rideable_type, bin_index, 0.3e0 * bin_index AS bin_center, COUNT(*) AS rides FROM b GROUP BY rideable_type, bin_index
""")


def duration_box_by_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of prepared trip duration for each bike type."""
    return profile.box_stats(prepared_trips(spark, data_dir), "ride_duration_mins", ["rideable_type"])


def distance_box_by_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of prepared trip distance for each bike type."""
    return profile.box_stats(prepared_trips(spark, data_dir), "distance_miles", ["rideable_type"])


DURATION_BOX_BY_BIKE_SQL = _box_sql("ride_duration_mins", "rideable_type")
DISTANCE_BOX_BY_BIKE_SQL = _box_sql("distance_miles", "rideable_type")


def daytype_rider_bike_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared trips by day type and the combined 'rider.bike' label (member.electric_bike, ...)."""
    trips = prepared_trips(spark, data_dir)
    counts = profile.group_count(trips, ["day_type", "member_casual", "rideable_type"], "rides")
    return counts.select("day_type", interaction_label("member_casual", "rideable_type").alias("rider_bike"), "rides")


DAYTYPE_RIDER_BIKE_COUNTS_SQL = _with_prepared("""
SELECT day_type, member_casual || '.' || rideable_type AS rider_bike, COUNT(*) AS rides
FROM prepared GROUP BY day_type, member_casual, rideable_type
""")


def station_bike_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes taken from and brought to each station, and the deepest shortage and surplus that built
    up, with the time of the shortage: how many bikes must be moved there, and by when."""
    extremes = running_extremes(wf.station_movements(read_rides(spark, data_dir)), "station_id", "at", "change")
    return extremes.select("station_id", F.col("lost").alias("departures"), F.col("gained").alias("arrivals"), "net", "lowest", "highest", "lowest_at")


STATION_BIKE_BALANCE_SQL = """
WITH sent AS (SELECT *, TRY_CAST(ended_at AS TIMESTAMP) AS ended FROM rides
              QUALIFY ended IS NOT DISTINCT FROM MAX(ended) OVER (PARTITION BY ride_id)),
ride AS (SELECT ride_id, MAX(TRY_CAST(started_at AS TIMESTAMP)) AS started, MAX(ended) AS ended, MAX(start_station_id) AS origin,
                MAX(end_station_id) AS target FROM sent GROUP BY ride_id),
moved AS (SELECT origin AS station_id, started AS moment, -1 AS change FROM ride WHERE origin IS NOT NULL
          UNION ALL SELECT target, ended, 1 FROM ride WHERE target IS NOT NULL),
instant AS (SELECT station_id, moment, SUM(change) AS change, COUNT(*) FILTER (WHERE change < 0) AS taken, COUNT(*) FILTER (WHERE change > 0) AS brought
            FROM moved GROUP BY station_id, moment),
running AS (SELECT *, SUM(change) OVER (PARTITION BY station_id ORDER BY moment NULLS FIRST) AS balance FROM instant)
SELECT station_id, SUM(taken)::BIGINT AS departures, SUM(brought)::BIGINT AS arrivals, SUM(change)::BIGINT AS net,
       LEAST(MIN(balance), 0)::BIGINT AS lowest, GREATEST(MAX(balance), 0)::BIGINT AS highest,
       CASE WHEN MIN(balance) < 0 THEN ARG_MIN(moment, (balance, moment)) END AS lowest_at
FROM running GROUP BY station_id
"""


def removed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ride that the preparation throws out, with the step and the figures that decided."""
    return wf.removed_trips(resolved_rides(spark, data_dir))


REMOVED_TRIPS_SQL = _with_prepared("""
SELECT ride_id, 'no_end' AS reason, NULL::DOUBLE AS distance_miles, ride_duration_mins, NULL::DOUBLE AS zscore
FROM resolved WHERE end_lat IS NULL OR end_lng IS NULL
UNION ALL SELECT ride_id, 'distance', distance_miles, ride_duration_mins, (distance_miles - m) / s
FROM complete, s1 WHERE ABS((distance_miles - m) / NULLIF(s, 0)) > 3
UNION ALL SELECT ride_id, 'duration', distance_miles, ride_duration_mins, (ride_duration_mins - m) / s
FROM t1, s2 WHERE ABS((ride_duration_mins - m) / NULLIF(s, 0)) > 2
""")
