"""Declared schemas and readers for the three raw tables.

Schemas are declared rather than inferred: inference costs an extra scan and can change
from one load to the next.  Timestamps and dates arrive as text and stay text here; the
preparation jobs parse them with ``try_cast`` so bad text becomes null instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw crowdfunding campaign snapshot, one row per campaign (copies share the id).
CAMPAIGNS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("main_category", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("deadline", T.StringType()),
        T.StructField("goal", T.DoubleType()),
        T.StructField("launched", T.StringType()),
        T.StructField("pledged", T.DoubleType()),
        T.StructField("state", T.StringType()),
        T.StructField("backers", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("usd_pledged", T.DoubleType()),
        T.StructField("usd_pledged_real", T.DoubleType()),
        T.StructField("usd_goal_real", T.DoubleType()),
    ]
)

# Raw bike-share trips as exported by the operator; times are local wall-clock text.
RIDES_SCHEMA = T.StructType(
    [
        T.StructField("ride_id", T.StringType()),
        T.StructField("rideable_type", T.StringType()),
        T.StructField("started_at", T.StringType()),
        T.StructField("ended_at", T.StringType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_station_id", T.LongType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_station_id", T.LongType()),
        T.StructField("start_lat", T.DoubleType()),
        T.StructField("start_lng", T.DoubleType()),
        T.StructField("end_lat", T.DoubleType()),
        T.StructField("end_lng", T.DoubleType()),
        T.StructField("member_casual", T.StringType()),
    ]
)

# Pre-aggregated service-participation cube, with subtotal rows mixed in.
PARTICIPATION_SCHEMA = T.StructType(
    [
        T.StructField("geography", T.StringType()),
        T.StructField("service_region", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("time_period", T.StringType()),
        T.StructField("dem_cat", T.StringType()),
        T.StructField("dem_group", T.StringType()),
        T.StructField("program_office", T.StringType()),
        T.StructField("count_dem_group", T.DoubleType()),
        T.StructField("count_type", T.StringType()),
        T.StructField("pop_pct", T.DoubleType()),
        T.StructField("odds_ratio_estimate", T.DoubleType()),
        T.StructField("lwr_95", T.DoubleType()),
        T.StructField("uppr_95", T.DoubleType()),
        T.StructField("representation", T.StringType()),
        T.StructField("magnitude_range_size", T.StringType()),
        T.StructField("significant", T.BooleanType()),
        T.StructField("data_note", T.StringType()),
    ]
)


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, with the declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "campaigns", CAMPAIGNS_SCHEMA)


def read_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rides", RIDES_SCHEMA)


def read_participation(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "participation", PARTICIPATION_SCHEMA)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, null_value: str = "NA") -> DataFrame:
    """Headered CSV.  Doubled quotes inside quoted fields are escapes, and ``null_value`` is null.

    With no schema the types are inferred, which costs a second pass over the file.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("quote", '"')
    reader = reader.option("nullValue", null_value).option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
