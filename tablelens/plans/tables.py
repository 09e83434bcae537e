"""Prepared tables shared by the jobs, each written once per session and input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import workflows as wf
from tablelens.session import written_once
from tablelens.sources import read_campaigns, read_participation, read_rides


def prepared_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished campaigns once each with duration, written to the work folder."""
    return written_once(spark, "prepared_campaigns", data_dir, lambda: wf.prepare_campaigns(read_campaigns(spark, data_dir)))


def distinct_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All campaigns, exact repeats once (lazy: one shuffle of the id and its row)."""
    return wf.distinct_campaigns(read_campaigns(spark, data_dir))


def resolved_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ride (latest end wins) with its start, end point and features, written once."""

    def build() -> DataFrame:
        rides = wf.with_ride_features(wf.latest_rides(read_rides(spark, data_dir)))
        return rides.select(*wf.TRIP_COLUMNS, "started", "end_lat", "end_lng")

    return written_once(spark, "resolved_rides", data_dir, build)


def prepared_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip analysis table: complete rides with features, outliers trimmed, written once."""

    def build() -> DataFrame:
        resolved = resolved_rides(spark, data_dir)
        complete = resolved.where(wf.end_present(resolved))
        return wf.trim_trips(complete).select(*wf.TRIP_COLUMNS)

    return written_once(spark, "prepared_trips", data_dir, build)


def monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip analysis table with the calendar ``month`` of each trip's start."""
    resolved = resolved_rides(spark, data_dir)
    trips = wf.trim_trips(resolved.where(wf.end_present(resolved)))
    return trips.select(*wf.TRIP_COLUMNS, F.date_format("started", "yyyy-MM").alias("month"))


def participation(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_participation(spark, data_dir)
