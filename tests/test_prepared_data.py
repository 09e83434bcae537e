"""Prepared data follows its source, and figures that small tables give by hand."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from tablelens.operators import profile
from tablelens.operators.encoding import Design
from tablelens.operators.glm import coefficient_table, fit_logit_glm
from tablelens.plans import campaigns, trips
from tablelens.session import remembered


def test_prepared_tables_and_models_follow_new_rows(spark, small_dir, tmp_path):
    table = tmp_path / "campaigns.parquet"
    rows = spark.read.parquet(f"{small_dir}/campaigns.parquet")
    rows.where("id % 3 = 0").write.parquet(str(table))
    first = campaigns.prepare_campaigns(spark, str(tmp_path)).count()
    assert remembered(spark, "a_model", str(tmp_path), lambda: "old") == "old"
    rows.where("id % 3 != 0").write.mode("append").parquet(str(table))
    assert campaigns.prepare_campaigns(spark, str(tmp_path)).count() > first
    assert remembered(spark, "a_model", str(tmp_path), lambda: "new") == "new"


def test_ride_stream_takes_up_new_part_files_only(spark, small_dir, tmp_path):
    table = tmp_path / "rides.parquet"
    rides = spark.read.parquet(f"{small_dir}/rides.parquet")
    part = F.pmod(F.hash("ride_id"), F.lit(3))
    rides.where(part == 0).coalesce(1).write.parquet(str(table))
    first = trips.trip_feature_stream(spark, str(tmp_path)).count()
    rides.where(part != 0).coalesce(1).write.mode("append").parquet(str(table))
    again = trips.trip_feature_stream(spark, str(tmp_path))
    whole = trips.trip_feature_stream(spark, small_dir)
    assert 0 < first < again.count() == whole.count()
    batches = {p.split("batch_id=")[1].split("/")[0]: 0 for p in again.inputFiles()}
    assert len(batches) == 2


def test_histogram_edges_belong_to_the_upper_bin(spark):
    bins = profile.histogram_bins(spark.range(56), "id", 50)
    edge = spark.range(33, 34)
    assert profile.histogram_bins(spark.range(0, 56, 55).union(edge), "id", 50).where("n > 0 and bin = 31").count() == 1
    assert bins.agg(F.sum("n")).first()[0] == 56


def test_column_of_nulls_has_a_row(spark):
    df = spark.createDataFrame([("a", None), ("a", None)], "x string, empty string")
    got = {r["column_name"]: tuple(r)[1:] for r in profile.describe_categorical(df, ["x", "empty"]).collect()}
    assert got == {"x": (2, 1, "a", 2), "empty": (0, 0, None, None)}


def test_dependent_columns_get_no_estimate(spark):
    rows = [(i % 7, (i * 5) % 11, float((i * 13) % 17 > 6 + i % 3)) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b int, y double")
    one = ("intercept", F.lit(1.0))
    a, b = ("a", F.col("a").cast("double")), ("b", F.col("b").cast("double"))
    plain = fit_logit_glm(df, F.col("y"), Design([one, a, b]))
    more = fit_logit_glm(df, F.col("y"), Design([one, a, ("twice", F.col("a") * 2.0), b, ("same", F.lit(3.0))]))
    assert more.estimates[2] is None and more.estimates[4] is None and more.rank == plain.rank == 3
    assert more.df_residual == plain.df_residual and more.deviance == pytest.approx(plain.deviance)
    assert [more.estimates[i] for i in (0, 1, 3)] == pytest.approx(plain.estimates)
    assert coefficient_table(spark, more).where("estimate is null and p is null").count() == 2


def test_stored_rides_hold_what_the_preparation_uses(spark, small_dir):
    from tablelens.plans.tables import resolved_rides

    # Station names and the texts of the times make up most of a raw ride.
    assert resolved_rides(spark, small_dir).columns == [
        "ride_id", "rideable_type", "member_casual", "distance_miles", "ride_duration_mins", "start_time_period", "day_type", "started", "end_lat", "end_lng"]
