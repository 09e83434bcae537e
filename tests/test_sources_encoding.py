"""CSV reading, join helpers, indicator alignment and design-matrix layout."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablelens.operators import encoding, profile, relate
from tablelens.operators.encoding import crossed, design_matrix
from tablelens.sources import read_csv


def test_read_csv_quotes_and_missing(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w") as fh:
        fh.write('name,goal\n"Big, ""quoted"" idea",NA\nplain,12.5\n')
    schema = "name string, goal double"
    rows = read_csv(spark, path, schema=schema).collect()
    assert [tuple(r) for r in rows] == [('Big, "quoted" idea', None), ("plain", 12.5)]
    inferred = read_csv(spark, path)
    assert dict(inferred.dtypes)["goal"] == "double"


def test_join_helpers(spark):
    num = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, hits double")
    den = spark.createDataFrame([("a", 4.0), ("c", 5.0)], "k string, total double")
    ratio = {r["k"]: r["ratio"] for r in relate.aligned_ratio(num, den, ["k"], "hits", "total").collect()}
    assert ratio == {"a": 25.0, "b": None, "c": None}
    assert {r["k"] for r in relate.keep_matching(num, den, ["k"]).collect()} == {"a"}
    assert {r["k"] for r in relate.exclude_matching(num, den, ["k"]).collect()} == {"b"}
    assert {r["k"]: r["total"] for r in relate.lookup(num, den, ["k"]).collect()} == {"a": 4.0, "b": None}


def test_unseen_level_gets_zero_indicators(spark):
    train_levels = ["Art", "Music"]
    test = spark.createDataFrame([(1, "Music"), (2, "Dance")], "id int, c string")
    wide = encoding.one_hot(test, "c", train_levels)
    aligned = encoding.align_columns(wide, ["id", "c_Music", "c_Theater"])
    assert [tuple(r) for r in aligned.orderBy("id").collect()] == [(1, 1, 0), (2, 0, 0)]
    long = encoding.one_hot_long(test, "id", "c", train_levels).orderBy("id").collect()
    assert [(r["id"], r["level"], r["indicator"]) for r in long] == [(1, "Music", 1), (2, "Music", 0)]


def test_design_sizes_of_trip_models():
    periods = ["Afternoon", "Early Morning", "Evening", "Late Evening", "Mid-Morning", "Midday", "Morning", "Night"]
    factors = {"type": ["classic_bike", "electric_bike"], "day": ["weekday", "weekend"], "period": periods}
    chosen = design_matrix([("type",), ("dur",), ("type", "dur"), ("dist",), ("period",), ("day",)], factors)
    assert len(chosen.columns) == 13
    five_way = design_matrix(crossed("type", "dist", "dur", "day", "period"), factors)
    assert len(five_way.columns) == 128


def test_factor_levels_codes(spark):
    df = spark.createDataFrame([("b", "x"), ("a", None), ("b", "y")], "c string, d string")
    got = {(r["column_name"], r["level"]): r["code"] for r in encoding.factor_levels(df, ["c", "d"]).collect()}
    assert got == {("c", "a"): 0, ("c", "b"): 1, ("d", "x"): 0, ("d", "y"): 1}


def test_level_list_sorted_and_bounded(spark):
    from tablelens.operators.profile import level_list

    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",), ("c",)], "f string")
    assert level_list(df, "f") == ["a", "b", "c"]
    with pytest.raises(ValueError):
        level_list(df, "f", max_levels=2)


def test_factor_levels_sorted_or_given(spark):
    df = spark.createDataFrame([("b", "x"), ("a", "y"), (None, "x")], "f string, g string")
    got = {(r["column_name"], r["level"]): r["code"] for r in encoding.factor_levels(df, ["f", "g"]).collect()}
    assert got == {("f", "a"): 0, ("f", "b"): 1, ("g", "x"): 0, ("g", "y"): 1}
    given = encoding.factor_levels(df, ["f", "g"], levels={"g": ["y", "x", "z"]}).collect()
    codes = {(r["column_name"], r["level"]): r["code"] for r in given}
    assert codes[("g", "y")] == 0 and codes[("g", "z")] == 2 and codes[("f", "a")] == 0


def test_long_indicators_of_many_levels(spark):
    df = spark.range(10_001).select("id", F.format_string("%05d", "id").alias("c")).unionByName(spark.sql("SELECT 10001L AS id, CAST(NULL AS STRING) AS c"))
    few = encoding.one_hot_long(df.where("id in (0, 7, 10001)"), "id", "c", profile.level_array(df, "c"))
    assert few.count() == 3 * 10_000
    assert [tuple(r) for r in few.where("indicator = 1").collect()] == [(7, "00007", 1)]
    assert encoding.one_hot_long(df, "id", "c", []).count() == 0
