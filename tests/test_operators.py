"""Cleaning, profiling, ordering and sampling operators on small rows, with odd cases."""

import pytest
from pyspark.sql import functions as F

from tablelens.operators import clean, profile, relate, sampling
from tablelens.operators.ordered import running_totals


def test_exclude_values_keeps_nulls(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "x string")
    assert sorted(r[0] or "" for r in clean.exclude_values(df, {"x": ["a"]}).collect()) == ["", "b"]


def test_drop_violations_keeps_equal_and_unknown(spark):
    df = spark.createDataFrame([("canceled", 5.0, 5.0), ("canceled", 6.0, 5.0), ("canceled", None, 5.0)], "s string, p double, g double")
    kept = clean.drop_violations(df, (F.col("s") == "canceled") & (F.col("p") > F.col("g")))
    assert kept.count() == 2


def test_trim_zscore_keeps_constant_and_null(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,), (None,)], "x double")
    assert clean.trim_zscore(df, [("x", 3.0)]).count() == 4


def test_trim_zscore_steps_use_survivors(spark):
    rows = [(float(i), 1.0) for i in range(20)] + [(1000.0, 50.0)]
    df = spark.createDataFrame(rows, "d double, t double")
    out = clean.trim_zscore(df, [("d", 3.0), ("t", 2.0)])
    assert out.count() == 20


def test_iqr_fence_and_quantiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "x bigint")
    f = clean.iqr_fence(df, "x")
    row = df.select(f["q1"], f["q3"], f["fence"]).first()
    assert tuple(row) == (1.75, 4.75, 9.25)
    assert sorted(r[0] for r in clean.trim_iqr(df, "x").collect()) == [1, 2, 3]
    q = {r["prob"]: r["value"] for r in profile.quantiles(df, "x", [0.25, 0.75]).collect()}
    assert q == {0.25: 1.75, 0.75: 4.75}


def test_rate_by_group_zero_successes(spark):
    df = spark.createDataFrame([("a", "failed"), ("a", "successful"), ("b", "failed")], "k string, s string")
    got = {r["k"]: (r["hits"], r["pct"]) for r in profile.rate_by_group(df, ["k"], F.col("s") == "successful").collect()}
    assert got == {"a": (1, 50.0), "b": (0, 0.0)}
    wide = {r["k"]: (r["failed"], r["successful"]) for r in profile.crosstab(df, "k", "s", ["failed", "successful"]).collect()}
    assert wide == {"a": (1, 1), "b": (1, 0)}


def test_histogram_bins_max_in_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    bins = {r["bin"]: r["n"] for r in profile.histogram_bins(df, "x", 5).collect()}
    assert bins == {1: 1, 2: 0, 3: 1, 4: 0, 5: 1}


def test_histogram_bins_constant(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    bins = {r["bin"]: r["n"] for r in profile.histogram_bins(df, "x", 3).collect()}
    assert bins == {1: 2, 2: 0, 3: 0}


def test_histogram_width_right_closed(spark):
    df = spark.createDataFrame([(1.0,), (1.01,), (1.5,), (2.5,)], "x double")
    got = {r["bin_center"]: r["n"] for r in profile.histogram_width(df, "x", 2.0).collect()}
    assert got == {0.0: 1, 2.0: 3}
    unit = {r["bin_center"]: r["n"] for r in profile.histogram_width(df, "x", 1.0).collect()}
    assert unit == {1.0: 3, 2.0: 1}


def test_box_stats_matches_definition(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, x double")
    r = profile.box_stats(df, "x", ["g"]).first()
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert (r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (1.0, 4.0, 1)


def test_describe_categorical_ties_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    r = profile.describe_categorical(df, ["c"]).first()
    assert (r["count"], r["unique"], r["top"], r["freq"]) == (4, 2, "a", 2)


def test_summarize_table_other_and_nas(spark):
    rows = [(str(i % 8), float(i)) for i in range(16)] + [(None, None)]
    df = spark.createDataFrame(rows, "t string, x double")
    got = {(r["column_name"], r["stat"]): r["value"] for r in profile.summarize_table(df, 8).collect()}
    assert got[("t", "(Other)")] == 4.0
    assert got[("t", "NA's")] == 1.0 and got[("x", "NA's")] == 1.0
    assert got[("x", "Median")] == 7.5


def test_stack_segments_last_end_is_total(spark):
    df = spark.createDataFrame([("p", "b", 2.0), ("p", "a", 1.0), ("q", "a", 5.0)], "bar string, seg string, v double")
    out = {(r["bar"], r["seg"]): (r["seg_start"], r["seg_end"], r["seg_mid"]) for r in relate.stack_segments(df, ["bar"], "seg", "v").collect()}
    assert out == {("p", "a"): (0.0, 1.0, 0.5), ("p", "b"): (1.0, 3.0, 2.0), ("q", "a"): (0.0, 5.0, 2.5)}


def test_minmax_scale_constant_gives_zero(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert [r["scaled"] for r in relate.minmax_scale(df, "x").collect()] == [0.0, 0.0]


@pytest.mark.parametrize("rows_per_bucket", [3, 1000])
def test_running_totals_match_brute_force(spark, rows_per_bucket):
    rows = [(i, (i * 37) % 23, i % 3) for i in range(200)]
    df = spark.createDataFrame(rows, "id bigint, k bigint, g bigint")
    out = running_totals(df, "k", {"c": F.lit(1), "s": F.col("id")}, by=["g"], tie_break=["id"], rows_per_bucket=rows_per_bucket)
    got = {r["id"]: (r["c"], r["s"]) for r in out.collect()}
    for i, k, g in rows:
        before = [(j, kk) for j, kk, gg in rows if gg == g and (kk, j) <= (k, i)]
        assert got[i] == (len(before), sum(j for j, _ in before))


def test_running_totals_descending(spark):
    df = spark.createDataFrame([(float(i % 7), 1) for i in range(50)], "k double, one int")
    per = df.groupBy("k").agg(F.count("*").alias("n"))
    out = {r["k"]: r["c"] for r in running_totals(per, "k", {"c": F.col("n")}, descending=True, rows_per_bucket=2).collect()}
    counts = {k: sum(1 for i in range(50) if i % 7 == k) for k in range(7)}
    for k in range(7):
        assert out[float(k)] == sum(v for kk, v in counts.items() if kk >= k)


def test_splits_are_repeatable_and_complete(spark):
    df = spark.range(5000).withColumnRenamed("id", "key")
    a = {r["key"]: r["split"] for r in sampling.split_fraction(df, "key", 0.2, 7).collect()}
    b = {r["key"]: r["split"] for r in sampling.split_fraction(df.repartition(13), "key", 0.2, 7).collect()}
    assert a == b and len(a) == 5000
    tests = sum(1 for v in a.values() if v == "test")
    assert abs(tests - 1000) <= 4 * (0.16 * 5000) ** 0.5
    other = {r["key"]: r["split"] for r in sampling.split_fraction(df, "key", 0.2, 8).collect()}
    assert other != a


def test_split_count_exact(spark):
    df = spark.range(3000).withColumnRenamed("id", "key")
    out = sampling.split_count(df, "key", 800, 42)
    assert out.where("split = 'train'").count() == 800 and out.count() == 3000
    small = sampling.split_count(spark.range(10).withColumnRenamed("id", "key"), "key", 800, 42)
    assert small.where("split = 'train'").count() == 10
    # Brute force: the training rows are the 800 smallest (draw, key) pairs of all rows, also
    # when the first bound holds too few rows and has to grow.
    draws = sorted((r["u"], r["key"]) for r in df.select("key", sampling.unit_hash("key", "count:42").alias("u")).collect())
    expected = {k for _, k in draws[:800]}
    assert {r["key"] for r in out.where("split = 'train'").collect()} == expected
    tight = sampling.split_count(df, "key", 1499, 42, oversample=0.2)
    assert {r["key"] for r in tight.where("split = 'train'").collect()} == {k for _, k in draws[:1499]}


def test_sample_and_random_folds(spark):
    df = spark.range(20000).withColumnRenamed("id", "key")
    n = sampling.sample_fraction(df, "key", 0.05).count()
    assert abs(n - 1000) <= 4 * (0.0475 * 20000) ** 0.5
    folds = {r["fold"]: r["count"] for r in sampling.random_folds(df, "key", 5).groupBy("fold").count().collect()}
    assert set(folds) == {0, 1, 2, 3, 4}
    assert all(abs(v - 4000) <= 4 * (0.16 * 20000) ** 0.5 for v in folds.values())


@pytest.mark.parametrize("rows_per_bucket", [7, 1_000_000])
def test_stratified_folds_are_ntile(spark, rows_per_bucket):
    rows = [(i * 3 + 1, "a" if i % 4 else "b") for i in range(103)]
    df = spark.createDataFrame(rows, "id bigint, s string")
    got = {r["id"]: r["fold"] for r in sampling.stratified_folds(df, "id", "s", 5, rows_per_bucket=rows_per_bucket).collect()}
    for cls in ("a", "b"):
        ids = sorted(i for i, s in rows if s == cls)
        n = len(ids)
        q, r = divmod(n, 5)
        sizes = [q + 1] * r + [q] * (5 - r)
        expected, pos = {}, 0
        for f, size in enumerate(sizes):
            for i in ids[pos:pos + size]:
                expected[i] = f
            pos += size
        assert {i: got[i] for i in ids} == expected


@pytest.mark.parametrize("by", [[], ["g"]])
def test_distributed_quantiles_equal_in_memory(spark, by):
    from tablelens.operators.quantiles import distributed_quantiles, in_memory_quantiles

    rows = [(i % 3, float((i * 7919) % 101) / 7.0) for i in range(500)] + [(1, None), (2, 5.0), (2, 5.0)]
    df = spark.createDataFrame(rows, "g int, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    a = {tuple(r[:-1]): r[-1] for r in in_memory_quantiles(df, "x", probs, by).collect()}
    b = {tuple(r[:-1]): r[-1] for r in distributed_quantiles(df, "x", probs, by, rows_at_once=13, steps=4).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert b[k] == pytest.approx(a[k], rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("by", [[], ["g"]])
def test_narrowing_gets_past_a_hot_value_and_far_outliers(spark, by):
    from tablelens.operators.quantiles import distributed_quantiles, in_memory_quantiles

    # One value fills most of a group, the rest spans many magnitudes; one group has a single value, one none.
    rows = [("a", 7.0)] * 400 + [("a", 7.0 + 10.0 ** -k) for k in range(9)] + [("a", 10.0 ** (k % 300)) for k in range(150)]
    rows += [(None, float(-k)) for k in range(90)] + [("one", 3.0), ("none", None), ("a", float("inf"))]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.05, 0.2, 0.5, 0.71, 0.9]
    expected = {tuple(r[:-1]): r[-1] for r in in_memory_quantiles(df, "x", probs, by).collect()}
    got = {tuple(r[:-1]): r[-1] for r in distributed_quantiles(df, "x", probs, by, rows_at_once=40, steps=12).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], rel=1e-12) for k in got)


def test_quantiles_forced_distributed_match(spark):
    from tablelens.operators.quantiles import quantile_values

    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 10)], "x double")
    got = {r["prob"]: r["value"] for r in quantile_values(df, "x", [0.25, 0.75], in_memory_limit=0).collect()}
    assert got == {0.25: 1.75, 0.75: 4.75}


def test_join_per_group_same_rows_broadcast_or_shuffled(spark):
    from tablelens.operators.relate import join_per_group

    # One hot key holds most rows; a null key must match the null group.
    rows = spark.createDataFrame([("hot", i) for i in range(300)] + [("cold", 1), (None, 2), ("lonely", 3)], "k string, v int")
    groups = spark.createDataFrame([("hot", 10.0), ("cold", 20.0), (None, 30.0)], "k string, figure double")
    def key(r):
        return (r[0] is None, r[0] or "", r[1])

    small = sorted((tuple(r) for r in join_per_group(rows, groups, ["k"]).collect()), key=key)
    shuffled = sorted((tuple(r) for r in join_per_group(rows, groups, ["k"], max_rows=0).collect()), key=key)
    assert shuffled == small
    assert len(small) == 302 and ("lonely", 3) not in [(k, v) for k, v, _ in small]
    assert (None, 2, 30.0) in small


def test_assignments_do_not_depend_on_partitioning(spark):
    df = spark.range(3000).withColumnRenamed("id", "key").withColumn("label", (F.col("key") % 3 == 0).cast("int"))
    other = df.repartition(11).orderBy(F.rand(4))

    def assigned(frame):
        return {
            "fraction": {r["key"]: r["split"] for r in sampling.split_fraction(frame, "key", 0.2, 5).collect()},
            "count": {r["key"]: r["split"] for r in sampling.split_count(frame, "key", 700, 5).collect()},
            "sample": {r["key"] for r in sampling.sample_fraction(frame, "key", 0.05, 5).collect()},
            "folds": {r["key"]: r["fold"] for r in sampling.random_folds(frame, "key", 5, 5).collect()},
            "strata": {r["key"]: r["fold"] for r in sampling.stratified_folds(frame, "key", "label", 5, rows_per_bucket=97).collect()},
        }

    a, b = assigned(df), assigned(other)
    assert a == b
    keys = set(range(3000))
    for name in ("fraction", "count", "folds", "strata"):
        assert set(a[name]) == keys
    assert set(a["folds"].values()) == {0, 1, 2, 3, 4} and set(a["strata"].values()) == {0, 1, 2, 3, 4}
    assert a["sample"] <= keys


def test_crosstab_defaults_to_observed_levels(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "y"), ("b", None)], "r string, c string")
    out = profile.crosstab(df, "r", "c")
    assert out.columns == ["r", "x", "y", "total"]
    assert {row["r"]: (row["x"], row["y"], row["total"]) for row in out.collect()} == {"a": (1, 1, 2), "b": (0, 1, 1)}


def test_participation_breakdown_with_given_subtotals(spark):
    from tablelens.operators import workflows as wf

    rows = [("National", None, None, "2022", "Race", "A", "P1", 10.0), ("National", None, None, "2022", "Race", "B", "P1", 5.0),
            ("National", None, None, "2022", "Race", "A", "Total", 15.0), ("National", None, None, "2021", "Race", "A", "P1", 7.0)]
    df = spark.createDataFrame(rows, "geography string, service_region string, state string, time_period string, "
                                     "dem_cat string, dem_group string, program_office string, count_dem_group double")
    out = wf.participation_breakdown(df, "National", ["dem_group"], subtotals={"program_office": ["Total"]})
    assert {r["dem_group"]: r["total"] for r in out.collect()} == {"A": 10.0, "B": 5.0}


def test_scatter_grid_log_and_linear_bands(spark):
    df = spark.createDataFrame([("a", 5.0, 1.0), ("a", 50.0, 3.0), ("a", 0.0, 2.0), ("a", 5.0, 5.0)], "g string, y double, s double")
    log = {r["band"]: (r["n"], r["mean"], r["max"]) for r in profile.scatter_grid(df, "g", "y", "s").collect()}
    assert log == {0: (2, 3.0, 5.0), 1: (1, 3.0, 3.0), None: (1, 2.0, 2.0)}
    flat = {r["band"]: r["n"] for r in profile.scatter_grid(df, "g", "y", "s", log_y=False).collect()}
    assert flat == {5.0: 2, 50.0: 1, 0.0: 1}


def test_a_row_that_has_its_key_to_itself_is_not_compared(spark):
    from pyspark.sql import functions as F

    from tablelens.operators.clean import latest_per_key

    rows = [(f"k{i}", i, "only") for i in range(500)] + [("twice", 1, "old"), ("twice", 2, "new"), ("twice", 2, "more"), (None, 1, "a"), (None, 3, "b"), ("copy", 1, "x"), ("copy", 1, "x")]
    df = spark.createDataFrame(rows, "key string, at int, text string")
    kept = latest_per_key(df, "key", [F.col("at")])
    expected = sorted([(f"k{i}", i, "only") for i in range(500)] + [("twice", 2, "new"), (None, 3, "b"), ("copy", 1, "x")], key=str)
    assert sorted(map(tuple, kept.collect()), key=str) == expected
    assert sorted(map(tuple, latest_per_key(df, "key", [F.col("at")], max_repeated=1).collect()), key=str) == expected
    # Single rows come from the scan, through no aggregate over whole rows.
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan and plan.startswith("Union")


def test_quantiles_find_zeros_infinities_and_nan(spark):
    import math

    from tablelens.operators.quantiles import distributed_quantiles, in_memory_quantiles

    values = [0.0, -0.0] * 20 + [math.inf] * 9 + [-math.inf] * 9 + [math.nan] * 5 + [float(i % 17) - 8 for i in range(90)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.03, 0.3, 0.5, 0.77, 0.93, 1.0]
    expected = [r["value"] for r in in_memory_quantiles(df, "x", probs).orderBy("prob").collect()]
    got = [r["value"] for r in distributed_quantiles(df, "x", probs, rows_at_once=5, steps=4).orderBy("prob").collect()]
    assert [str(v + 0.0) for v in got] == [str(v + 0.0) for v in expected]
