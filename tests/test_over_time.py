"""Running balances, models fitted together or tested on the next period, and forecasts of open
campaigns."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablelens.operators import joint
from tablelens.operators.balance import running_extremes
from tablelens.operators.encoding import crossed, design_matrix
from tablelens.operators.glm import fit_logit_glm
from tablelens.operators.growing import score_next_period
from tablelens.operators.joint import fit_models
from tablelens.plans import campaign_models, trip_models
from tablelens.plans.tables import distinct_campaigns, monthly_trips, prepared_trips


def test_running_extremes_match_a_sweep(spark):
    rng = np.random.default_rng(2)
    start = dt.datetime(2024, 3, 30, 20)
    # Key 0 holds a third of all rows; few different minutes give many ties.
    rows = [(int(rng.choice([0, 0, 0, 1, 2, 3, 4, 5, 6])), start + dt.timedelta(minutes=int(rng.integers(0, 900))), int(rng.choice([-1, -1, 1, 1, 2]))) for _ in range(3000)]
    rows += [(7, start, 1), (8, start, -1), (8, start, 1), (None, start, 1), (1, start, None)]
    got = {r.k: tuple(r)[1:] for r in running_extremes(spark.createDataFrame(rows, "k int, t timestamp_ntz, c long").repartition(5), "k", "t", "c").collect()}
    assert set(got) == set(range(9))
    for key in got:
        by_time = defaultdict(int)
        for k, t, c in rows:
            if k == key and c is not None:
                by_time[t] += c
        own = [c for k, _, c in rows if k == key and c is not None]
        balances = dict(zip(sorted(by_time), np.cumsum([by_time[t] for t in sorted(by_time)]).tolist()))
        low = min(0, *balances.values())
        expected = (sum(c for c in own if c > 0), -sum(c for c in own if c < 0), sum(own), low, max(0, *balances.values()),
                    min(t for t, b in balances.items() if b == low) if low < 0 else None)
        assert got[key] == expected
    assert running_extremes(spark.createDataFrame([], "k int, t timestamp_ntz, c long"), "k", "t", "c").count() == 0


@pytest.mark.parametrize("rows_per_bucket", [100, 2_000_000])
def test_each_period_equals_a_separate_fit(spark, rows_per_bucket):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(2400):
        period, kind, x = f"2024-{i % 4 + 1:02d}", str(rng.choice(["a", "b", "c"])), round(float(rng.normal()), 1)
        rows.append((period, kind, x, int(rng.random() < 1 / (1 + np.exp(-0.5 - x * (kind == "b") + 0.3 * (i % 4))))))
    rows += [(None, "a", 1.0, 1), ("2024-02", "a", None, 1), ("2024-03", "b", 0.0, None)]
    df = spark.createDataFrame(rows, "month string, kind string, x double, y int")
    design = design_matrix([("kind",), ("x",), ("kind", "x")], {"kind": ["a", "b", "c"]})
    got = {r.month: r for r in score_next_period(df, "month", F.col("y"), design, rows_per_bucket).collect()}
    assert sorted(got) == ["2024-02", "2024-03", "2024-04"]
    full = [r for r in rows if None not in r]
    for month, r in got.items():
        b = fit_logit_glm(df.where(F.col("month") < month), F.col("y"), design).estimates
        scores = [(y, b[0] + b[1] * (k == "b") + b[2] * (k == "c") + x * (b[3] + b[4] * (k == "b") + b[5] * (k == "c"))) for m, k, x, y in full if m == month]
        pos, neg = [np.array([s for y, s in scores if y == v]) for v in (1, 0)]
        gap = np.round(pos[:, None] - neg[None, :], 7)
        assert (r.train_rows, r.test_rows) == (sum(m < month for m, *_ in full), len(scores))
        assert r.accuracy == pytest.approx(((pos > 0).sum() + (neg <= 0).sum()) / len(scores))
        assert (r.sensitivity, r.specificity) == (pytest.approx((pos > 0).mean()), pytest.approx((neg <= 0).mean()))
        assert r.majority_share == pytest.approx(max(len(pos), len(neg)) / len(scores)) and r.auc == pytest.approx(((gap > 0) + (gap == 0) / 2).mean(), abs=1e-6)


def test_trips_by_month(spark, small_dir):
    got = trip_models.trip_next_month_test(spark, small_dir).orderBy("month").collect()
    months = {r["month"]: r["count"] for r in monthly_trips(spark, small_dir).groupBy("month").count().collect()}
    assert sum(months.values()) == prepared_trips(spark, small_dir).count()
    assert [r.month for r in got] == sorted(months)[1:] and [r.test_rows for r in got] == [months[r.month] for r in got]
    assert [r.train_rows for r in got] == np.cumsum([months[m] for m in sorted(months)])[:-1].tolist()


def test_live_campaigns_get_a_forecast(spark, mid_dir):
    got = campaign_models.live_campaign_forecast(spark, mid_dir).collect()
    live = {r.id for r in distinct_campaigns(spark, mid_dir).where("state = 'live'").collect()}
    assert {r.id for r in got} == live and len(got) == len(live)
    assert all(0 < r.probability < 1 and r.predicted == ("successful" if r.probability > 0.5 else "failed") for r in got)


def test_joint_fits_equal_separate_ones(spark):
    rng = np.random.default_rng(5)
    kinds, sizes = ["a", "b", "c"], ["s", "m"]
    rows = []
    for _ in range(1500):
        k, s, x, z = str(rng.choice(kinds)), str(rng.choice(sizes)), float(rng.normal()), float(rng.normal(5, 40))
        rows.append((k, s, x, z, 2 * x, int(rng.random() < 1 / (1 + np.exp(0.4 - x + 0.01 * z * (k == "c") - (s == "m"))))))
    rows += [("a", "s", None, 1.0, 1.0, 1), ("a", "s", 1.0, 1.0, 2.0, None)]
    df = spark.createDataFrame(rows, "kind string, size string, x double, z double, twice double, y int")
    factors = {"kind": [*kinds, "unseen"], "size": sizes}
    terms = {"small": [("x",)], "all": crossed("kind", "size", "x", "z"), "dependent": [("x",), ("twice",), ("kind",)], "none": []}
    got = fit_models(df, F.col("y"), terms, factors)
    known = df.dropna()
    for name, own in terms.items():
        if not own:
            assert got[name].deviance == pytest.approx(got[name].null_deviance)
            continue
        alone = fit_logit_glm(known, F.col("y"), design_matrix(own, factors))
        assert got[name].terms == alone.terms and got[name].df_residual == alone.df_residual and got[name].n == alone.n
        assert (got[name].deviance, got[name].null_deviance, got[name].aic) == (
            pytest.approx(alone.deviance, rel=1e-8), pytest.approx(alone.null_deviance, rel=1e-8), pytest.approx(alone.aic, rel=1e-8))
        for mine, theirs in ((got[name].estimates, alone.estimates), (got[name].std_errors, alone.std_errors)):
            assert [v is None for v in mine] == [v is None for v in theirs]
            assert [v for v in mine if v is not None] == pytest.approx([v for v in theirs if v is not None], rel=1e-5, abs=1e-7)


def test_season_effect_equals_a_separate_fit(spark, small_dir):
    rows = trip_models.trip_season_effect(spark, small_dir).orderBy("month").collect()
    trips = monthly_trips(spark, small_dir).withColumn("season", F.substring("month", 6, 2))
    levels = [f"{r['month']:02d}" for r in rows]
    fit = fit_logit_glm(trips, trip_models.member(), design_matrix([*trip_models.CHOSEN_TERMS, ("season",)], trip_models._factors(spark, small_dir) | {"season": levels}))
    assert (rows[0]["coefficient"], rows[0]["odds_ratio"], rows[0]["std_error"], rows[0]["p"]) == (0.0, 1.0, None, None)
    for row, b, se in zip(rows[1:], fit.estimates[1 - len(rows):], fit.std_errors[1 - len(rows):]):
        assert (row["coefficient"], row["std_error"]) == (pytest.approx(b, abs=1e-5), pytest.approx(se, rel=1e-4))
    assert rows[0]["deviance_change"] == pytest.approx(trip_models.chosen_fit(spark, small_dir).deviance - fit.deviance, abs=1e-5)
    assert 0 <= rows[0]["season_p"] <= 1 and sum(r["trips"] for r in rows) == trips.count()


def test_rows_with_the_same_indicators_need_few_products():
    rng = np.random.default_rng(3)
    values = np.column_stack([rng.integers(0, 2, (900, 3)).astype(float), rng.normal(size=(900, 2))])
    y, period = rng.integers(0, 2, 900).astype(float), rng.integers(0, 3, 900)
    batch = pa.RecordBatch.from_pydict({"period": period, "y": y, "x": [*values]})
    columns = [c for n in range(6) for c in itertools.combinations(range(5), n)]
    model, b = joint.Model(columns, 2), rng.normal(size=len(columns)) / 9
    x = np.column_stack([values[:, list(c)].prod(axis=1) for c in columns])
    margin, seen = {}, 0
    for indicator, on, periods, labels, rows in joint._alike([batch]):
        at, part, parts = joint._reduced(model, indicator, on)
        assert len(parts) == 4 and (np.diff(periods) >= 0).all()
        seen += len(rows)
        for row, m in zip(rows, np.column_stack([rows[:, list(c)].prod(axis=1) for c in parts]) @ np.bincount(part, b[at], 4)):
            margin[tuple(row)] = m
    assert seen == 900
    assert np.allclose([margin[tuple(row)] for row in values], x @ b)
