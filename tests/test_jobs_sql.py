"""Every job that carries SQL returns the same rows as that SQL run in DuckDB over the
same raw tables (smallest and odd tables), and the jobs without SQL keep their laws."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tablelens.plans import campaign_models, campaigns, trip_models, trips


def test_leaderboard_order_and_scaling(spark, small_dir):
    rows = campaigns.category_leaderboard(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r["success_pct"], r["main_category"]) for r in rows]
    assert keys == sorted(keys)
    scaled = [r["goal_scaled"] for r in rows]
    assert min(scaled) == 0.0 and (max(scaled) == 1.0 or len(set(scaled)) == 1)


def test_goal_quantiles_approx_rank_error(spark, small_dir):
    from tablelens.plans.tables import distinct_campaigns

    goals = sorted(r[0] for r in distinct_campaigns(spark, small_dir).select("usd_goal_real").collect())
    n = len(goals)
    out = campaigns.goal_quantiles_approx(spark, small_dir).orderBy("prob").collect()
    values = [r["value"] for r in out]
    assert values == sorted(values)
    for r in out:
        ranks = [i + 1 for i, g in enumerate(goals) if g == r["value"]]
        target = -(-r["prob"] * n // 1)
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.001 * n)


def test_trip_models_laws(spark, mid_dir):
    coef = trip_models.trip_glm_coefficients(spark, mid_dir).collect()
    assert len(coef) == 13 and coef[0]["aic"] == pytest.approx(coef[0]["residual_deviance"] + 26)
    lr = trip_models.trip_lr_test(spark, mid_dir).first()
    r2 = trip_models.trip_pseudo_r2(spark, mid_dir).first()
    assert r2["g2"] == pytest.approx(lr["chi_square"], rel=1e-6)
    sweep = trip_models.trip_threshold_sweep(spark, mid_dir).orderBy("cutoff").collect()
    sens = [r["sensitivity"] for r in sweep]
    assert sens == sorted(sens, reverse=True)
    cv = trip_models.trip_tree_cv(spark, mid_dir).collect()
    assert len(cv) == 5 and all(0 <= r["accuracy"] <= 1 for r in cv)
    dev = {(r["model_a"], r["model_b"]): r for r in trip_models.trip_deviance_comparison(spark, mid_dir).collect()}
    assert len(dev) == 13
    assert dev[("m4", "m9")]["deviance_change"] >= -1e-6


def test_campaign_tree_laws(spark, small_dir):
    errors = {r["max_depth"]: r for r in campaign_models.campaign_tree_errors(spark, small_dir).collect()}
    assert errors[8]["train_error"] <= errors[4]["train_error"] and errors[4]["leaves"] <= 16
    rules = campaign_models.campaign_tree_leaf_rules(spark, small_dir).collect()
    tests = campaigns.campaign_train_800(spark, small_dir).where(F.col("split") == "test").count()
    assert sum(r["failed"] + r["successful"] for r in rules) == tests
    summary = campaign_models.campaign_tree_summary(spark, small_dir).collect()
    for depth in (8, 4):
        imp = [r["importance"] for r in summary if r["max_depth"] == depth]
        assert not imp or sum(imp) == pytest.approx(1.0)
    grid = campaign_models.campaign_holdout_grid(spark, small_dir).collect()
    assert len(grid) == 16


def test_holdout_grid_agrees_with_the_errors_of_the_same_trees(spark, mid_dir):
    errors = {r["max_depth"]: r["test_error"] for r in campaign_models.campaign_tree_errors(spark, mid_dir).collect()}
    grid = campaign_models.campaign_holdout_grid(spark, mid_dir).where("impurity = 'gini'").collect()
    accuracy = {r["max_depth"]: r["test_accuracy"] for r in grid}
    for depth in (4, 8):
        assert accuracy[depth] == pytest.approx(1 - errors[depth])


def test_trip_tree_leaf_rules_cover_every_trip(spark, small_dir):
    from tablelens.operators import trees
    from tablelens.plans.tables import prepared_trips

    rules = trip_models.trip_tree_leaf_rules(spark, small_dir).collect()
    labelled = prepared_trips(spark, small_dir).where(F.col("member_casual").isin("casual", "member")).count()
    assert sum(r["casual"] + r["member"] for r in rules) == labelled
    pruned = trip_models._full_tree(spark, small_dir)["pruned"]
    assert len(rules) == trees.pruned_at(pruned.steps, trip_models.CP).nsplit + 1
    assert len({r["rule"] for r in rules}) == len(rules)
    assert all(r["prediction"] in ("casual", "member") and r["depth"] <= trip_models.TREE_DEPTH for r in rules)


def test_us_selected_logistic_eval_uses_the_best_subset(spark, mid_dir):
    # At this scale the selection path ends early (a subset scores perfectly), so the test stays short.
    path = campaign_models.us_feature_selection(spark, mid_dir).collect()
    best = [r["features"] for r in path if r["best"]]
    evals = {r["split"]: r for r in campaign_models.us_selected_logistic_eval(spark, mid_dir).collect()}
    assert [r["features"] for r in evals.values()] == best * len(evals)
    us = campaigns.prepare_campaigns(spark, mid_dir).where(F.col("country") == "US").count()
    assert sum(r["rows"] for r in evals.values()) == us
    for r in evals.values():
        assert 0 <= r["correct"] <= r["rows"] and r["accuracy"] == pytest.approx(r["correct"] / r["rows"])


def test_campaign_tree_confusion_agrees_with_errors(spark, small_dir, mid_dir):
    # The smallest tables hold fewer than 800 finished campaigns: every cell is zero there.
    assert all(r["campaigns"] == 0 for r in campaign_models.campaign_tree_confusion(spark, small_dir).collect())
    cells = campaign_models.campaign_tree_confusion(spark, mid_dir).collect()
    errors = {r["max_depth"]: r for r in campaign_models.campaign_tree_errors(spark, mid_dir).collect()}
    tests = campaigns.campaign_train_800(spark, mid_dir).where(F.col("split") == "test").count()
    assert len(cells) == 8 and tests > 0
    for depth in (8, 4):
        mine = [r for r in cells if r["max_depth"] == depth]
        assert sum(r["campaigns"] for r in mine) == tests
        wrong = sum(r["campaigns"] for r in mine if r["actual"] != r["predicted"])
        assert wrong / tests == pytest.approx(errors[depth]["test_error"])


def test_trip_candidate_models_agree_with_the_chosen_fit(spark, mid_dir):
    models = {r["model"]: r for r in trip_models.trip_candidate_models(spark, mid_dir).collect()}
    assert sorted(models) == sorted(trip_models.CANDIDATES)
    chosen = trip_models.trip_glm_coefficients(spark, mid_dir).collect()
    assert models["m10"]["coefficients"] == len(chosen)
    assert models["m10"]["residual_deviance"] == pytest.approx(chosen[0]["residual_deviance"], rel=1e-6)
    for m in models.values():
        # Bernoulli responses: the saturated log-likelihood is 0, so AIC = deviance + 2k.
        assert m["aic"] == pytest.approx(m["residual_deviance"] + 2 * m["coefficients"], rel=1e-6)
        assert m["residual_deviance"] <= m["null_deviance"] + 1e-6
    for r in trip_models.trip_deviance_comparison(spark, mid_dir).collect():
        assert r["deviance_a"] == pytest.approx(models[r["model_a"]]["residual_deviance"])
    table = trip_models.trip_candidate_coefficients(spark, mid_dir)
    coefs = table.groupBy("model").count().collect()
    assert {r["model"]: r["count"] for r in coefs} == {k: v["coefficients"] for k, v in models.items()}
    # m10 has the chosen model's terms, so its coefficient table is the chosen one.
    m10 = {r["term"]: r for r in table.where(F.col("model") == "m10").collect()}
    for r in chosen:
        assert m10[r["term"]]["estimate"] == pytest.approx(r["estimate"], rel=1e-6, abs=1e-9)
        assert m10[r["term"]]["std_error"] == pytest.approx(r["std_error"], rel=1e-6)


def test_us_logit_confusion_agrees_with_report(spark, mid_dir):
    cells = campaign_models.us_logit_confusion(spark, mid_dir).collect()
    report = campaign_models.us_logit_report(spark, mid_dir).collect()
    for split in {r["split"] for r in cells}:
        mine = {(r["actual"], r["predicted"]): r["campaigns"] for r in cells if r["split"] == split}
        assert len(mine) == 4
        n = sum(mine.values())
        theirs = [r for r in report if r["split"] == split]
        assert theirs[0]["accuracy"] == pytest.approx((mine[(0, 0)] + mine[(1, 1)]) / n)
        support = {r["label"]: r["support"] for r in theirs}
        assert support["1"] == mine[(1, 0)] + mine[(1, 1)] and support["0"] == mine[(0, 0)] + mine[(0, 1)]


def test_trip_tree_summary_matches_leaf_rules(spark, mid_dir):
    summary = trip_models.trip_tree_summary(spark, mid_dir).collect()
    rules = trip_models.trip_tree_leaf_rules(spark, mid_dir).collect()
    assert summary and {r["leaves"] for r in summary} == {len(rules)}
    assert {r["depth"] for r in summary} == {max(r["depth"] for r in rules)}
    assert sum(r["importance"] for r in summary) == pytest.approx(1.0)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_trip_tree_cv_beats_the_majority_share(spark, data_root, scale):
    from tablelens.plans.tables import prepared_trips

    data = os.path.join(data_root, scale)
    folds = trips.trip_random_folds(spark, data)
    labelled = prepared_trips(spark, data).join(folds, "ride_id")
    shares = {r["fold"]: r["share"] for r in labelled.groupBy("fold").agg(
        (F.greatest(F.count_if(F.col("member_casual") == "member"), F.count_if(F.col("member_casual") == "casual"))
         / F.count(F.lit(1))).alias("share")).collect()}
    for r in trip_models.trip_tree_cv(spark, data).collect():
        assert r["accuracy"] >= shares[r["fold"]] - 0.02


def test_campaign_model_laws(spark, mid_dir):
    roc = sorted(((r["fpr"], r["tpr"], r["auc"]) for r in campaign_models.campaign_logistic_roc(spark, mid_dir).collect()))
    assert roc[0][:2] == (0.0, 0.0) and roc[-1][:2] == (1.0, 1.0)
    assert all(b[1] >= a[1] for a, b in zip(roc, roc[1:]))
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(roc, roc[1:]))
    assert roc[0][2] == pytest.approx(area, abs=1e-9)

    tests = campaign_models._logistic(spark, mid_dir)[2].count()
    cuts = {r["cutoff"]: r for r in campaign_models.campaign_logistic_thresholds(spark, mid_dir).collect()}
    for r in cuts.values():
        assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == tests
    assert cuts[0.3]["tp"] >= cuts[0.5]["tp"]

    curve = campaign_models.campaign_validation_curve(spark, mid_dir).orderBy("max_depth").collect()
    assert all(0 <= r[c] <= 1 for r in curve for c in ("train_mean", "valid_mean"))
    means = [r["train_mean"] for r in curve]
    assert all(b >= a - 1e-12 for a, b in zip(means, means[1:]))

    report = campaign_models.us_logit_report(spark, mid_dir).collect()
    us = campaigns.prepare_campaigns(spark, mid_dir).where(F.col("country") == "US")
    sizes = {r["split"]: r["count"] for r in campaign_models._us_rows(spark, mid_dir).groupBy("split").count().collect()}
    for s, n in sizes.items():
        assert sum(r["support"] for r in report if r["split"] == s and r["label"] in ("0", "1")) == n
    assert sum(sizes.values()) == us.count()


def test_campaign_logistic_accuracy_and_low_cutoff_report(spark, mid_dir):
    cuts = {r["cutoff"]: r for r in campaign_models.campaign_logistic_thresholds(spark, mid_dir).collect()}
    acc = {r["split"]: r for r in campaign_models.campaign_logistic_accuracy(spark, mid_dir).collect()}
    assert acc["test"]["accuracy"] == pytest.approx(cuts[0.5]["accuracy"])
    assert sum(r["rows"] for r in acc.values()) == campaigns.prepare_campaigns(spark, mid_dir).count()
    low = {r["label"]: r for r in campaign_models.campaign_logistic_report_low_cutoff(spark, mid_dir).collect()}
    c = cuts[0.3]
    assert low["1"]["recall"] == pytest.approx(c["tp"] / (c["tp"] + c["fn"]))
    assert low["1"]["precision"] == pytest.approx(c["tp"] / (c["tp"] + c["fp"]))
    assert low["0"]["support"] == c["tn"] + c["fp"]


def test_trip_odds_ratios_are_exponentiated_coefficients(spark, small_dir):
    coef = {r["term"]: r["estimate"] for r in trip_models.trip_glm_coefficients(spark, small_dir).collect()}
    odds = trip_models.trip_odds_ratios(spark, small_dir).collect()
    assert {r["term"] for r in odds} == set(coef)
    for r in odds:
        assert r["coefficient"] == pytest.approx(coef[r["term"]]) and r["odds_ratio"] == pytest.approx(math.exp(coef[r["term"]]))


def test_likelihood_ratio_from_scored_rows_matches_the_fit(spark, mid_dir):
    from tablelens.operators import diagnostics

    fit = trip_models.trip_lr_test(spark, mid_dir).first()
    scored = trip_models.scored_trips(spark, mid_dir)
    rows = diagnostics.likelihood_ratio_test(scored, F.col("y").cast("double"), F.col("p"), fit["df"]).first()
    assert rows["null_deviance"] == pytest.approx(fit["null_deviance"], rel=1e-6)
    assert rows["residual_deviance"] == pytest.approx(fit["residual_deviance"], rel=1e-6)
    assert rows["chi_square"] == pytest.approx(fit["chi_square"], rel=1e-5) and rows["df"] == fit["df"]


def test_analysis_of_deviance_matches_the_candidate_comparison(spark, mid_dir):
    from tablelens.operators import diagnostics
    from tablelens.plans.tables import prepared_trips

    models = {k: trip_models.CANDIDATES[k] for k in ("m1", "m2", "m3")}
    table = diagnostics.analysis_of_deviance(prepared_trips(spark, mid_dir), trip_models.member(), models,
                                             trip_models._factors(spark, mid_dir))
    mine = {(r["model_a"], r["model_b"]): r for r in table.collect()}
    assert set(mine) == {("m1", "m2"), ("m2", "m3")}
    theirs = {(r["model_a"], r["model_b"]): r for r in trip_models.trip_deviance_comparison(spark, mid_dir).collect()}
    for pair, r in mine.items():
        assert r["deviance_change"] == pytest.approx(theirs[pair]["deviance_change"], rel=1e-6)
        assert r["df_change"] == theirs[pair]["df_change"]
