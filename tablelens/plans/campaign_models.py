"""Models of campaign success: classification trees on 800 training campaigns (errors,
leaf rules, importances, cross-validated depth choice, a holdout grid), an L2-penalised
logistic model with its evaluation, and the US-only logistic model with forward feature
selection, a coefficient table, variance inflation and per-split reports.

Training sets are small by design (800 rows, or a 5 percent sample), but they are drawn from
the whole prepared table by hashed keys, and every evaluation scores the whole held-out
remainder in Spark.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import days_between, replace_values
from tablelens.operators import diagnostics, evaluate, sampling, trees
from tablelens.operators.encoding import design_matrix, one_hot, sanitize
from tablelens.operators.profile import level_list
from tablelens.operators.relate import null_safe_join
from tablelens.operators.glm import fit_logistic, fit_logit_glm, normal_p, odds_ratios, probability, score_rows
from tablelens.operators.selection import forward_select, numeric_design
from tablelens.plans.tables import distinct_campaigns, prepared_campaigns
from tablelens.session import remembered, written_once

SEED = 42
CLASSES = ["failed", "successful"]
TREE_NUMERIC = ["backers", "usd_pledged_real", "usd_goal_real", "duration"]
TREE_FACTORS = ["main_category", "currency", "country"]
Z_975 = 1.959964


def success():
    """1 for a successful campaign, 0 otherwise."""
    return (F.col("state") == "successful").cast("int")


# ------------------------------------------------------------------ trees on 800 campaigns


def _split_800(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared campaigns with the 800-row train/test split, written once."""
    return written_once(spark, "campaign_split_800", data_dir,
                        lambda: sampling.split_count(prepared_campaigns(spark, data_dir), "id", 800, SEED))


def _train_800(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 800 training rows as a table of their own with one partition, so that a fit doesn't
    start a task for every partition of all campaigns."""
    return written_once(spark, "campaign_train_800", data_dir,
                        lambda: _split_800(spark, data_dir).where(F.col("split") == "train").repartition(1))


def _tree_frame(spark: SparkSession, data_dir: str, train_only: bool = False) -> tuple[DataFrame, list[str]]:
    """Split campaigns, or only the training rows, with indicator columns for the training levels
    (first dropped)."""
    train = _train_800(spark, data_dir)
    lv = remembered(spark, "campaign_tree_levels", data_dir, lambda: {c: level_list(train, c) for c in TREE_FACTORS})
    frame = train if train_only else _split_800(spark, data_dir)
    names = list(TREE_NUMERIC)
    for c in TREE_FACTORS:
        frame = one_hot(frame, c, lv[c])
        names += [sanitize(f"{c}_{x}") for x in lv[c][1:]]
    return frame, names


def _fit(spark: SparkSession, data_dir: str, depth: int | None, impurity: str = "gini") -> trees.FittedTree:
    def build():
        train, names = _tree_frame(spark, data_dir, train_only=True)
        return trees.fit_tree(train, "state", names, CLASSES, depth, impurity)

    return remembered(spark, f"campaign_tree_{depth}_{impurity}", data_dir, build)


def campaign_tree_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test error and leaf count of Gini trees of depth 8 and 4."""
    frame, names = _tree_frame(spark, data_dir)
    parts = []
    for depth in (8, 4):
        tree = _fit(spark, data_dir, depth)
        routed = trees.route(tree, frame, "state", names)
        wrong = (F.col("pred") != F.col("y")).cast("double")
        parts.append(routed.groupBy().agg(
            F.lit(depth).alias("max_depth"),
            F.avg(F.when(F.col("split") == "train", wrong)).alias("train_error"),
            F.avg(F.when(F.col("split") == "test", wrong)).alias("test_error"),
            F.lit(len(tree.leaves())).alias("leaves"),
        ))
    return parts[0].unionByName(parts[1])


def campaign_tree_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrices of the depth-8 and depth-4 Gini trees on the test campaigns: one
    row per (depth, actual state, predicted state) with its count, zero cells kept.  Both
    trees score the test rows in the same pass and one aggregate counts every cell."""
    frame, names = _tree_frame(spark, data_dir)
    test = frame.where(F.col("split") == "test")
    depths = (8, 4)
    for depth in depths:
        routed = trees.route(_fit(spark, data_dir, depth), test, "state", names)
        test = routed.withColumnRenamed("pred", f"__pred{depth}").drop("leaf")
    cells = [(d, a, p) for d in depths for a in range(len(CLASSES)) for p in range(len(CLASSES))]
    counts = test.agg(*[F.count_if((F.col("y") == a) & (F.col(f"__pred{d}") == p)).alias(f"c{i}")
                        for i, (d, a, p) in enumerate(cells)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(d).alias("max_depth"), F.lit(CLASSES[a]).alias("actual"), F.lit(CLASSES[p]).alias("predicted"),
                 F.col(f"c{i}").alias("campaigns"))
        for i, (d, a, p) in enumerate(cells)
    ])))


def campaign_tree_leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per leaf of the depth-4 tree: rule, predicted class, test rows by true state."""
    return _leaf_rules(spark, data_dir, 4)


def campaign_deep_tree_leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per leaf of the depth-8 tree: rule, predicted class, test rows by true state."""
    return _leaf_rules(spark, data_dir, 8)


def _leaf_rules(spark: SparkSession, data_dir: str, depth: int) -> DataFrame:
    frame, names = _tree_frame(spark, data_dir)
    tree = _fit(spark, data_dir, depth)
    leaves = spark.createDataFrame([(pos, rule, pred) for pos, _, rule, pred, _, _ in trees.leaf_table(tree)],
                                   "leaf int, rule string, prediction string")
    routed = trees.route(tree, frame.where(F.col("split") == "test"), "state", names)
    counts = routed.groupBy("leaf").agg(F.count_if(F.col("y") == 0).alias("failed"), F.count_if(F.col("y") == 1).alias("successful"))
    out = leaves.join(counts, "leaf", "left")
    return out.select("leaf", "rule", "prediction", F.coalesce("failed", F.lit(0)).alias("failed"),
                      F.coalesce("successful", F.lit(0)).alias("successful"))


def campaign_tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf count, depth and non-zero feature importances of the depth-8 and depth-4 trees."""
    parts = [trees.tree_summary(spark, _fit(spark, data_dir, depth)).select(F.lit(depth).alias("max_depth"), "*")
             for depth in (8, 4)]
    return parts[0].unionByName(parts[1])


def _fold_accuracies(spark: SparkSession, data_dir: str, depths: list[int], fit_depth: int) -> list[dict]:
    """For each of five stratified folds of the 800 training rows: accuracy of trees of each
    depth in ``depths`` on the fitting folds and on the held-out fold.  One tree of depth
    ``fit_depth`` per fold; shallower trees are its cuts."""

    def build():
        train, names = _tree_frame(spark, data_dir, train_only=True)
        train = sampling.stratified_folds(train, "id", "state", 5)
        train = train.cache()

        def one(fold: int) -> dict:
            tree = trees.fit_tree(train.where(F.col("fold") != fold), "state", names, CLASSES, fit_depth)
            cuts = spark.createDataFrame(trees.truncated_predictions(tree, depths), "leaf int, max_depth int, cut_pred int")
            routed = trees.route(tree, train, "state", names).join(cuts, "leaf")
            correct = (F.col("cut_pred") == F.col("y")).cast("double")
            acc = routed.groupBy("max_depth").agg(
                F.avg(F.when(F.col("fold") != fold, correct)).alias("train_acc"),
                F.avg(F.when(F.col("fold") == fold, correct)).alias("valid_acc"),
            ).collect()
            return {"fold": fold, "acc": {r["max_depth"]: (r["train_acc"], r["valid_acc"]) for r in acc}}

        try:
            with ThreadPoolExecutor(max_workers=5) as pool:
                return list(pool.map(one, range(5)))
        finally:
            train.unpersist()

    return remembered(spark, f"campaign_cv_{fit_depth}_{'_'.join(map(str, depths))}", data_dir, build)


def campaign_tree_cv_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold accuracies of depth-3 and depth-4 trees on the 800 training campaigns and a
    two-sided paired t-test of their difference."""
    return _depth_ttest(spark, data_dir, 3)


def campaign_depth5_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold accuracies of depth-4 and depth-5 trees on the 800 training campaigns and a
    two-sided paired t-test of whether the extra level helps."""
    return _depth_ttest(spark, data_dir, 4)


def _depth_ttest(spark: SparkSession, data_dir: str, depth: int) -> DataFrame:
    """Fold accuracies of trees of ``depth`` and one level more, with their paired t-test."""
    a, b = f"acc_depth{depth}", f"acc_depth{depth + 1}"
    folds = _fold_accuracies(spark, data_dir, [depth, depth + 1], depth + 1)
    table = spark.createDataFrame([(f["fold"], f["acc"][depth][1], f["acc"][depth + 1][1]) for f in folds],
                                  f"fold int, {a} double, {b} double")
    test = diagnostics.paired_t_test(table, a, b).select(F.struct("t", "p")).scalar()
    return table.withColumns({"t": test["t"], "p": test["p"]})


def campaign_validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation over five folds of training and validation accuracy of
    Gini trees of depth 1 to 14."""
    depths = list(range(1, 15))
    folds = _fold_accuracies(spark, data_dir, depths, 14)
    rows = []
    for d in depths:
        tr = np.array([f["acc"][d][0] for f in folds], dtype=float)
        va = np.array([f["acc"][d][1] for f in folds], dtype=float)
        rows.append((d, float(tr.mean()), float(tr.std()), float(va.mean()), float(va.std())))
    return spark.createDataFrame(rows, "max_depth int, train_mean double, train_std double, valid_mean double, valid_std double")


def campaign_holdout_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of trees over depth {unlimited, 2..8} x impurity {gini, entropy}; per
    impurity one unlimited tree is fitted and the depth-limited trees are its cuts."""
    frame, names = _tree_frame(spark, data_dir)
    depths: list[int | None] = [None, 2, 3, 4, 5, 6, 7, 8]
    parts = []
    for impurity in ("gini", "entropy"):
        tree = _fit(spark, data_dir, None, impurity)
        cuts = spark.createDataFrame(trees.truncated_predictions(tree, depths), "leaf int, max_depth int, cut_pred int")
        routed = trees.route(tree, frame.where(F.col("split") == "test"), "state", names)
        # Rows are counted by leaf and class before they meet the cuts.
        joined = routed.groupBy("leaf", "y").agg(F.count(F.lit(1)).alias("n")).join(cuts, "leaf")
        right = F.sum(F.when(F.col("cut_pred") == F.col("y"), F.col("n")).otherwise(0))
        acc = joined.groupBy("max_depth").agg((right / F.sum("n")).alias("test_accuracy"))
        grid = spark.createDataFrame([(d, impurity) for d in depths], "max_depth int, impurity string")
        parts.append(null_safe_join(grid, acc, ["max_depth"], "left"))
    return parts[0].unionByName(parts[1])


# ------------------------------------------------------------------ L2 logistic model, 70:30


def _logistic_scored(spark: SparkSession, data_dir: str):
    """The L2 logistic model fitted on the 70 percent training split, and every prepared
    campaign with its split, y (1 = successful) and fitted probability p."""
    prepared = prepared_campaigns(spark, data_dir)
    levels = remembered(spark, "campaign_category_levels", data_dir, lambda: level_list(prepared, "main_category"))
    design = design_matrix([("backers",), ("usd_pledged_real",), ("main_category",)], {"main_category": levels}, prefixed=True)
    split = sampling.split_fraction(prepared, "id", 0.3, SEED)

    def fit():
        return fit_logistic(split.where(F.col("split") == "train"), success(), design, C=1.0)

    model = remembered(spark, "campaign_logistic_fit", data_dir, fit)
    return design, model, split.withColumns({"y": success(), "p": probability(design, model.estimates)})


def _logistic(spark: SparkSession, data_dir: str):
    design, model, scored = _logistic_scored(spark, data_dir)
    return design, model, scored.where(F.col("split") == "test")


def campaign_logistic_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and odds ratios of the L2-penalised logistic model of success on
    backers, pledged dollars and main category (70 percent training rows)."""
    _, model, _ = _logistic(spark, data_dir)
    return odds_ratios(spark, model.terms, model.estimates)


def campaign_logistic_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy and error rates on the test rows at cutoffs 0.5 (strict)
    and 0.3 (inclusive)."""
    _, _, test = _logistic(spark, data_dir)
    counts = evaluate.threshold_counts(test, "y", "p", [(0.5, False), (0.3, True)])
    return evaluate.error_rates(counts).select("cutoff", "inclusive", "tn", "fp", "fn", "tp", "accuracy", "fpr", "fnr")


def campaign_logistic_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve at every distinct test probability and its area."""
    _, _, test = _logistic(spark, data_dir)
    return evaluate.roc_curve(test, "y", "p")


def campaign_logistic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support on the test rows at cutoff 0.5."""
    _, _, test = _logistic(spark, data_dir)
    report = evaluate.classification_report(test.withColumn("pred", evaluate.apply_threshold("p", 0.5)), "y", "pred")
    return report.select("label", "precision", "recall", "f1", "support")


def campaign_logistic_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the campaign logistic model at cutoff 0.5 on its training and its test
    rows, to compare fit and generalisation: one row per split with its rows."""
    _, _, scored = _logistic_scored(spark, data_dir)
    hit = (evaluate.apply_threshold("p", 0.5) == F.col("y")).cast("double")
    return scored.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.avg(hit).alias("accuracy"))


def campaign_logistic_report_low_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support on the test rows when a probability of
    0.3 or more already counts as success (the lowered cutoff that trades precision for
    recall)."""
    _, _, test = _logistic(spark, data_dir)
    pred = evaluate.apply_threshold("p", 0.3, inclusive=True)
    report = evaluate.classification_report(test.withColumn("pred", pred), "y", "pred")
    return report.select("label", "precision", "recall", "f1", "support")


# ------------------------------------------------------------------ US campaigns

US_NUMERIC = ["backers", "usd_pledged_real"]


def _us_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """US prepared campaigns with the 80:20 split, 'Film & Video' renamed and y = success."""
    us = prepared_campaigns(spark, data_dir).where(F.col("country") == "US")
    us = us.withColumn("main_category", replace_values("main_category", {"Film & Video": "Film_and_Video"}))
    return sampling.split_fraction(us, "id", 0.2, SEED).withColumn("y", success())


def _us_design(spark: SparkSession, data_dir: str):
    rows = _us_rows(spark, data_dir)
    levels = remembered(spark, "us_category_levels", data_dir, lambda: level_list(rows, "main_category"))
    return design_matrix([("backers",), ("usd_pledged_real",), ("main_category",)], {"main_category": levels}, prefixed=True)


def _us_fit(spark: SparkSession, data_dir: str):
    """Unpenalised logistic fit on the US training rows.  Design columns that are all zero in
    the training rows cannot be estimated; they are left out and reported as null."""

    def build():
        rows = _us_rows(spark, data_dir).where(F.col("split") == "train")
        design = _us_design(spark, data_dir)
        sums = rows.agg(*[F.sum(F.abs(c)).alias(f"s{i}") for i, (_, c) in enumerate(design.columns)]).first()
        keep = [i for i in range(len(design.columns)) if (sums[f"s{i}"] or 0) > 0]
        reduced = type(design)(columns=[design.columns[i] for i in keep], term_of=design.term_of)
        fit = fit_logit_glm(rows, F.col("y"), reduced)
        est = {t: (b, se) for t, b, se in zip(fit.terms, fit.estimates, fit.std_errors)}
        return design, reduced, fit, est

    return remembered(spark, "us_logit_fit", data_dir, build)


def us_logit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of the unpenalised US logistic model: estimate, standard error, z,
    two-sided p and 95 percent interval."""
    design, _, _, est = _us_fit(spark, data_dir)
    rows = []
    for term in design.names:
        if term in est:
            b, se = est[term]
            z = b / se if se else float("nan")
            rows.append((term, b, se, z, normal_p(z), b - Z_975 * se, b + Z_975 * se))
        else:
            rows.append((term, None, None, None, None, None, None))
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z double, p double, ci_low double, ci_high double")


def us_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncentred variance inflation of each design column (no intercept) on the US training rows."""
    design = _us_design(spark, data_dir)
    rows = _us_rows(spark, data_dir).where(F.col("split") == "train")
    cols = design.columns[1:]
    staged = rows.select(*[c.alias(f"__v{i}") for i, (_, c) in enumerate(cols)])
    values = diagnostics.vif_values(diagnostics.gram_matrix(staged, [f"__v{i}" for i in range(len(cols))]))
    return spark.createDataFrame([(n, v) for (n, _), v in zip(cols, values)], "feature string, vif double")


def us_logit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and per-class precision, recall and F1 of the US model on both splits."""
    _, reduced, fit, _ = _us_fit(spark, data_dir)
    scored = _us_rows(spark, data_dir).withColumn("pred", evaluate.apply_threshold(probability(reduced, fit.estimates), 0.5))
    report = evaluate.classification_report(scored, "y", "pred", by=["split"])
    return report.select("split", "label", "precision", "recall", "f1", "support", "accuracy")


def us_logit_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrices of the unpenalised US model at cutoff 0.5 on the training and the
    test rows: one row per (split, actual, predicted) with its count, zero cells kept."""
    _, reduced, fit, _ = _us_fit(spark, data_dir)
    scored = _us_rows(spark, data_dir).withColumn("pred", evaluate.apply_threshold(probability(reduced, fit.estimates), 0.5))
    cells = [(a, p) for a in (0, 1) for p in (0, 1)]
    counts = scored.groupBy("split").agg(*[F.count_if((F.col("y") == a) & (F.col("pred") == p)).alias(f"c{a}{p}")
                                           for a, p in cells])
    return counts.select("split", F.inline(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").alias("campaigns"))
        for a, p in cells
    ])))


US_SELECTION_NUMERIC = ["backers", "usd_pledged_real", "usd_goal_real", "duration"]


def _us_indicator_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """US rows (both splits) with main-category indicators, and the selection candidates."""
    levels = remembered(spark, "us_category_levels", data_dir, lambda: level_list(_us_rows(spark, data_dir), "main_category"))
    rows = one_hot(_us_rows(spark, data_dir), "main_category", levels)
    return rows, US_SELECTION_NUMERIC + [sanitize(f"main_category_{x}") for x in levels[1:]]


def _us_selection(spark: SparkSession, data_dir: str) -> tuple[list, int | None]:
    """The forward-selection path on the 5 percent sample and the step of the best subset."""

    def build():
        rows, candidates = _us_indicator_rows(spark, data_dir)
        sample = sampling.sample_fraction(rows.where(F.col("split") == "train"), "id", 0.05, SEED)
        sample = written_once(spark, "us_selection_sample", data_dir,
                              lambda: sampling.stratified_folds(sample, "id", "y", 3).select("id", "y", "fold", *candidates))
        path = forward_select(sample, "y", candidates, "fold")
        best = max(path, key=lambda s: (s.accuracy, -s.step)).step if path else None
        return path, best

    return remembered(spark, "us_selection_path", data_dir, build)


def us_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward selection of features for an L2 logistic model of US campaign success by
    three-fold stratified accuracy on a 5 percent sample of the US training rows.  One row
    per step: the feature added, the features so far, mean accuracy, and whether this is the
    best subset (highest accuracy, fewest features on ties)."""
    path, best = _us_selection(spark, data_dir)
    out = [(s.step, s.added, ", ".join(s.features), s.accuracy, s.step == best) for s in path]
    return spark.createDataFrame(out, "step int, added string, features string, cv_accuracy double, best boolean")


def us_selected_logistic_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on the US training and test rows of an L2 logistic model (C = 1) refitted on
    all US training rows with the best feature subset that forward selection chose on the
    sample.  One row per split: rows, correct predictions at cutoff 0.5, accuracy, and the
    features used."""
    path, best = _us_selection(spark, data_dir)
    features = next((s.features for s in path if s.step == best), [])
    rows, _ = _us_indicator_rows(spark, data_dir)
    design = numeric_design(features)

    def fit():
        return fit_logistic(rows.where(F.col("split") == "train"), F.col("y"), design, C=1.0)

    model = remembered(spark, f"us_selected_logistic_{'_'.join(features)}", data_dir, fit)
    hit = (evaluate.apply_threshold(probability(design, model.estimates), 0.5) == F.col("y")).cast("int")
    out = rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sum(hit).alias("correct"))
    return out.select("split", "rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy"),
                      F.lit(", ".join(features)).alias("features"))


def us_selected_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncentred variance inflation of each feature that forward selection chose for the US
    campaign model, on the US training rows."""
    path, best = _us_selection(spark, data_dir)
    features = next((s.features for s in path if s.step == best), [])
    rows, _ = _us_indicator_rows(spark, data_dir)
    return diagnostics.vif(rows.where(F.col("split") == "train"), features)


# ------------------------------------------------------------------ campaigns that still run


def live_campaign_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of success of every campaign that still runs, from a model of all finished ones
    that uses only what is known at launch: duration, goal and main category.  A category that no
    finished campaign has gets the baseline's probability, and a null duration gets none."""
    finished = prepared_campaigns(spark, data_dir)
    goal = F.log10(1 + F.col("usd_goal_real"))
    levels = level_list(finished, "main_category")
    design = design_matrix([("duration",), ("log_goal",), ("main_category",)], {"main_category": levels})

    def fit():
        return fit_logistic(finished.withColumn("log_goal", goal), success(), design)

    model = remembered(spark, "launch_model", data_dir, fit)
    live = distinct_campaigns(spark, data_dir).where("state = 'live'").select(
        "id", "main_category", goal.alias("log_goal"), days_between("launched", "deadline").alias("duration"))
    return score_rows(live, design, model.estimates, 0.5, CLASSES).select("id", "main_category", "probability", "predicted")
