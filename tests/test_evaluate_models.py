"""Evaluation against brute force, and model fits against NumPy solutions of the same objective."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.operators import diagnostics, trees
from tablelens.operators.encoding import crossed, design_matrix
from tablelens.operators.glm import fit_logistic, fit_logit_glm, information_matrix


def brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    total = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def numpy_l2_logistic(X, y, C=1.0):
    b = np.zeros(X.shape[1])
    pen = np.eye(X.shape[1]) / C
    pen[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ b))
        g = X.T @ (p - y) + pen @ b
        H = X.T @ (X * (p * (1 - p))[:, None]) + pen
        b = b - np.linalg.solve(H, g)
    return b


def objective(X, y, b, C=1.0):
    eta = X @ b
    return np.sum(np.logaddexp(0, eta) - y * eta) + 0.5 * np.sum(b[1:] ** 2) / C


def test_l2_logistic_reaches_numpy_optimum(spark):
    rng = np.random.default_rng(5)
    n = 400
    x1 = rng.normal(size=n) * 100
    x2 = rng.integers(0, 2, size=n).astype(float)
    y = (rng.random(n) < 1 / (1 + np.exp(-(0.01 * x1 + 0.8 * x2 - 0.3)))).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)], "x1 double, x2 double, y double")
    design = design_matrix([("x1",), ("x2",)], {})
    fit = fit_logistic(df, F.col("y"), design, C=1.0)
    X = np.column_stack([np.ones(n), x1, x2])
    best = numpy_l2_logistic(X, y)
    assert objective(X, y, np.array(fit.estimates)) <= objective(X, y, best) * (1 + 1e-6)


def test_glm_matches_numpy_irls_and_saturated_form(spark):
    rng = np.random.default_rng(9)
    n = 600
    g = rng.choice(["a", "b", "c"], size=n)
    x = rng.normal(size=n)
    eta = -0.2 + 0.5 * (g == "b") - 0.7 * (g == "c") + 0.4 * x
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(float)
    df = spark.createDataFrame([(str(a), float(b), float(c)) for a, b, c in zip(g, x, y)], "g string, x double, y double")
    design = design_matrix(crossed("g", "x"), {"g": ["a", "b", "c"]})
    fit = fit_logit_glm(df, F.col("y"), design)
    X = np.column_stack([np.ones(n), g == "b", g == "c", x, (g == "b") * x, (g == "c") * x]).astype(float)
    b = np.zeros(X.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ b))
        b = b + np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]), X.T @ (y - p))
    assert design.names == ["intercept", "b", "c", "x", "b:x", "c:x"]
    assert np.allclose(fit.estimates, b, atol=1e-6)
    p = 1 / (1 + np.exp(-X @ b))
    cov = np.linalg.inv(X.T @ (X * (p * (1 - p))[:, None]))
    assert np.allclose(fit.std_errors, np.sqrt(np.diag(cov)), rtol=1e-4)
    info = information_matrix(df, design, fit.estimates)
    assert np.allclose(np.linalg.inv(info), cov, rtol=1e-4, atol=1e-8)
    dev = -2 * np.sum(y * np.log(p) + (1 - y) * np.log(1 - p))
    assert fit.deviance == pytest.approx(dev, rel=1e-8)

    saturated = fit_logit_glm(df, F.col("y"), design_matrix([("g",)], {"g": ["a", "b", "c"]}))
    rates = {lv: y[g == lv].mean() for lv in "abc"}
    logit = {lv: np.log(r / (1 - r)) for lv, r in rates.items()}
    assert saturated.estimates[0] == pytest.approx(logit["a"], abs=1e-8)
    assert saturated.estimates[1] == pytest.approx(logit["b"] - logit["a"], abs=1e-8)
    k = {lv: (y[g == lv].sum(), (1 - y[g == lv]).sum()) for lv in "abc"}
    assert saturated.std_errors[0] == pytest.approx(np.sqrt(1 / k["a"][0] + 1 / k["a"][1]), rel=1e-6)


def test_vif_and_gvif(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (3.0, 4.0), (4.0, 3.0)], "x double, y double")
    assert [r["vif"] for r in diagnostics.vif(df, ["x", "y"]).collect()] == pytest.approx([7.758621] * 2, abs=1e-6)
    assert [r["vif"] for r in diagnostics.vif(df, ["x", "y"], centered=True).collect()] == pytest.approx([1.5625] * 2)
    zero = spark.createDataFrame([(1.0, 0.0), (2.0, 0.0)], "x double, z double")
    assert [r["vif"] for r in diagnostics.vif(zero, ["x", "z"]).collect()] == [None, None]
    cov = np.array([[2.0, 0.3, 0.1], [0.3, 1.0, 0.2], [0.1, 0.2, 1.5]])
    g = diagnostics.gvif_values(cov, [[0], [1, 2]])
    r = cov / np.sqrt(np.outer(np.diag(cov), np.diag(cov)))
    assert g[0][0] == pytest.approx(np.linalg.inv(r)[0, 0], rel=1e-9)
    assert g[1][1] == 2


def test_paired_t_test(spark):
    df = spark.createDataFrame([(float(d), 0.0) for d in (1, 2, 3, 4, 5)], "a double, b double")
    r = diagnostics.paired_t_test(df, "a", "b").first()
    assert r["t"] == pytest.approx(4.242641, abs=1e-6) and r["p"] == pytest.approx(0.013236, abs=1e-6)
    assert r["significant"] is True
    assert diagnostics.paired_t_test(df, "a", "b", alpha=0.01).first()["significant"] is False
    flat = spark.createDataFrame([(1.0, 0.0)] * 3, "a double, b double")
    out = diagnostics.paired_t_test(flat, "a", "b").first()
    assert out["t"] is None and out["significant"] is None
    grouped = spark.createDataFrame([("x", float(d), 0.0) for d in (1, 2, 3, 4, 5)] + [("y", 1.0, 0.0)] * 3,
                                    "g string, a double, b double")
    by_group = {r["g"]: r for r in diagnostics.paired_t_test(grouped, "a", "b", by=["g"]).collect()}
    assert by_group["x"]["t"] == pytest.approx(4.242641, abs=1e-6) and by_group["y"]["t"] is None


def test_pseudo_r2_from_deviances(spark):
    df = spark.createDataFrame([(1.0, 0.8), (0.0, 0.3), (1.0, 0.6), (0.0, 0.1)], "y double, p double")
    r = diagnostics.pseudo_r2(df, F.col("y"), F.col("p")).first()
    llh = np.log(0.8) + np.log(0.7) + np.log(0.6) + np.log(0.9)
    assert r["llh"] == pytest.approx(llh) and r["llh_null"] == pytest.approx(4 * np.log(0.5))
    assert r["mcfadden"] == pytest.approx(1 - llh / (4 * np.log(0.5)))


def test_tree_truncation_equals_direct_fit_and_pruning(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(600):
        a, b = float(rng.normal()), float(rng.normal())
        label = "yes" if (a > 0.3) ^ (b > -0.5 and rng.random() < 0.8) else "no"
        rows.append((i, a, b, label))
    df = spark.createDataFrame(rows, "id bigint, a double, b double, label string")
    deep = trees.fit_tree(df, "label", ["a", "b"], ["no", "yes"], 6)
    cuts = dict(((leaf, d), p) for leaf, d, p in trees.truncated_predictions(deep, [2]))
    routed = trees.route(deep, df, "label", ["a", "b"]).select("id", "leaf")
    via_cut = {r["id"]: cuts[(r["leaf"], 2)] for r in routed.collect()}
    shallow = trees.fit_tree(df, "label", ["a", "b"], ["no", "yes"], 2)
    direct = {r["id"]: r["pred"] for r in trees.route(shallow, df, "label", ["a", "b"]).collect()}
    assert via_cut == direct
    rules = trees.leaf_table(deep)
    assert len(rules) == len(deep.leaves()) <= 2 ** 6
    steps = trees.prune_sequence(deep, min_split=20)
    leaves = [s.nsplit for s in steps]
    assert leaves == sorted(leaves, reverse=True) and leaves[-1] == 0
    assert [s.rel_error for s in steps] == sorted(s.rel_error for s in steps)
    assert trees.pruned_at(steps, 0.5).nsplit <= trees.pruned_at(steps, 0.01).nsplit


def _walk(tree, values: dict, collapsed) -> int:
    """Node id of the pruned-tree leaf that a row reaches, by walking the node table."""
    node = tree.nodes[0]
    while not node.is_leaf and node.id not in collapsed:
        name = tree.features[node.feature]
        if node.threshold is not None:
            go_left = values[name] <= node.threshold
        else:
            levels = tree.categorical[node.feature]
            value = values[name]
            index = levels.index(value) if value in levels else len(levels)
            go_left = float(index) in {float(c) for c in node.categories}
        node = tree.nodes[node.left if go_left else node.right]
    return node.id


def test_pruned_leaves_match_a_walk_of_the_nodes(spark):
    rng = np.random.default_rng(7)
    colours = ["blue", "green", "red"]
    rows = []
    for i in range(800):
        a = float(rng.normal())
        colour = colours[int(rng.integers(0, 3))]
        label = "yes" if (a > 0.2) == (colour != "red") or rng.random() < 0.15 else "no"
        rows.append((i, a, colour, label))
    # Odd rows: a level the tree never saw and a missing level.
    rows += [(900, 0.5, "violet", "yes"), (901, -0.5, None, "no")]
    df = spark.createDataFrame(rows, "id bigint, a double, colour string, label string")
    cats = {"colour": colours}
    tree = trees.fit_tree(df, "label", ["a"], ["no", "yes"], 6, "gini", cats, min_instances=5)
    collapsed = trees.pruned_at(trees.prune_sequence(tree, 20), 0.02).collapsed
    leaf_of = dict(trees.pruned_leaf_of(tree, collapsed))
    routed = {r["id"]: leaf_of[r["leaf"]] for r in trees.route(tree, df, "label", ["a"], cats).collect()}
    walked = {i: _walk(tree, {"a": a, "colour": c}, collapsed) for i, a, c, _ in rows}
    assert routed == walked
    table = trees.pruned_leaf_table(tree, collapsed)
    assert sorted(n for n, _, _, _ in table) == sorted(set(leaf_of.values()))
    assert all(p in ("no", "yes") and rule for _, rule, p, _ in table)


def test_score_rows_classes_and_nulls(spark):
    from tablelens.operators.glm import score_rows
    from tablelens.operators.selection import numeric_design

    df = spark.createDataFrame([(1, 2.0), (2, -2.0), (3, None)], "id int, x double")
    out = {r["id"]: r for r in score_rows(df, numeric_design(["x"]), [0.0, 1.0], 0.5, ("no", "yes")).collect()}
    assert out[1]["probability"] == pytest.approx(1 / (1 + math.exp(-2.0))) and out[1]["predicted"] == "yes"
    assert out[2]["predicted"] == "no" and out[3]["predicted"] is None and out[3]["probability"] is None


def test_fold_trees_match_direct_fits(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        a = float(rng.normal())
        rows.append((i, a, "yes" if a + 0.5 * rng.normal() > 0 else "no", i % 2))
    df = spark.createDataFrame(rows, "id bigint, a double, label string, fold int")
    folds = trees.fold_trees(df, "label", ["a"], ["no", "yes"], "fold", [0, 1], max_depth=4, min_bucket=5)
    cv = {r["fold"]: r for r in trees.pruned_cv_accuracy(spark, folds).collect()}
    for f in (0, 1):
        direct = trees.fit_pruned_tree(df.where(F.col("fold") != f), "label", ["a"], ["no", "yes"], max_depth=4, min_bucket=5)
        preds = dict(trees.collapsed_predictions(direct.tree, direct.collapsed))
        routed = trees.route(direct.tree, df.where(F.col("fold") == f), "label", ["a"]).collect()
        acc = sum(preds[r["leaf"]] == r["y"] for r in routed) / len(routed)
        assert cv[f]["rows"] == len(routed) and cv[f]["accuracy"] == pytest.approx(acc)
    table = trees.complexity_table(spark, folds).collect()
    assert {r["fold"] for r in table} == {0, 1} and all(r["rel_error"] <= 1.0 + 1e-12 for r in table)
    summary = trees.tree_summary(spark, folds[0].pruned.tree).collect()
    assert summary and sum(r["importance"] for r in summary) == pytest.approx(1.0)


def _tree_data(spark):
    from pyspark.ml.feature import VectorAssembler

    rng = np.random.default_rng(11)
    rows = []
    for i in range(300):
        a, b = float(rng.normal()), float(rng.normal())
        rows.append((i, a, b, 1.0 if a + 0.7 * b + 0.4 * rng.normal() > 0 else 0.0, i % 3))
    df = spark.createDataFrame(rows, "id bigint, a double, b double, label double, fold int")
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)


def test_cross_validate_matches_manual_folds(spark):
    from pyspark.ml.classification import DecisionTreeClassifier

    from tablelens.operators.selection import cross_validate

    df = _tree_data(spark)
    est = DecisionTreeClassifier(maxDepth=3, seed=1)
    got = {r["fold"]: r for r in cross_validate(df, est, "fold").collect()}
    accs = []
    for f in range(3):
        pred = est.fit(df.where(F.col("fold") != f)).transform(df.where(F.col("fold") == f)).collect()
        accs.append(sum(r["label"] == r["prediction"] for r in pred) / len(pred))
        assert got[f]["accuracy"] == pytest.approx(accs[-1]) and got[f]["rows"] == len(pred)
    assert got[0]["mean_accuracy"] == pytest.approx(sum(accs) / 3)


def test_validation_curve_and_holdout_grid_match_direct_fits(spark):
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.tuning import ParamGridBuilder

    from tablelens.operators.selection import holdout_grid, validation_curve

    df = _tree_data(spark)
    est = DecisionTreeClassifier(seed=1)
    curve = {r["value"]: r for r in validation_curve(df, est, est.maxDepth, [1, 3], "fold").collect()}
    for depth in (1, 3):
        train, valid = [], []
        for f in range(3):
            pred = est.copy({est.maxDepth: depth}).fit(df.where(F.col("fold") != f)).transform(df).collect()
            train.append(np.mean([r["label"] == r["prediction"] for r in pred if r["fold"] != f]))
            valid.append(np.mean([r["label"] == r["prediction"] for r in pred if r["fold"] == f]))
        assert curve[depth]["train_mean"] == pytest.approx(np.mean(train))
        assert curve[depth]["valid_std"] == pytest.approx(np.std(valid))
    grid = ParamGridBuilder().addGrid(est.maxDepth, [2, 4]).addGrid(est.impurity, ["gini", "entropy"]).build()
    train, test = df.where(F.col("fold") != 0), df.where(F.col("fold") == 0)
    out = holdout_grid(train, test, est, grid).orderBy("grid_index").collect()
    assert len(out) == 4
    for r, params in zip(out, grid):
        pred = est.copy(params).fit(train).transform(test).collect()
        assert r["test_accuracy"] == pytest.approx(np.mean([p["label"] == p["prediction"] for p in pred]))
        assert "maxDepth=" in r["params"] and "impurity=" in r["params"]


def test_pruned_importances_equal_mllib_when_nothing_is_pruned(spark):
    df = _tree_data(spark).drop("features").withColumn("label", F.when(F.col("label") == 1.0, "yes").otherwise("no"))
    tree = trees.fit_tree(df, "label", ["a", "b"], ["no", "yes"], 5)
    mine = dict(trees.pruned_importances(tree))
    imp = tree.model.featureImportances
    theirs = {tree.features[int(i)]: float(v) for i, v in zip(imp.indices, imp.values) if v > 0}
    assert mine.keys() == theirs.keys()
    for k in mine:
        assert mine[k] == pytest.approx(theirs[k], rel=1e-9)
    root_only = trees.pruned_importances(tree, frozenset({0}))
    assert root_only == []


def test_tree_does_not_depend_on_the_input_layout(spark):
    rng = np.random.default_rng(5)
    # More rows than MLlib's 10,000-row split-candidate sample, so candidates are sampled.
    rows = [(float(rng.normal()), float(rng.normal()), "yes" if rng.random() < 0.5 else "no") for _ in range(12000)]
    df = spark.createDataFrame(rows, "a double, b double, label string")
    one = trees.fit_tree(df.repartition(3), "label", ["a", "b"], ["no", "yes"], 4, max_bins=16)
    other = trees.fit_tree(df.repartition(7).orderBy(F.rand(9)), "label", ["a", "b"], ["no", "yes"], 4, max_bins=16)
    assert trees.leaf_table(one) == trees.leaf_table(other)


def test_depth_one_tree_takes_the_best_gini_split(spark):
    rng = np.random.default_rng(21)
    xs = [float(rng.integers(0, 25)) for _ in range(300)]
    ys = ["yes" if (x > 11 and rng.random() < 0.8) or (x <= 11 and rng.random() < 0.25) else "no" for x in xs]
    df = spark.createDataFrame(list(zip(xs, ys)), "x double, label string")
    tree = trees.fit_tree(df, "label", ["x"], ["no", "yes"], 1, max_bins=64)

    def gini(labels):
        n = len(labels)
        return 1 - sum((labels.count(c) / n) ** 2 for c in ("no", "yes")) if n else 0.0

    def gain(t):
        left = [y for x, y in zip(xs, ys) if x <= t]
        right = [y for x, y in zip(xs, ys) if x > t]
        return len(ys) * gini(ys) - len(left) * gini(left) - len(right) * gini(right)

    values = sorted(set(xs))
    best = max(gain((a + b) / 2) for a, b in zip(values, values[1:]))
    root = tree.nodes[0]
    assert not root.is_leaf and gain(root.threshold) == pytest.approx(best, rel=1e-9)


def test_likelihood_ratio_figures_of_published_deviances(spark):
    r = diagnostics.null_deviance_test(spark, 888015, 847441, 12).first()
    assert r["chi_square"] == pytest.approx(40574) and 0 <= r["p"] < 1e-100
    # McFadden's R-squared is 1 - llh / llh_null = 1 - deviance / null deviance for 0/1 responses.
    assert 1 - r["residual_deviance"] / r["null_deviance"] == pytest.approx(0.045691, abs=1e-6)
