"""Trees that grow only where pruning can keep a split, against full growth and separate fits."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tablelens.operators import pruned_trees, trees

COLOURS = ["blue", "green", "red"]


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(1500):
        a, b, colour = float(rng.normal()), float(rng.integers(0, 9)), COLOURS[rng.integers(0, 3)]
        likely = (a > 0.2) == (colour != "red") and b < 7
        rows.append((a, b, colour, "yes" if rng.random() < (0.85 if likely else 0.2) else "no",
                     int(rng.integers(0, 2)), int(rng.integers(0, 3))))
    # Missing and unknown values, and a row without a label.
    rows += [(None, 1.0, "red", "yes", 0, 1), (math.nan, None, None, "no", 1, 2), (0.1, 2.0, "violet", "no", 0, 0), (1.0, 1.0, "red", None, 0, 0)]
    return spark.createDataFrame(rows, "a double, b double, colour string, label string, fold int, part int")


def binned(df, **folds):
    return pruned_trees.bin_rows(df, "label", ["no", "yes"], ["a", "b"], {"colour": COLOURS}, max_bins=16, **folds)


def shape(rows, tree, cp):
    return [(leaf.counts, trees.node_rule(fitted, leaf.id)) for fitted in [pruned_trees.pruned(rows, tree, cp)] for leaf in fitted.leaves()]


@pytest.mark.parametrize("cp", [0.005, 0.03, 0.2])
def test_unfinished_leaves_alone_give_the_tree_of_full_growth(table, cp):
    rows = binned(table)
    full, = pruned_trees.grow(rows, [(-1, None)], cp=0.0)
    partial, = pruned_trees.grow(rows, [(-1, None)], cp=cp)
    assert shape(rows, partial, cp) == shape(rows, full, cp)
    assert len(partial.nodes) < len(full.nodes)
    by_depth = [n.depth for n in partial.nodes.values() if not n.is_leaf]
    assert max(map(by_depth.count, by_depth)) <= 1 / cp
    assert sum(leaf.n for leaf in pruned_trees.pruned(rows, partial, cp).leaves()) == 1503


def test_leaf_rules_describe_the_rows_that_they_count(spark, table):
    rows = binned(table)
    tree = pruned_trees.pruned(rows, *pruned_trees.grow(rows, [(-1, None)]))
    known = table.where("a is not null and not isnan(a) and b is not null and colour in ('blue', 'green', 'red') and label is not null")
    total = 0
    for r in pruned_trees.leaf_rules(spark, tree).collect():
        rule = r["rule"].replace("{", "('").replace("}", "')").replace(", ", "', '")
        found = known.where(rule).groupBy("label").count().collect()
        counts = {x["label"]: x["count"] for x in found}
        # Three labelled rows have missing or unknown values, so they meet no such condition.
        assert 0 <= r["no"] - counts.get("no", 0) <= 2 and 0 <= r["yes"] - counts.get("yes", 0) <= 1
        total += sum(counts.values())
    assert total == 1500


def test_inner_folds_match_separate_fits(spark, table):
    cp = 0.05
    rows = binned(table, fold="fold", part="part")
    grown = pruned_trees.grow(rows, [(f, p) for f in (0, 1) for p in (None, 0, 1, 2)], cp)
    found = pruned_trees.complexity_table(spark, rows, grown, cp).collect()
    cells = rows.cells.toPandas()
    names = ["b0", "b1", "b2"]

    def wrong(tree, cells, price):
        """Errors by walking each left-out cell down to a leaf of the pruned tree."""
        leaves, errors = set(pruned_trees.leaves_at(tree, price)), 0
        for codes, y, n in zip(cells[names].to_numpy(), cells["y"], cells["count"]):
            i = 0
            while i not in leaves:
                node = tree.nodes[i]
                i = node.left if tree.goes_left[i][codes[node.feature]] else node.right
            errors += n * (tree.nodes[i].prediction != y)
        return errors

    for fold in (0, 1):
        steps = [r for r in found if r["fold"] == fold]
        train = cells[cells["fold"] != fold]
        n, root = train["count"].sum(), train.groupby("y")["count"].sum().min()
        assert steps[0]["nsplit"] == 0 and steps[0]["rel_error"] == 1 and len(steps) > 2
        alone = []
        for part in range(3):
            cells_of_part = spark.createDataFrame(train[train["part"] != part])
            own = pruned_trees.BinnedRows(cells_of_part, rows.features, rows.classes, rows.thresholds, rows.levels)
            alone += pruned_trees.grow(own, [(-1, None)], cp)
        above = math.inf
        for r in steps:
            price = math.sqrt(above * r["cp"])
            errors = sum(wrong(tree, train[train["part"] == part], price) for part, tree in enumerate(alone))
            above = r["cp"]
            assert r["xerror"] == pytest.approx(errors / root)
            assert r["xstd"] == pytest.approx(math.sqrt(errors - errors ** 2 / n) / root)
    scores = pruned_trees.accuracy_by_fold(spark, [t for t in grown if t.part is None], cp).collect()
    for r, tree in zip(scores, [t for t in grown if t.part is None]):
        held = cells[cells["fold"] == r["fold"]]
        assert r["rows"] == held["count"].sum() and r["accuracy"] == pytest.approx(1 - wrong(tree, held, cp) / r["rows"])


def test_no_rows_give_a_root_alone(spark, table):
    rows = binned(table.limit(0), fold="fold", part="part")
    grown = pruned_trees.grow(rows, [(0, None), (0, 1)])
    assert [len(t.nodes) for t in grown] == [1, 1]
    assert pruned_trees.accuracy_by_fold(spark, grown[:1]).first()["accuracy"] is None
    assert pruned_trees.complexity_table(spark, rows, grown).count() == 1


def test_cells_with_the_same_bins_are_looked_at_once():
    cells = pd.DataFrame([(0, 1, y, fold, part, 1 + fold) for y in (0, 1) for fold in (0, 1) for part in (0, 1, 2)] + [(2, 0, 1, 1, 2, 9)],
                         columns=["b0", "b1", "y", "fold", "part", "count"])
    (bins, folds, parts, held), = pruned_trees._places([cells[:5], cells[5:]], ["b0", "b1"])
    assert sorted(map(tuple, bins)) == [(0, 1), (2, 0)]
    assert list(folds) == [0, 1] and list(parts) == [0, 1, 2] and held.sum() == cells["count"].sum()
    where = [tuple(b) for b in bins].index((0, 1))
    assert held[2 * where].tolist() == held[2 * where + 1].tolist() == [1, 1, 1, 2, 2, 2]
