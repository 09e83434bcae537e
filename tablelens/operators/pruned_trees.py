"""Classification trees that grow only where a split can still survive pruning, many at once.

Pruning at complexity ``cp`` keeps a split only if it saves more than ``cp`` of the root's errors, so
a node with fewer errors than that is a leaf whatever lies below it.  Such nodes are not grown.  The errors
of a level's nodes add up to at most the root's, so a level has fewer than ``1 / cp`` nodes to split, however
many rows there are, and the pruned tree is the one that full growth gives.

Rows are counted once by their binned features, class and fold.  Each level is then one pass over these counts
that serves all trees: those of the folds, and those of the inner folds that estimate their errors.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.quantiles import quantile_values
from tablelens.operators.trees import MAX_DEPTH, FittedTree, Node, label_index, node_rule, prune_sequence
from tablelens.session import write_table


@dataclass
class BinnedRows:
    """Rows counted by feature bins (``b0``, ``b1``...), class ``y``, ``fold`` and inner fold ``part``."""

    cells: DataFrame
    features: list[str]
    classes: list[str]
    thresholds: list[list[float]]
    levels: dict[int, list[str]]

    @property
    def widths(self) -> list[int]:
        return [len(self.levels[i]) + 1 if i in self.levels else len(t) + 1 for i, t in enumerate(self.thresholds)]


@dataclass
class GrownTree:
    """A tree grown without the rows of ``fold`` and, if ``part`` is given, without that inner fold of the rest.
    ``held`` counts the rows left out by node and class: those of ``part``, else those of ``fold``."""

    fold: int
    part: int | None
    nodes: dict[int, Node] = field(default_factory=dict)
    goes_left: dict[int, np.ndarray] = field(default_factory=dict)
    held: np.ndarray | None = None


def bin_rows(df: DataFrame, label: str, classes: Sequence[str], numeric: Sequence[str],
             categorical: dict[str, Sequence[str]], fold: str | None = None, part: str | None = None,
             max_bins: int = 64) -> BinnedRows:
    """Count the labelled rows by bins: numbers between exact quantiles, categories by level.

    Missing numbers fall in the highest bin, missing and unknown levels in one of their own."""
    if len(classes) != 2:
        raise ValueError("the label needs two classes")
    thresholds, codes = [], []
    for i, col in enumerate(numeric):
        probs = [k / max_bins for k in range(1, max_bins)]
        known = df.select(F.col(col).cast("double").alias("x")).where(~F.isnan("x") & F.col("x").isNotNull())
        cuts = sorted({r["value"] for r in quantile_values(known, "x", probs).collect() if r["value"] is not None})
        thresholds.append(cuts)
        # Bucketizer's intervals hold their lower bound; of negated numbers, they hold the upper one.
        df = df.withColumn(f"__x{i}", F.coalesce(-F.col(col).cast("double"), F.lit(math.nan)))
        bounds = [-math.inf, *[-c for c in reversed(cuts)], math.inf]
        if cuts:
            df = Bucketizer(splits=bounds, inputCol=f"__x{i}", outputCol=f"__b{i}", handleInvalid="keep").transform(df)
            codes.append(F.when(F.isnan(f"__x{i}"), len(cuts)).otherwise(len(cuts) - F.col(f"__b{i}")))
        else:
            codes.append(F.lit(0))
    levels = {}
    for i, (col, names) in enumerate(categorical.items(), len(numeric)):
        levels[i] = list(names)
        thresholds.append([])
        place = F.coalesce(F.array_position(F.array(*[F.lit(n) for n in names]), F.col(col)), F.lit(0)) if names else F.lit(0)
        codes.append(F.when(place == 0, len(names)).otherwise(place - 1))
    keys = [c.cast("int").alias(f"b{i}") for i, c in enumerate(codes)]
    keys += [label_index(label, classes).cast("int").alias("y")]
    keys += [(F.col(c) if c else F.lit(0)).cast("int").alias(n) for n, c in (("fold", fold), ("part", part))]
    cells = df.select(*keys).where("y is not null").groupBy(*[f"b{i}" for i in range(len(codes))], "y", "fold", "part").count()
    # Cells that differ only in class and folds lie together, for the trees to look at them once.
    bins = [f"b{i}" for i in range(len(codes))]
    together = cells.repartition(*bins).sortWithinPartitions(*bins)
    return BinnedRows(write_table(together, "binned_rows"), [*numeric, *categorical], list(classes), thresholds, levels)


def _places(batches, names: list[str], at_once: int = 100_000):
    """Of many cells at a time: the distinct bins, the folds, the inner folds, and the rows of each of the bins and
    classes (first axis) by fold and inner fold (second).  So a tree looks once at bins that many cells share."""
    cells, size = [], 0
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            cells.append(batch)
            size += len(batch)
        if size >= at_once or (batch is None and size):
            table, cells, size = pd.concat(cells), [], 0
            key = table[names].to_numpy()
            order = np.lexsort(key.T)
            key = key[order]
            first = np.concatenate([[True], (key[1:] != key[:-1]).any(axis=1)])
            folds, fold = np.unique(table["fold"].to_numpy()[order], return_inverse=True)
            parts, part = np.unique(table["part"].to_numpy()[order], return_inverse=True)
            shape = (int(first.sum()) * 2, len(folds) * len(parts))
            at = ((first.cumsum() - 1) * 2 + table["y"].to_numpy()[order]) * shape[1] + fold * len(parts) + part
            yield key[first], folds, parts, np.bincount(at, table["count"].to_numpy()[order], math.prod(shape)).reshape(shape)


def _counts(rows: BinnedRows, trees: list[GrownTree], frontier: list[list[int]] | None) -> dict[int, np.ndarray]:
    """By position of the tree: its training rows at each ``frontier`` node by bin and class, or without a frontier
    the rows left out by leaf and class."""
    widths = rows.widths
    starts, total, widest = np.cumsum([0, *widths[:-1]]), sum(widths), max(widths)
    plans = []
    for t, tree in enumerate(trees):
        if frontier is not None and not frontier[t]:
            continue
        n = len(tree.nodes)
        feature, child, left = np.full(n, -1), np.zeros((n, 2), int), np.zeros((n, widest), bool)
        for i, side in tree.goes_left.items():
            node = tree.nodes[i]
            feature[i], child[i] = node.feature, (node.right, node.left)
            left[i, :len(side)] = side
        slot = np.arange(n)
        if frontier is not None:
            slot = np.full(n, -1)
            slot[frontier[t]] = np.arange(len(frontier[t]))
        plans.append((t, tree.fold, tree.part, feature, child, left, slot))
    growing, names = frontier is not None, [f"b{i}" for i in range(len(widths))]

    def count(batches):
        sums = {p[0]: np.zeros((int(p[-1].max()) + 1) * (total if growing else 1) * 2) for p in plans}
        for codes, folds, parts, held in _places(batches, names):
            for t, without, inner, feature, child, left, slot in plans:
                others = folds != without
                if growing:
                    mine = np.outer(others, np.full(len(parts), True) if inner is None else parts != inner)
                else:
                    mine = np.outer(~others, np.full(len(parts), True)) if inner is None else np.outer(others, parts == inner)
                n = (held @ mine.ravel()).reshape(-1, 2)
                at = np.flatnonzero(n.any(axis=1))
                node = np.zeros(len(at), int)
                moving = np.arange(len(at))
                while len(moving := moving[feature[node[moving]] >= 0]):
                    here = node[moving]
                    node[moving] = child[here, left[here, codes[at[moving], feature[here]]].astype(int)]
                place = slot[node]
                at, place = at[place >= 0], place[place >= 0]
                for start, f in zip(starts, range(len(names))) if growing else [(0, None)]:
                    cell = place * total + start + codes[at, f] if growing else place
                    for y in (0, 1):
                        sums[t] += np.bincount(cell * 2 + y, n[at, y], len(sums[t]))
        for t, found in sums.items():
            used = np.flatnonzero(found)
            yield pd.DataFrame({"tree": t, "at": used, "n": found[used]})

    table = rows.cells.mapInPandas(count, "tree int, at long, n double").groupBy("tree", "at").agg(F.sum("n").alias("n")).toPandas()
    out = {p[0]: np.zeros((int(p[-1].max()) + 1) * (total if growing else 1) * 2) for p in plans}
    for t, part in table.groupby("tree"):
        out[t][part["at"].to_numpy()] = part["n"].to_numpy()
    return {t: v.reshape(-1, total, 2) if growing else v.reshape(-1, 2) for t, v in out.items()}


def _gini_errors(counts: np.ndarray) -> np.ndarray:
    """Rows times Gini impurity, of the two class counts in the last axis."""
    n = counts.sum(-1)
    return 2 * counts[..., 0] * counts[..., 1] / np.maximum(n, 1)


def _best_split(rows: BinnedRows, bins: np.ndarray, min_bucket: int):
    """(feature, bins that go left, class counts of the left side) of the split with the lowest Gini impurity, or None."""
    whole, best, start = bins[:rows.widths[0]].sum(0), None, 0
    lowest = _gini_errors(whole) * (1 - 1e-9)
    for f, width in enumerate(rows.widths):
        part = bins[start:start + width]
        start += width
        order = np.arange(width)
        if f in rows.levels:
            # With two classes, the best subset of levels is a prefix of them by share of the second class.
            order = np.lexsort((order, part[:, 1] / np.maximum(part.sum(1), 1)))
        left = part[order].cumsum(0)[:-1]
        right = whole - left
        score = np.where(np.minimum(left.sum(1), right.sum(1)) >= min_bucket, _gini_errors(left) + _gini_errors(right), np.inf)
        if len(score) and score.min() < lowest:
            k = int(score.argmin())
            side = np.zeros(width, bool)
            side[order[:k + 1]] = True
            lowest, best = score[k], (f, side, left[k])
    return best


def _leaf(i: int, counts: np.ndarray, depth: int, parent: int) -> Node:
    return Node(i, int(counts[1] > counts[0]), [float(c) for c in counts], -1, -1, -1, None, depth=depth, parent=parent)


def grow(rows: BinnedRows, left_out: Sequence[tuple[int, int | None]], cp: float = 0.01, min_bucket: int = 7,
         min_split: int = 20, max_depth: int = MAX_DEPTH) -> list[GrownTree]:
    """A tree for each (fold, inner fold or None) that is ``left_out``, all grown in the same passes.

    Nodes with at most ``cp`` of their root's errors, fewer than ``min_split`` rows or no split that leaves
    ``min_bucket`` rows on both sides stay leaves.  A fold that no row has leaves nothing out."""
    trees = [GrownTree(fold, part, {0: _leaf(0, np.zeros(2), 0, -1)}) for fold, part in left_out]
    frontier = [[0] for _ in trees]
    while any(frontier):
        found = _counts(rows, trees, frontier)
        for t, tree in enumerate(trees):
            todo, frontier[t] = frontier[t], []
            for i, bins in zip(todo, found.get(t, ())):
                if i == 0:
                    tree.nodes[0] = _leaf(0, bins[:rows.widths[0]].sum(0), 0, -1)
                node = tree.nodes[i]
                split = _best_split(rows, bins, min_bucket) if node.n >= min_split else None
                if split is None:
                    continue
                node.feature, tree.goes_left[i], left = split
                node.left, node.right = len(tree.nodes), len(tree.nodes) + 1
                if node.feature in rows.levels:
                    node.categories = [float(c) for c in np.flatnonzero(tree.goes_left[i])]
                else:
                    node.threshold = rows.thresholds[node.feature][int(tree.goes_left[i].sum()) - 1]
                for child, counts in ((node.left, left), (node.right, np.array(node.counts) - left)):
                    tree.nodes[child] = new = _leaf(child, counts, node.depth + 1, i)
                    if new.misclassified > cp * tree.nodes[0].misclassified and new.n >= min_split and new.depth < max_depth:
                        frontier[t].append(child)
    for t, held in _counts(rows, trees, None).items():
        trees[t].held = held
        for i in range(len(held) - 1, 0, -1):
            held[trees[t].nodes[i].parent] += held[i]
    return trees


def leaves_at(tree: GrownTree, cp: float) -> list[int]:
    """The leaves of ``tree`` pruned at ``cp``, relative to its root's errors, from left to right."""
    price = cp * tree.nodes[0].misclassified
    cost, leaves = {}, {}
    # Children have higher numbers than their parents.
    for i in sorted(tree.nodes, reverse=True):
        node = tree.nodes[i]
        cost[i], leaves[i] = node.misclassified + price, [i]
        if not node.is_leaf and cost[node.left] + cost[node.right] < cost[i] - 1e-9:
            cost[i], leaves[i] = cost[node.left] + cost[node.right], leaves[node.left] + leaves[node.right]
    return leaves[0]


def pruned(rows: BinnedRows, tree: GrownTree, cp: float = 0.01) -> FittedTree:
    """``tree`` without the splits that pruning at ``cp`` removes, for rules, importances and pruning sequences."""
    kept, leaves = {}, leaves_at(tree, cp)
    for i in leaves:
        kept[i] = _leaf(i, np.array(tree.nodes[i].counts), tree.nodes[i].depth, tree.nodes[i].parent)
        while (i := tree.nodes[i].parent) >= 0:
            kept[i] = tree.nodes[i]
    return FittedTree(None, rows.features, rows.classes, kept, rows.levels)


def _held_out_errors(tree: GrownTree, cp: float) -> float:
    return float(sum(tree.held[i, 1 - tree.nodes[i].prediction] for i in leaves_at(tree, cp)))


def accuracy_by_fold(spark: SparkSession, trees: Sequence[GrownTree], cp: float = 0.01) -> DataFrame:
    """Accuracy of each fold's pruned tree on the rows of that fold, and the unweighted mean over folds."""
    found = []
    for tree in trees:
        n = int(tree.held[0].sum())
        found.append((tree.fold, n, 1 - _held_out_errors(tree, cp) / n if n else None))
    known = [a for _, _, a in found if a is not None]
    mean = sum(known) / len(known) if known else None
    return spark.createDataFrame([(*r, mean) for r in found], "fold int, rows bigint, accuracy double, mean_accuracy double")


def complexity_table(spark: SparkSession, rows: BinnedRows, trees: Sequence[GrownTree], cp: float = 0.01) -> DataFrame:
    """For each fold's tree, its smaller prunings from the root on: the complexity from which each is best, its splits,
    its errors relative to the root's, and the same under cross-validation (``xerror``) with its standard error.

    ``trees`` holds the trees of folds and of their inner folds.  An inner tree is pruned at the geometric mean of the
    two complexities between which a pruning is best, and judged on the rows it was grown without."""
    found = []
    for tree in (t for t in trees if t.part is None):
        inner = [t for t in trees if t.fold == tree.fold and t.part is not None]
        steps = prune_sequence(pruned(rows, tree, cp), min_split=0)[::-1]
        root, n = tree.nodes[0].misclassified, tree.nodes[0].n
        above = math.inf
        for step, larger in zip(steps, [*steps[1:], None]):
            lower = larger.cp if larger else cp
            wrong = sum(_held_out_errors(t, math.sqrt(above * lower)) for t in inner)
            known = bool(root and inner)
            found.append((tree.fold, float(lower), step.nsplit, float(step.rel_error), wrong / root if known else None,
                          math.sqrt(wrong * (1 - wrong / n)) / root if known else None))
            above = lower
    return spark.createDataFrame(found, "fold int, cp double, nsplit int, rel_error double, xerror double, xstd double")


def leaf_rules(spark: SparkSession, tree: FittedTree) -> DataFrame:
    """One row per leaf: node id, rule, predicted class, depth, and the rows it was grown on by class."""
    found = [(leaf.id, node_rule(tree, leaf.id), tree.classes[leaf.prediction], leaf.depth, *[int(c) for c in leaf.counts])
             for leaf in tree.leaves()]
    return spark.createDataFrame(found, "node int, rule string, prediction string, depth int, " +
                                 ", ".join(f"`{c}` bigint" for c in tree.classes))
