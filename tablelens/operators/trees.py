"""Classification trees on MLlib, with leaf rules, depth truncation and cost-complexity
pruning.

The tree is fitted by ``DecisionTreeClassifier`` (distributed histogram aggregation).  Its
node table (children, split, class counts) is read from the saved model, which is model
metadata bounded by the tree size, never by the data.  Rows are routed to leaves by the
model itself (``leafCol``); everything derived from the node table (rules, predictions of a
shallower or pruned tree) is a small leaf-to-value table that is joined back to the rows.

Two derived trees need no refit:

* **Truncation.**  Growth is greedy and level by level, so a tree limited to depth ``d`` is
  the deep tree cut at depth ``d``: a row's class is the majority class of its ancestor at
  that depth.  (Subtrees that MLlib merges because every leaf predicts one class also have
  that class as the majority of every node inside them, so merging never changes a cut.)
* **Pruning.**  Weakest-link cost-complexity pruning works on the misclassified counts of
  each node; it needs only the node table.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np

from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.session import new_path

MAX_DEPTH = 30


@dataclass
class Node:
    id: int
    prediction: int
    counts: list[float]
    left: int
    right: int
    feature: int
    threshold: float | None
    categories: list[float] = field(default_factory=list)
    depth: int = 0
    parent: int = -1

    @property
    def is_leaf(self) -> bool:
        return self.left < 0

    @property
    def n(self) -> float:
        return float(sum(self.counts))

    @property
    def misclassified(self) -> float:
        return self.n - max(self.counts) if self.counts else 0.0


@dataclass
class FittedTree:
    model: DecisionTreeClassificationModel
    features: list[str]
    classes: list[str]
    nodes: dict[int, Node]
    categorical: dict[int, list[str]] = field(default_factory=dict)

    def leaves(self) -> list[Node]:
        """Leaves from left to right (pre-order); position is the leaf number."""
        out: list[Node] = []
        stack = [0]
        while stack:
            node = self.nodes[stack.pop()]
            if node.is_leaf:
                out.append(node)
            else:
                stack += [node.right, node.left]
        return out

    def path(self, node_id: int) -> list[Node]:
        out = []
        while node_id >= 0:
            out.append(self.nodes[node_id])
            node_id = self.nodes[node_id].parent
        return out[::-1]


def _read_nodes(spark: SparkSession, model: DecisionTreeClassificationModel) -> dict[int, Node]:
    path = new_path(spark, "tree_model")
    model.write().save(path)
    rows = spark.read.parquet(f"{path}/data").collect()
    nodes = {}
    for r in rows:
        split = r["split"]
        nodes[r["id"]] = Node(
            id=r["id"], prediction=int(r["prediction"]), counts=list(r["impurityStats"] or []),
            left=r["leftChild"], right=r["rightChild"], feature=split["featureIndex"],
            threshold=(split["leftCategoriesOrThreshold"][0] if split["numCategories"] < 0 and split["leftCategoriesOrThreshold"] else None),
            categories=list(split["leftCategoriesOrThreshold"] or []) if split["numCategories"] >= 0 else [],
        )
    stack = [(0, 0, -1)]
    while stack:
        nid, depth, parent = stack.pop()
        node = nodes[nid]
        node.depth, node.parent = depth, parent
        if not node.is_leaf:
            stack += [(node.left, depth + 1, nid), (node.right, depth + 1, nid)]
    return nodes


def assemble(df: DataFrame, numeric: Sequence[str], categorical: dict[str, Sequence[str]] | None = None,
             out: str = "features") -> tuple[DataFrame, list[str]]:
    """Feature vector of numeric columns and indexed categorical columns (marked nominal,
    so trees split them by subsets).  Unseen or null categories get their own index."""
    categorical = categorical or {}
    staged = df
    names = list(numeric)
    for col, levels in categorical.items():
        idx = StringIndexerModel.from_labels(list(levels), inputCol=col, outputCol=f"__idx_{col}", handleInvalid="keep")
        staged = idx.transform(staged)
        names.append(col)
    inputs = list(numeric) + [f"__idx_{c}" for c in categorical]
    staged = VectorAssembler(inputCols=inputs, outputCol=out, handleInvalid="keep").transform(staged)
    return staged.drop(*[f"__idx_{c}" for c in categorical]), names


# Rows per partition of the layout that tree fits see.
FIT_ROWS_PER_PARTITION = 1_000_000


def _stable_layout(df: DataFrame, max_bins: int) -> DataFrame:
    """The same rows in a layout that depends only on their values.

    MLlib chooses split candidates of continuous features from a seeded sample once there
    are more than ``max(max_bins^2, 10000)`` rows; that sample follows the partitioning and
    the order of rows within partitions.  Hashing rows on all their values into a partition
    count derived from the row count, and sorting within partitions, makes the sample -- and
    so the tree -- the same under any input layout or session setting.  Fewer rows are not
    sampled and keep their layout.
    """
    n = df.count()
    if n <= max(max_bins * max_bins, 10_000):
        return df
    parts = max(1, -(-n // FIT_ROWS_PER_PARTITION))
    return df.repartition(parts, *df.columns).sortWithinPartitions(*df.columns)


def fit_tree(df: DataFrame, label: str, numeric: Sequence[str], classes: Sequence[str], max_depth: int | None,
             impurity: str = "gini", categorical: dict[str, Sequence[str]] | None = None, min_instances: int = 1,
             max_bins: int = 1024, seed: int = 42, laid_out: bool = False) -> FittedTree:
    """Fit a classification tree of ``label`` (text classes in ``classes`` order, first = 0).

    ``max_depth=None`` means unlimited (MLlib's limit of 30).  ``max_bins`` bounds the
    candidate thresholds per continuous feature; when it exceeds the number of distinct
    values every midpoint is a candidate, as in exact CART.  ``laid_out`` says that ``df``
    already has a value-determined layout (filtered from :func:`_stable_layout`), so the
    rows are not laid out again.
    """
    categorical = categorical or {}
    inputs = df.select(*numeric, *categorical, label_index(label, classes).alias("__label")).where(F.col("__label").isNotNull())
    bins = max([max_bins] + [len(v) + 1 for v in categorical.values()])
    data, names = assemble(inputs if laid_out else _stable_layout(inputs, bins), numeric, categorical)
    model = DecisionTreeClassifier(
        labelCol="__label", featuresCol="features", maxDepth=MAX_DEPTH if max_depth is None else int(max_depth),
        impurity=impurity, minInstancesPerNode=min_instances, maxBins=bins, seed=seed, leafCol="__leaf",
    ).fit(data)
    spark = df.sparkSession
    cats = {len(numeric) + i: list(v) for i, v in enumerate(categorical.values())}
    return FittedTree(model, names, list(classes), _read_nodes(spark, model), cats)


def label_index(label: str, classes: Sequence[str]):
    """Text class to its position in ``classes`` as double (others null)."""
    expr = F.lit(None).cast("double")
    for i, c in enumerate(classes):
        expr = F.when(F.col(label) == F.lit(c), F.lit(float(i))).otherwise(expr)
    return expr


def route(tree: FittedTree, df: DataFrame, label: str, numeric: Sequence[str],
          categorical: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Add ``leaf`` (left-to-right leaf number), ``y`` (class index) and ``pred`` to each row."""
    data, _ = assemble(df.withColumn("y", label_index(label, tree.classes)), numeric, categorical)
    out = tree.model.transform(data)
    return out.withColumns({"leaf": F.col("__leaf").cast("int"), "pred": F.col("prediction").cast("int")}).drop(
        "features", "rawPrediction", "probability", "prediction", "__leaf"
    )


def _condition(tree: FittedTree, node: Node, left: bool) -> str:
    name = tree.features[node.feature]
    if node.threshold is not None:
        return f"{name} {'<=' if left else '>'} {repr(float(node.threshold)).removesuffix('.0')}"
    levels = tree.categorical.get(node.feature, [])
    chosen = {int(c) for c in node.categories}
    labels = [lv for i, lv in enumerate(levels) if (i in chosen) == left]
    extra = len(levels) in chosen
    if extra == left:
        labels.append("(other)")
    return f"{name} in {{{', '.join(labels)}}}"


def node_rule(tree: FittedTree, node_id: int) -> str:
    """The conjunction of split conditions that leads from the root to ``node_id``."""
    path = tree.path(node_id)
    conds = [_condition(tree, parent, child.id == parent.left) for parent, child in zip(path, path[1:])]
    return " AND ".join(conds) if conds else "(all rows)"


def leaf_table(tree: FittedTree) -> list[tuple[int, int, str, str, int, list[float]]]:
    """(leaf number, node id, rule, predicted class, depth, training class counts) per leaf."""
    return [(pos, leaf.id, node_rule(tree, leaf.id), tree.classes[leaf.prediction], leaf.depth, leaf.counts)
            for pos, leaf in enumerate(tree.leaves())]


def _majority(counts: Sequence[float]) -> int:
    return max(range(len(counts)), key=lambda i: (counts[i], -i)) if counts else 0


def truncated_predictions(tree: FittedTree, depths: Sequence[int | None]) -> list[tuple[int, int | None, int]]:
    """(leaf number, depth limit, predicted class) for each leaf and depth limit; the class
    is the majority class of the leaf's ancestor at that depth (None = no limit)."""
    out = []
    for pos, leaf in enumerate(tree.leaves()):
        path = tree.path(leaf.id)
        for d in depths:
            node = path[-1] if d is None or d >= len(path) - 1 else path[d]
            out.append((pos, d, node.prediction if node.is_leaf else _majority(node.counts)))
    return out


@dataclass
class PruneStep:
    cp: float
    nsplit: int
    rel_error: float
    collapsed: frozenset[int]


def prune_sequence(tree: FittedTree, min_split: int = 20) -> list[PruneStep]:
    """Weakest-link cost-complexity sequence, from the full tree down to the root.

    Nodes with fewer than ``min_split`` rows are never split.  Each step collapses the
    internal nodes with the smallest ``(R(node) - R(subtree)) / (leaves - 1)``, relative to the
    root's error; ``cp`` of a step is the value at which its tree stops being optimal.
    """
    nodes = tree.nodes
    root_err = nodes[0].misclassified or 1.0
    collapsed = {nid for nid, n in nodes.items() if not n.is_leaf and n.n < min_split}

    def subtree(nid: int) -> tuple[float, int]:
        node = nodes[nid]
        if node.is_leaf or nid in collapsed:
            return node.misclassified, 1
        le, ll = subtree(node.left)
        re_, rl = subtree(node.right)
        return le + re_, ll + rl

    def internal(nid: int) -> list[int]:
        node = nodes[nid]
        if node.is_leaf or nid in collapsed:
            return []
        return [nid] + internal(node.left) + internal(node.right)

    steps: list[PruneStep] = []
    while True:
        err, leaves = subtree(0)
        inner = internal(0)
        if not inner:
            steps.append(PruneStep(0.0, 0, err / root_err, frozenset(collapsed)))
            break
        gs = {}
        for nid in inner:
            e, lv = subtree(nid)
            gs[nid] = (nodes[nid].misclassified - e) / (lv - 1) / root_err
        g = min(gs.values())
        steps.append(PruneStep(max(g, 0.0), leaves - 1, err / root_err, frozenset(collapsed)))
        collapsed |= {nid for nid, v in gs.items() if v <= g + 1e-12}
    return steps


def pruned_at(steps: Sequence[PruneStep], cp: float) -> PruneStep:
    """The smallest-error tree of the sequence whose complexity threshold exceeds ``cp``."""
    for step in steps:
        if step.cp > cp:
            return step
    return steps[-1]


def collapsed_predictions(tree: FittedTree, collapsed: frozenset[int]) -> list[tuple[int, int]]:
    """(leaf number, predicted class) of the tree with the ``collapsed`` nodes made leaves."""
    out = []
    for pos, leaf in enumerate(tree.leaves()):
        node = leaf
        for anc in tree.path(leaf.id):
            if anc.id in collapsed:
                node = anc
                break
        out.append((pos, node.prediction if node.is_leaf else _majority(node.counts)))
    return out


def pruned_leaf_of(tree: FittedTree, collapsed: frozenset[int]) -> list[tuple[int, int]]:
    """(leaf number, node id of the leaf that holds it in the tree with the ``collapsed``
    nodes made leaves): the first collapsed node on the path, or the leaf itself."""
    out = []
    for pos, leaf in enumerate(tree.leaves()):
        node = next((anc for anc in tree.path(leaf.id) if anc.id in collapsed), leaf)
        out.append((pos, node.id))
    return out


def pruned_leaf_table(tree: FittedTree, collapsed: frozenset[int]) -> list[tuple[int, str, str, int]]:
    """(node id, rule, predicted class, depth) of each leaf of the tree with the
    ``collapsed`` nodes made leaves, left to right."""
    seen: dict[int, None] = {}
    for _, nid in pruned_leaf_of(tree, collapsed):
        seen.setdefault(nid)
    out = []
    for nid in seen:
        node = tree.nodes[nid]
        cls = node.prediction if node.is_leaf else _majority(node.counts)
        out.append((nid, node_rule(tree, nid), tree.classes[cls], node.depth))
    return out


@dataclass
class PrunedTree:
    """A fitted tree and its cost-complexity sequence; ``collapsed`` nodes of the chosen step
    act as leaves."""

    tree: FittedTree
    steps: list[PruneStep]
    collapsed: frozenset[int]


def fit_pruned_tree(df: DataFrame, label: str, numeric: Sequence[str], classes: Sequence[str],
                    categorical: dict[str, Sequence[str]] | None = None, cp: float = 0.01, max_depth: int = 10,
                    min_bucket: int = 7, min_split: int = 20, max_bins: int = 64, laid_out: bool = False) -> PrunedTree:
    """Classification tree grown with at least ``min_bucket`` rows per leaf and pruned at
    complexity ``cp``, where nodes with fewer than ``min_split`` rows are never split.

    ``max_depth`` is where growth starts: while a leaf at the limit holds more than ``cp`` of the
    root's errors, and so could have a split that survives pruning, the tree is grown deeper."""
    while True:
        tree = fit_tree(df, label, numeric, classes, max_depth, "gini", categorical, min_instances=min_bucket,
                        max_bins=max_bins, laid_out=laid_out)
        enough = cp * tree.nodes[0].misclassified
        cut_short = any(leaf.depth >= max_depth and leaf.misclassified > enough for leaf in tree.leaves())
        if not cut_short or max_depth >= MAX_DEPTH:
            break
        max_depth = min(MAX_DEPTH, max_depth + 5)
    steps = prune_sequence(tree, min_split)
    return PrunedTree(tree, steps, pruned_at(steps, cp).collapsed)


def leaf_rules(df: DataFrame, tree: FittedTree, label: str, numeric: Sequence[str],
               categorical: dict[str, Sequence[str]] | None = None, collapsed: frozenset[int] = frozenset()) -> DataFrame:
    """One row per leaf of ``tree`` (with the ``collapsed`` nodes as leaves): node id, rule,
    predicted class, depth, and the rows of ``df`` that reach the leaf, one count column per
    class.  Rows are routed in Spark; only the leaf map, at most one row per leaf of the
    tree, is broadcast."""
    spark = df.sparkSession
    leaf_map = spark.createDataFrame(pruned_leaf_of(tree, collapsed), "leaf int, node int")
    leaves = spark.createDataFrame(pruned_leaf_table(tree, collapsed), "node int, rule string, prediction string, depth int")
    routed = route(tree, df, label, numeric, categorical)
    counts = routed.join(F.broadcast(leaf_map), "leaf").groupBy("node").agg(
        *[F.count_if(F.col("y") == i).alias(c) for i, c in enumerate(tree.classes)])
    out = leaves.join(counts, "node", "left")
    return out.select("node", "rule", "prediction", "depth", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in tree.classes])


def tree_summary(spark: SparkSession, tree: FittedTree) -> DataFrame:
    """Leaf count, depth, and the importance of every feature the tree uses (MLlib's
    normalised impurity decrease), one row per used feature."""
    imp = tree.model.featureImportances
    rows = [(len(tree.leaves()), int(tree.model.depth), tree.features[int(i)], float(v))
            for i, v in zip(imp.indices, imp.values) if v > 0]
    return spark.createDataFrame(rows, "leaves int, depth int, feature string, importance double")


@dataclass
class FoldTree:
    """The pruned tree fitted without one fold, and that fold's rows counted by
    (leaf number, true class index)."""

    fold: int
    pruned: PrunedTree
    held_out: dict[tuple[int, int | None], int]


def fold_trees(df: DataFrame, label: str, numeric: Sequence[str], classes: Sequence[str], fold_col: str,
               folds: Sequence[int], categorical: dict[str, Sequence[str]] | None = None, **tree_args) -> list[FoldTree]:
    """For each fold, a pruned tree (:func:`fit_pruned_tree`) fitted on the other folds, and
    the held-out rows counted by leaf and class (a table bounded by the leaf count).  The
    folds are fitted concurrently."""
    categorical = categorical or {}
    bins = max([tree_args.get("max_bins", 64)] + [len(v) + 1 for v in categorical.values()])
    # One value-determined layout of all rows, kept while the folds fit; each fold filters it.
    laid = _stable_layout(df.select(*numeric, *categorical, label, fold_col), bins).persist(StorageLevel.MEMORY_AND_DISK)

    def one(fold: int) -> FoldTree:
        pruned = fit_pruned_tree(laid.where(F.col(fold_col) != fold), label, numeric, classes, categorical, laid_out=True,
                                 **tree_args)
        held = route(pruned.tree, df.where(F.col(fold_col) == fold), label, numeric, categorical)
        counts = {(r["leaf"], r["y"]): r["n"] for r in held.groupBy("leaf", "y").agg(F.count(F.lit(1)).alias("n")).collect()}
        return FoldTree(fold, pruned, counts)

    try:
        with ThreadPoolExecutor(max_workers=max(1, len(folds))) as pool:
            return list(pool.map(one, folds))
    finally:
        laid.unpersist()


def held_out_errors(fold: FoldTree, collapsed: frozenset[int]) -> tuple[int, int]:
    """(labelled held-out rows, misclassified ones) of the fold's tree with ``collapsed``
    nodes as leaves."""
    preds = dict(collapsed_predictions(fold.pruned.tree, collapsed))
    rows = sum(n for (_, y), n in fold.held_out.items() if y is not None)
    wrong = sum(n for (leaf, y), n in fold.held_out.items() if y is not None and preds.get(leaf) != int(y))
    return rows, wrong


def pruned_cv_accuracy(spark: SparkSession, folds: Sequence[FoldTree]) -> DataFrame:
    """Held-out accuracy of each fold's pruned tree and the unweighted mean over folds."""
    rows = []
    for f in folds:
        n, wrong = held_out_errors(f, f.pruned.collapsed)
        rows.append((f.fold, n, (n - wrong) / n if n else None))
    table = spark.createDataFrame(rows, "fold int, rows bigint, accuracy double")
    return table.withColumn("mean_accuracy", table.select(F.avg("accuracy")).scalar())


def complexity_table(spark: SparkSession, folds: Sequence[FoldTree]) -> DataFrame:
    """Cost-complexity table of each fold's tree, root first: complexity parameter, splits,
    relative training error, and held-out error relative to the held-out root error
    (``xerror``) with its standard error (``xstd``)."""
    rows = []
    for f in folds:
        steps = f.pruned.steps
        last = len(steps) - 1
        root_rows, root_wrong = held_out_errors(f, frozenset({0}))
        root_share = root_wrong / root_rows if root_rows else None
        for i, step in enumerate(reversed(steps)):
            # A tree is optimal from the complexity at which the next larger tree collapses into it.
            cp = steps[last - i - 1].cp if i < last else 0.0
            n, wrong = held_out_errors(f, step.collapsed)
            share = wrong / n if n else None
            xerror = share / root_share if share is not None and root_share else None
            xstd = float(np.sqrt(share * (1 - share) / n) / root_share) if share is not None and root_share else None
            rows.append((f.fold, float(cp), step.nsplit, float(step.rel_error), xerror, xstd))
    return spark.createDataFrame(rows, "fold int, cp double, nsplit int, rel_error double, xerror double, xstd double")


def _gini(counts: Sequence[float]) -> float:
    n = float(sum(counts))
    return 1.0 - sum((c / n) ** 2 for c in counts) if n > 0 else 0.0


def pruned_importances(tree: FittedTree, collapsed: frozenset[int] = frozenset()) -> list[tuple[str, float]]:
    """(feature, importance) of the tree with the ``collapsed`` nodes as leaves: each kept
    split adds its count-weighted Gini decrease to its feature, and the totals are
    normalised to sum to 1 (MLlib's importance, restricted to the kept splits)."""
    totals: dict[int, float] = {}
    stack = [0]
    while stack:
        node = tree.nodes[stack.pop()]
        if node.is_leaf or node.id in collapsed:
            continue
        left, right = tree.nodes[node.left], tree.nodes[node.right]
        gain = node.n * _gini(node.counts) - left.n * _gini(left.counts) - right.n * _gini(right.counts)
        totals[node.feature] = totals.get(node.feature, 0.0) + gain
        stack += [node.left, node.right]
    whole = sum(totals.values())
    return [(tree.features[f], v / whole) for f, v in sorted(totals.items()) if whole > 0 and v > 0]


def pruned_summary(spark: SparkSession, pruned: PrunedTree) -> DataFrame:
    """Leaf count, depth and feature importances of a pruned tree, one row per used feature."""
    tree, collapsed = pruned.tree, pruned.collapsed
    leaves = pruned_leaf_table(tree, collapsed)
    depth = max((d for _, _, _, d in leaves), default=0)
    rows = [(len(leaves), depth, f, v) for f, v in pruned_importances(tree, collapsed)]
    return spark.createDataFrame(rows, "leaves int, depth int, feature string, importance double")
