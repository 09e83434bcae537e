"""Model selection: k-fold scores, validation curves and forward feature selection.

Forward selection fits the logistic models of a round together: each Newton step of all
candidates and folds is one pass over the rows.  Fits of other classifiers are MLlib's,
submitted concurrently so the cluster runs them side by side.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators.encoding import Design

ROWS_PER_PARTITION = 500_000


def numeric_design(cols: Sequence[str]) -> Design:
    """Intercept plus the given numeric columns."""
    d = Design()
    d.columns.append(("intercept", F.lit(1.0)))
    d.term_of["intercept"] = "intercept"
    for c in cols:
        d.columns.append((c, F.col(c).cast("double")))
        d.term_of[c] = c
    return d


@dataclass
class SelectionStep:
    step: int
    added: str
    features: list[str]
    accuracy: float


def _model_sums(data: DataFrame, label: str, fold_col: str, models: dict[int, tuple]) -> dict[int, np.ndarray]:
    """What one Newton step of every model needs, from one pass over the rows.

    ``models`` maps a number to (features, held-out fold, coefficients).  Each array holds the
    log-loss, the right predictions and the rows of the held-out fold, then gradient and Hessian
    of the log-loss over the other folds.  Rows with a null feature or label don't count."""
    width = max(len(b) for _, _, b in models.values())
    length = 3 + width + width * width

    def add_up(batches):
        sums = {m: np.zeros(length) for m in models}
        for batch in batches:
            ones = np.ones(len(batch))
            for m, (features, fold, b) in models.items():
                x = np.column_stack([ones, batch[features].to_numpy(float)])
                y = batch[label].to_numpy(float)
                known = ~(np.isnan(x).any(axis=1) | np.isnan(y))
                held = known & (batch[fold_col] == fold).to_numpy()
                used = known & ~held
                sums[m][1] += ((x[held] @ b > 0) == (y[held] == 1)).sum()
                sums[m][2] += held.sum()
                x, y = x[used], y[used]
                margin = x @ b
                p = np.exp(-np.logaddexp(0, -margin))
                k = len(b)
                sums[m][0] += (np.logaddexp(0, margin) - y * margin).sum()
                sums[m][3:3 + k] += x.T @ (p - y)
                sums[m][3 + k:3 + k + k * k] += ((x.T * (p * (1 - p))) @ x).ravel()
        for m, values in sums.items():
            yield pd.DataFrame({"model": m, "at": np.arange(length), "value": values})

    rows = data.mapInPandas(add_up, "model int, at int, value double").groupBy("model", "at").agg(F.sum("value").alias("value")).toPandas()
    out = {m: np.zeros(length) for m in models}
    for m, part in rows.groupby("model"):
        out[m][part["at"]] = part["value"]
    return out


def held_out_accuracies(data: DataFrame, label: str, fold_col: str, models: Sequence[tuple], C: float = 1.0,
                        tol: float = 1e-9, max_iter: int = 200) -> list[tuple[np.ndarray, float]]:
    """Fit L2 logistic models together by Newton's method; every step of all models is one pass.

    ``models`` holds (features, held-out fold, first coefficients with the intercept in front).
    Returns the coefficients of each model and its accuracy on the held-out fold (NaN without
    rows there)."""
    at = {m: np.asarray(b, float) for m, (_, _, b) in enumerate(models)}
    last: dict[int, tuple] = {}
    accuracy = {}
    open_models = set(at)
    for _ in range(max_iter):
        sums = _model_sums(data, label, fold_col, {m: (*models[m][:2], at[m]) for m in sorted(open_models)})
        for m, s in sums.items():
            b, k = at[m], len(at[m])
            penalty = np.full(k, 1 / C)
            penalty[0] = 0.0
            loss = s[0] + (penalty * b * b).sum() / 2
            accuracy[m] = s[1] / s[2] if s[2] else float("nan")
            if m in last and loss > last[m][1] + 1e-9 * abs(last[m][1]):
                start, before, step = last[m]
                last[m] = (start, before, step / 2)  # too far: try half the step
                at[m] = start + step / 2
                continue
            gradient = s[3:3 + k] + penalty * b
            hessian = s[3 + k:3 + k + k * k].reshape(k, k) + np.diag(penalty)
            scale = 1 / np.sqrt(np.diag(hessian) + 1e-12)
            step = -scale * np.linalg.lstsq(hessian * np.outer(scale, scale), scale * gradient, rcond=None)[0]
            if -gradient @ step <= tol * max(1.0, s[2]):
                open_models.discard(m)
                continue
            last[m] = (b, loss, step)
            at[m] = b + step
        if not open_models:
            return [(at[m], float(accuracy[m])) for m in range(len(models))]
    raise RuntimeError(f"{len(open_models)} logistic models did not converge in {max_iter} steps")


def forward_select(df: DataFrame, label: str, candidates: Sequence[str], fold_col: str, C: float = 1.0) -> list[SelectionStep]:
    """Greedy forward selection: each round adds the candidate with the best mean k-fold
    accuracy (ties: earlier candidate), until every candidate is in.  Returns the path; the best
    subset is the step with the highest accuracy (ties: fewer features).

    All candidates and folds of a round are fitted together, starting from the coefficients of
    the round before."""
    folds = sorted(r[0] for r in df.select(fold_col).distinct().collect())
    n = df.count()
    # Partitions in proportion to the rows: a small sample runs each step as one task, a large
    # one spreads over the cluster.
    parts = max(1, -(-n // ROWS_PER_PARTITION))
    data = df.select(label, fold_col, *candidates).repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        selected: list[str] = []
        remaining = list(candidates)
        path: list[SelectionStep] = []
        known = {f: np.zeros(1) for f in folds}
        while remaining:
            models = [(selected + [c], f, np.append(known[f], 0.0)) for c in remaining for f in folds]
            fitted = held_out_accuracies(data, label, fold_col, models, C)
            each = [fitted[i:i + len(folds)] for i in range(0, len(fitted), len(folds))]
            scores = [sum(a for _, a in fits) / len(folds) for fits in each]
            best = max(range(len(remaining)), key=lambda i: (scores[i], -i))
            known = {f: b for f, (b, _) in zip(folds, each[best])}
            selected = selected + [remaining.pop(best)]
            path.append(SelectionStep(len(selected), selected[-1], list(selected), scores[best]))
        return path
    finally:
        data.unpersist()


# ---------------------------------------------------------------- any MLlib estimator


def _fold_ids(df: DataFrame, fold_col: str) -> list:
    """The distinct fold ids (a handful of values)."""
    return sorted(r[0] for r in df.select(fold_col).distinct().where(F.col(fold_col).isNotNull()).collect())


def _hit(label_col: str, prediction_col: str):
    return (F.col(label_col).cast("double") == F.col(prediction_col).cast("double")).cast("double")


def cross_validate(df: DataFrame, estimator, fold_col: str, label_col: str = "label",
                   prediction_col: str = "prediction", workers: int = 8) -> DataFrame:
    """Accuracy of a ``pyspark.ml`` classifier under k-fold cross-validation: one row per fold
    (model fitted on the other folds, scored on this one) with its rows and accuracy, and the
    unweighted mean over folds.  Folds are fitted concurrently; each fold's score is one
    aggregate, so only k rows reach the driver."""
    folds = _fold_ids(df, fold_col)

    def one(f):
        model = estimator.fit(df.where(F.col(fold_col) != f))
        held = model.transform(df.where(F.col(fold_col) == f))
        r = held.agg(F.count(F.lit(1)).alias("n"), F.avg(_hit(label_col, prediction_col)).alias("a")).first()
        return (f, int(r["n"]), r["a"])

    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(folds)))) as pool:
        rows = list(pool.map(one, folds))
    scored = [a for _, _, a in rows if a is not None]
    mean = sum(scored) / len(scored) if scored else None
    return df.sparkSession.createDataFrame([(int(f), n, a, mean) for f, n, a in rows],
                                           "fold int, rows bigint, accuracy double, mean_accuracy double")


def validation_curve(df: DataFrame, estimator, param, values: Sequence[float], fold_col: str, label_col: str = "label",
                     prediction_col: str = "prediction") -> DataFrame:
    """Training and validation accuracy of a ``pyspark.ml`` classifier at each value of
    ``param`` under k-fold cross-validation: mean and population deviation over the folds.
    Per fold, the values are fitted together (``fitMultiple``) and every model scores all
    rows in one aggregate that splits them into fitting and held-out rows."""
    folds = _fold_ids(df, fold_col)
    maps = [{param: v} for v in values]
    per_value: dict[int, list[tuple[float, float]]] = {i: [] for i in range(len(values))}
    for f in folds:
        for i, model in estimator.fitMultiple(df.where(F.col(fold_col) != f), maps):
            hit = _hit(label_col, prediction_col)
            r = model.transform(df).agg(F.avg(F.when(F.col(fold_col) != f, hit)).alias("t"),
                                        F.avg(F.when(F.col(fold_col) == f, hit)).alias("v")).first()
            per_value[i].append((r["t"], r["v"]))
    rows = []
    for i, v in enumerate(values):
        tr = np.array([t for t, _ in per_value[i] if t is not None], dtype=float)
        va = np.array([x for _, x in per_value[i] if x is not None], dtype=float)
        rows.append((float(v), float(tr.mean()) if tr.size else None, float(tr.std()) if tr.size else None,
                     float(va.mean()) if va.size else None, float(va.std()) if va.size else None))
    return df.sparkSession.createDataFrame(
        rows, "value double, train_mean double, train_std double, valid_mean double, valid_std double")


def holdout_grid(train: DataFrame, test: DataFrame, estimator, grid: Sequence[dict], label_col: str = "label",
                 prediction_col: str = "prediction") -> DataFrame:
    """Test accuracy of a ``pyspark.ml`` classifier fitted on ``train`` at every parameter
    map of ``grid`` (as from ``ParamGridBuilder``): one row per map, with its parameters as
    text.  The maps are fitted together (``fitMultiple``)."""
    rows = []
    for i, model in estimator.fitMultiple(train, list(grid)):
        acc = model.transform(test).agg(F.avg(_hit(label_col, prediction_col))).first()[0]
        params = ", ".join(f"{p.name}={v}" for p, v in sorted(grid[i].items(), key=lambda kv: kv[0].name))
        rows.append((i, params, acc))
    return train.sparkSession.createDataFrame(sorted(rows), "grid_index int, params string, test_accuracy double")
