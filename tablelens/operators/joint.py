"""Logistic models fitted together: a Newton step of all models is one pass over the rows.

Rows carry the plain variables and indicators that any model uses, each once.  A model's columns are
products of these, made inside the tasks, so models that share variables read them together.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.operators.encoding import design_matrix
from tablelens.operators.glm import GlmFit
from tablelens.session import write_table

MOST_INDICATORS = 50  # told apart by the bits of a double
ROWS_ALIKE = 20  # rows with the same indicators, on average, from which it pays to take them together
DEPENDENT = 1e-9  # share of a column's squares that earlier columns must leave unexplained


class Model(NamedTuple):
    """Each column as the positions of the values that it multiplies (none: the intercept), and the
    period whose earlier rows are fitted."""

    columns: list[tuple[int, ...]]
    before: int = 1


class Fit(NamedTuple):
    estimates: np.ndarray  # NaN for columns that depend on earlier ones
    information: np.ndarray  # of the other columns, at the last step
    loss: float


def _alike(batches, at_once: int = 4_000_000):
    """Rows with the same indicators (values that are all 0 or 1) together, in the order of their periods: which
    values are indicators, which values aren't 0 for that, and the periods, labels and values of the rows.

    Where too few rows are alike, no value is taken for an indicator and all rows come together."""
    held, size = [], 0
    for batch in itertools.chain(batches, [None]):
        if batch is not None and batch.num_rows:
            held.append(batch)
            size += len(batch["x"].flatten())
        if size >= at_once or (batch is None and held):
            table, held, size = pa.Table.from_batches(held), [], 0
            values = np.concatenate([c.flatten().to_numpy() for c in table["x"].chunks]).reshape(len(table), -1)
            period, y = table["period"].to_numpy(), table["y"].to_numpy()
            indicator = ((values == 0) | (values == 1)).all(axis=0)
            indicator[np.flatnonzero(indicator)[MOST_INDICATORS:]] = False
            code = values[:, indicator] @ 2.0 ** np.arange(indicator.sum())
            if len(np.unique(code)) * ROWS_ALIKE > len(code):
                indicator[:], code[:] = False, 0
            order = np.lexsort((period, code))
            bounds = np.flatnonzero(np.diff(code[order])) + 1
            for rows in np.split(order, bounds):
                yield indicator, ~indicator | (values[rows[0]] != 0), period[rows], y[rows], values[rows]


def _reduced(model: Model, indicator: np.ndarray, on: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, ...]]]:
    """The columns that aren't 0 for the given indicators, which product of other values each equals
    there, and these products.  Many columns are equal there, so few products are left."""
    parts, at, part = {(): 0}, [], []
    for i, column in enumerate(model.columns):
        if all(on[v] for v in column):
            at.append(i)
            part.append(parts.setdefault(tuple(v for v in column if not indicator[v]), len(parts)))
    return np.array(at, int), np.array(part, int), [*parts]


def _sums(rows: DataFrame, models: dict[int, tuple[Model, np.ndarray]]) -> dict[int, np.ndarray]:
    """Log-loss, gradient and Hessian of each model at its coefficients.  ``rows`` holds ``period``
    (a number), ``y`` and the array ``x``."""
    lengths = {m: 1 + len(b) + len(b) ** 2 for m, (_, b) in models.items()}

    def add_up(batches):
        sums = {m: np.zeros(n) for m, n in lengths.items()}
        for indicator, on, period, y, values in _alike(batches):
            for m, (model, b) in models.items():
                n, k = np.searchsorted(period, model.before), len(b)  # rows of earlier periods come first
                if not n:
                    continue
                at, part, parts = _reduced(model, indicator, on)
                x = np.column_stack([values[:n, list(c)].prod(axis=1) for c in parts])
                margin = x @ np.bincount(part, b[at], len(parts))
                p = np.exp(-np.logaddexp(0, -margin))
                sums[m][0] += (np.logaddexp(0, margin) - y[:n] * margin).sum()
                sums[m][1:1 + k][at] += (x.T @ (p - y[:n]))[part]
                sums[m][1 + k:].reshape(k, k)[np.ix_(at, at)] += ((x.T * (p * (1 - p))) @ x)[np.ix_(part, part)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array([*sums], np.int32), [*lengths.values()])), pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths.values()])),
             pa.array(np.concatenate([*sums.values()]))], names=["model", "at", "value"])

    total = {m: np.zeros(n) for m, n in lengths.items()}
    added = rows.mapInArrow(add_up, "model int, at int, value double").groupBy("model", "at").agg(F.sum("value").alias("value")).toArrow()
    number, at, value = (added[c].to_numpy() for c in ("model", "at", "value"))
    for m in total:
        total[m][at[number == m]] = value[number == m]
    return total


def _independent(hessian: np.ndarray) -> list[int]:
    """The columns that are no linear combination of earlier ones."""
    scale = np.sqrt(np.maximum(np.diag(hessian), 1e-300))
    r, kept = hessian / np.outer(scale, scale), []
    factor = np.zeros_like(r)
    for j in range(len(r)):
        row = np.zeros(len(kept))
        for i, k in enumerate(kept):
            row[i] = (r[j, k] - row[:i] @ factor[i, :i]) / factor[i, i]
        rest = r[j, j] - row @ row
        if hessian[j, j] > 0 and rest > DEPENDENT:
            factor[len(kept), :len(kept)], factor[len(kept), len(kept)] = row, math.sqrt(rest)
            kept.append(j)
    return kept


def fit_jointly(rows: DataFrame, models: Sequence[Model], max_iter: int = 50, tol: float = 1e-12) -> list[Fit]:
    """Unpenalised maximum-likelihood fits of all models."""
    start = _sums(rows, {m: (model, np.zeros(len(model.columns))) for m, model in enumerate(models)})
    kept = {m: _independent(s[1 + len(models[m].columns):].reshape(len(models[m].columns), -1)) for m, s in start.items()}
    reduced = {m: Model([models[m].columns[i] for i in kept[m]], models[m].before) for m in kept}
    at, last, fits = {m: np.zeros(len(k)) for m, k in kept.items()}, {}, {}
    unfinished = {m for m in kept if kept[m]}
    for _ in range(max_iter):
        if not unfinished:
            break
        for m, s in _sums(rows, {m: (reduced[m], at[m]) for m in sorted(unfinished)}).items():
            if m in last and s[0] > last[m][1] * (1 + 1e-12):
                before, loss, step = last[m]
                last[m], at[m] = (before, loss, step / 2), before + step / 2  # too far: try half the step
                continue
            k = len(at[m])
            gradient, hessian = s[1:1 + k], s[1 + k:].reshape(k, k)
            scale = 1 / np.sqrt(np.maximum(np.diag(hessian), 1e-300))
            step = -scale * np.linalg.lstsq(hessian * np.outer(scale, scale), scale * gradient, rcond=1e-13)[0]
            fits[m] = (at[m], hessian, s[0])
            if -gradient @ step <= tol * max(1.0, s[0]):
                unfinished.discard(m)
                continue
            last[m], at[m] = (at[m], s[0], step), at[m] + step
    out = []
    for m, model in enumerate(models):
        estimates = np.full(len(model.columns), np.nan)
        b, information, loss = fits.get(m, (np.zeros(0), np.zeros((0, 0)), 0.0))
        estimates[kept[m]] = b
        out.append(Fit(estimates, information, float(loss)))
    return out


def fit_models(df: DataFrame, label: Column, term_lists: Mapping[str, Sequence[tuple[str, ...]]],
               factors: Mapping[str, Sequence[str]]) -> dict[str, GlmFit]:
    """Unpenalised logistic fits of several models, by name, from the same passes.

    Columns and their names are those of ``design_matrix``.  Rows with a null label or a null in any
    numeric variable are left out of every model."""
    variables = list(dict.fromkeys(v for terms in term_lists.values() for term in terms for v in term))
    plain = {v: design_matrix([(v,)], dict(factors), intercept=False).columns for v in variables}
    first = dict(zip(plain, itertools.accumulate([0, *[len(c) for c in plain.values()]])))
    x = F.array(*[column for columns in plain.values() for _, column in columns])
    staged = df.select(F.lit(0).alias("period"), label.cast("double").alias("y"), x.alias("x"))
    rows = write_table(staged.where(F.col("y").isNotNull() & ~F.exists("x", lambda v: v.isNull())), "model_rows")
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("y"), F.lit(0.0)).alias("ones")).first()
    models, names = [], []
    for terms in term_lists.values():
        columns: dict[str, tuple[int, ...]] = {"intercept": ()}
        for term in terms:
            for chosen in itertools.product(*[range(len(plain[v])) for v in term]):
                columns.setdefault(":".join(plain[v][i][0] for v, i in zip(term, chosen)), tuple(first[v] + i for v, i in zip(term, chosen)))
        names.append([*columns])
        models.append(Model([*columns.values()]))
    n, ones = totals.n, totals.ones
    null_deviance = -2 * sum(c * math.log(c / n) for c in (ones, n - ones) if c)
    out = {}
    for name, terms, fit in zip(term_lists, names, fit_jointly(rows, models)):
        known = ~np.isnan(fit.estimates)
        errors = np.full(len(terms), np.nan)
        scale = 1 / np.sqrt(np.maximum(np.diag(fit.information), 1e-300))
        errors[known] = scale * np.sqrt(np.diag(np.linalg.pinv(fit.information * np.outer(scale, scale), rcond=1e-13)))
        rank = int(known.sum())
        as_list = lambda values: [float(v) if k else None for v, k in zip(values, known)]
        out[name] = GlmFit(terms=terms, estimates=as_list(fit.estimates), std_errors=as_list(errors), deviance=2 * fit.loss, null_deviance=null_deviance,
                           n=n, aic=2 * fit.loss + 2 * rank, df_residual=n - rank, df_null=n - 1)
    return out
