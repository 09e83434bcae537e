"""Logistic models: unpenalised binomial GLMs and L2-penalised logistic regression.

Fits run in MLlib (``GeneralizedLinearRegression`` by IRLS, ``LogisticRegression`` by
L-BFGS); each iteration is one distributed aggregate over the rows.  The design is built from
column expressions (:mod:`tablelens.operators.encoding`), so R-style treatment coding and
interactions need no formula parser.  What returns to Python is bounded by the model: the
coefficients, their standard errors and, when asked, the p x p information matrix, which is
itself one aggregate of ``sum(w * x_i * x_j)``.  Fitted probabilities are column expressions
(``1 / (1 + exp(-x'b))``), evaluated in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.operators.encoding import Design


@dataclass
class GlmFit:
    terms: list[str]
    estimates: list[float | None]
    std_errors: list[float | None]
    deviance: float
    null_deviance: float
    n: int
    aic: float
    df_residual: int
    df_null: int

    @property
    def rank(self) -> int:
        return sum(b is not None for b in self.estimates)


def _design_frame(df: DataFrame, label: Column, design: Design) -> tuple[DataFrame, list[str]]:
    cols = [(name, expr) for name, expr in design.columns if name != "intercept"]
    aliases = [f"__x{i}" for i in range(len(cols))]
    frame = df.select(label.cast("double").alias("__y"), *[expr.alias(a) for a, (_, expr) in zip(aliases, cols)])
    frame = frame.dropna()
    return frame, aliases


def linear_predictor(design: Design, estimates: Sequence[float]) -> Column:
    """``x'b`` as a column expression."""
    expr = F.lit(0.0)
    for (_, col), b in zip(design.columns, estimates):
        if b is not None:
            expr = expr + col * F.lit(float(b))
    return expr


def probability(design: Design, estimates: Sequence[float]) -> Column:
    """Fitted probability ``1 / (1 + exp(-x'b))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_predictor(design, estimates)))


def score_rows(df: DataFrame, design: Design, estimates: Sequence[float], cutoff: float = 0.5,
               classes: Sequence = (0, 1), prob: str = "probability", pred: str = "predicted") -> DataFrame:
    """Add the fitted positive-class probability and the predicted class: ``classes[1]`` when
    the probability exceeds ``cutoff``, else ``classes[0]`` (null when a design value is)."""
    p = probability(design, estimates)
    label = F.when(p > F.lit(float(cutoff)), F.lit(classes[1])).when(p.isNotNull(), F.lit(classes[0]))
    return df.withColumns({prob: p, pred: label})


def dependent_columns(data: DataFrame, features: str) -> set[int]:
    """Positions of the vector entries that are constant or a linear combination of earlier
    ones and a constant, from one correlation matrix."""
    r = Correlation.corr(data, features).first()[0].toArray()
    dependent, kept, factor = set(), [], np.zeros_like(r)
    for j in range(len(r)):
        # The next row of a Cholesky factor; what is left of the diagonal is the new variance.
        row = np.zeros(len(kept))
        for i, k in enumerate(kept):
            row[i] = (r[j, k] - row[:i] @ factor[i, :i]) / factor[i, i]
        rest = 1.0 - row @ row
        if np.isfinite(rest) and rest > 1e-9 and (len(r) == 1 or np.isfinite(np.delete(r[j], j)).any()):
            factor[len(kept), :len(kept)], factor[len(kept), len(kept)] = row, math.sqrt(rest)
            kept.append(j)
        else:
            dependent.add(j)
    return dependent


def fit_logit_glm(df: DataFrame, label: Column, design: Design, max_iter: int = 50, tol: float = 1e-10) -> GlmFit:
    """Unpenalised binomial GLM with logit link (maximum likelihood, IRLS).

    ``design`` must start with the intercept.  Rows with a null label or design value are
    left out.  Estimates are returned in design order, intercept first.  A column that depends
    on earlier ones can't be estimated: it is left out of the fit, its estimate and error are
    None, and it doesn't count in the degrees of freedom.
    """
    frame, aliases = _design_frame(df, label, design)
    data = VectorAssembler(inputCols=aliases, outputCol="__features").transform(frame).select("__y", "__features")
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        glr = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="__y", featuresCol="__kept",
                                          fitIntercept=True, maxIter=max_iter, tol=tol, regParam=0.0)
        dependent = dependent_columns(data, "__features") if aliases else set()
        kept = [i for i in range(len(aliases)) if i not in dependent]
        model = glr.fit(VectorSlicer(inputCol="__features", outputCol="__kept", indices=kept).transform(data))
        s = model.summary
        se = list(s.coefficientStandardErrors)
        estimates, errors = [None] * (len(aliases) + 1), [None] * (len(aliases) + 1)
        estimates[0], errors[0] = float(model.intercept), float(se[-1])
        for i, c, v in zip(kept, model.coefficients, se):
            estimates[i + 1], errors[i + 1] = float(c), float(v)
        return GlmFit(
            terms=design.names, estimates=estimates, std_errors=errors, deviance=float(s.deviance),
            null_deviance=float(s.nullDeviance), n=int(s.numInstances), aic=float(s.aic),
            df_residual=int(s.residualDegreeOfFreedom), df_null=int(s.residualDegreeOfFreedomNull),
        )
    finally:
        data.unpersist()


def information_matrix(df: DataFrame, design: Design, estimates: Sequence[float], weighted: bool = True) -> np.ndarray:
    """``X'WX`` with ``W = p(1 - p)`` at the given estimates (``X'X`` when not weighted), from
    one aggregate of the p(p+1)/2 distinct products."""
    p = probability(design, estimates)
    w = p * (F.lit(1.0) - p) if weighted else F.lit(1.0)
    cols = [c for _, c in design.columns]
    k = len(cols)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    staged = df.select(w.alias("__w"), *[c.alias(f"__x{i}") for i, c in enumerate(cols)]).dropna()
    row = staged.agg(*[F.sum(F.col("__w") * F.col(f"__x{i}") * F.col(f"__x{j}")).alias(f"g{n}") for n, (i, j) in enumerate(pairs)]).first()
    g = np.zeros((k, k))
    for n, (i, j) in enumerate(pairs):
        g[i, j] = g[j, i] = float(row[f"g{n}"] or 0.0)
    return g


def normal_p(z: float) -> float:
    """Two-sided standard-normal p-value."""
    return math.erfc(abs(z) / math.sqrt(2.0)) if z == z else float("nan")


@dataclass
class LogisticFit:
    terms: list[str]
    estimates: list[float]
    n: int


def fit_logistic(df: DataFrame, label: Column, design: Design, C: float = 1.0, max_iter: int = 1000,
                 tol: float = 1e-12) -> LogisticFit:
    """L2-penalised logistic regression that minimises
    ``sum(log-loss) + ||b||^2 / (2C)`` over unscaled features (intercept not penalised).

    MLlib minimises ``mean(log-loss) + regParam / 2 * ||b||^2``, so ``regParam = 1 / (C n)``
    with ``standardization=False`` is the same optimum.
    """
    frame, aliases = _design_frame(df, label, design)
    data = VectorAssembler(inputCols=aliases, outputCol="__features").transform(frame).select("__y", "__features")
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = data.count()
        if n == 0:
            return LogisticFit(terms=design.names, estimates=[0.0] * len(design.names), n=0)
        lr = LogisticRegression(labelCol="__y", featuresCol="__features", regParam=1.0 / (C * max(n, 1)),
                                elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol,
                                family="binomial")
        model = lr.fit(data)
        estimates = [float(model.intercept)] + [float(c) for c in model.coefficients]
        return LogisticFit(terms=design.names, estimates=estimates, n=n)
    finally:
        data.unpersist()


Z_975 = 1.959963984540054


def coefficient_table(spark, fit: GlmFit, interval: bool = False) -> DataFrame:
    """One row per term: estimate, standard error, z, two-sided p (and the 95% interval when
    ``interval``), with the deviances, degrees of freedom and AIC repeated on every row."""
    rows = []
    for term, b, se in zip(fit.terms, fit.estimates, fit.std_errors):
        if b is None:
            figures = (None,) * 6
        else:
            z = b / se if se else float("nan")
            figures = (b, se, z, normal_p(z), b - Z_975 * se, b + Z_975 * se)
        rows.append((term, *figures,
                     fit.null_deviance, fit.deviance, fit.df_null, fit.df_residual, fit.aic))
    schema = ("term string, estimate double, std_error double, z double, p double, ci_low double, ci_high double, "
              "null_deviance double, residual_deviance double, df_null bigint, df_residual bigint, aic double")
    table = spark.createDataFrame(rows, schema)
    return table if interval else table.drop("ci_low", "ci_high")


def odds_ratios(spark, terms: Sequence[str], estimates: Sequence[float]) -> DataFrame:
    """Term, coefficient and odds ratio ``exp(coefficient)``."""
    return spark.createDataFrame(list(zip(terms, [None if b is None else float(b) for b in estimates])), "term string, coefficient double").withColumn(
        "odds_ratio", F.exp("coefficient"))
