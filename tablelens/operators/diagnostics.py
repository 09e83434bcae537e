"""Model diagnostics: variance inflation, generalised variance inflation, likelihood-ratio
and pseudo-R-squared figures, analysis of deviance and the paired t-test.

Gram and information matrices come from one Spark aggregate; their p x p algebra runs on
the driver with NumPy, which is bounded by the number of design columns.  Tail
probabilities are JVM expressions (:mod:`tablelens.functions.stats`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.stats import chi2_upper_tail, t_two_sided_p
from tablelens.operators.encoding import Design
from tablelens.operators.glm import information_matrix
from tablelens.operators.joint import fit_models


def gram_matrix(df: DataFrame, cols: Sequence[str], centered: bool = False) -> np.ndarray:
    """``X'X`` of the given columns (covariance-scaled cross products when ``centered``)."""
    k = len(cols)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    staged = df.select(*[F.col(c).cast("double").alias(f"__x{i}") for i, c in enumerate(cols)]).dropna()
    aggs = [F.sum(F.col(f"__x{i}") * F.col(f"__x{j}")).alias(f"g{n}") for n, (i, j) in enumerate(pairs)]
    aggs += [F.sum(f"__x{i}").alias(f"s{i}") for i in range(k)] + [F.count(F.lit(1)).alias("n")]
    row = staged.agg(*aggs).first()
    g = np.zeros((k, k))
    for n, (i, j) in enumerate(pairs):
        g[i, j] = g[j, i] = float(row[f"g{n}"] or 0.0)
    if centered:
        s = np.array([float(row[f"s{i}"] or 0.0) for i in range(k)])
        g = g - np.outer(s, s) / max(int(row["n"]), 1)
    return g


def vif_values(g: np.ndarray) -> list[float | None]:
    """``VIF_i = G_ii * inv(G)_ii``; all null when G is singular.

    Computed on the unit-diagonal form ``D^-1/2 G D^-1/2`` (same VIFs), so columns on very
    different scales (dollars against 0/1 indicators) do not look singular."""
    if g.size == 0:
        return []
    d = np.diag(g)
    if np.any(d <= 0):
        return [None] * g.shape[0]
    s = g / np.sqrt(np.outer(d, d))
    if np.linalg.matrix_rank(s) < s.shape[0]:
        return [None] * g.shape[0]
    inv = np.linalg.inv(s)
    return [float(inv[i, i]) for i in range(s.shape[0])]


def vif(df: DataFrame, cols: Sequence[str], centered: bool = False) -> DataFrame:
    """Variance inflation factor of each column (uncentred unless ``centered``)."""
    values = vif_values(gram_matrix(df, cols, centered))
    return df.sparkSession.createDataFrame(list(zip(cols, values)), "feature string, vif double")


def gvif_values(cov: np.ndarray, groups: Sequence[Sequence[int]]) -> list[tuple[float, int, float]]:
    """(GVIF, df, GVIF^(1/(2 df))) per group of columns of a covariance matrix without the
    intercept (Fox and Monette's generalised variance inflation)."""
    d = np.sqrt(np.diag(cov))
    r = cov / np.outer(d, d)
    det_all = np.linalg.det(r)
    out = []
    for cols in groups:
        rest = [i for i in range(r.shape[0]) if i not in cols]
        det_term = np.linalg.det(r[np.ix_(cols, cols)])
        det_rest = np.linalg.det(r[np.ix_(rest, rest)]) if rest else 1.0
        g = float(det_term * det_rest / det_all)
        out.append((g, len(cols), float(g ** (1.0 / (2 * len(cols))))))
    return out


def paired_t_test(df: DataFrame, a: str, b: str, by: Sequence[str] | None = None, alpha: float = 0.05) -> DataFrame:
    """Two-sided paired t-test of ``a - b``, over the whole table or within each ``by`` group:
    n, mean difference, t, p and whether the difference is significant at ``alpha`` (t, p and
    the verdict are null when the differences do not vary)."""
    by = list(by or [])
    d = F.col(a) - F.col(b)
    grouped = df.groupBy(*by) if by else df.groupBy()
    stats = grouped.agg(F.count(d).alias("n"), F.avg(d).alias("mean_diff"), F.stddev_samp(d).alias("sd"))
    t = F.when(F.col("sd") > 0, F.col("mean_diff") / (F.col("sd") / F.sqrt(F.col("n"))))
    out = stats.withColumn("t", t).withColumn("p", t_two_sided_p(F.col("t"), F.col("n") - 1))
    return out.withColumn("significant", F.col("p") < F.lit(float(alpha)))


def log_likelihoods(df: DataFrame, y: Column, p: Column, eps: float = 1e-15) -> DataFrame:
    """One row: n, llh of the fitted probabilities and llh of the intercept-only model."""
    pc = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    ll = y * F.log(pc) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - pc)
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.sum(ll).alias("llh"), F.sum(y).alias("k"))
    ybar = F.col("k") / F.col("n")
    null = F.col("k") * F.log(ybar) + (F.col("n") - F.col("k")) * F.log(F.lit(1.0) - ybar)
    return agg.withColumn("llh_null", F.when((F.col("k") > 0) & (F.col("k") < F.col("n")), null).otherwise(F.lit(0.0)))


def pseudo_r2(df: DataFrame, y: Column, p: Column) -> DataFrame:
    """llh, llh_null, G2, McFadden, maximum-likelihood and Cragg-Uhler R-squared."""
    ll = log_likelihoods(df, y, p)
    g2 = F.lit(2.0) * (F.col("llh") - F.col("llh_null"))
    r2ml = F.lit(1.0) - F.exp(-g2 / F.col("n"))
    return ll.select(
        "llh", "llh_null", g2.alias("g2"), (F.lit(1.0) - F.col("llh") / F.col("llh_null")).alias("mcfadden"),
        r2ml.alias("r2_ml"), (r2ml / (F.lit(1.0) - F.exp(F.lit(2.0) * F.col("llh_null") / F.col("n")))).alias("r2_cu"),
    )


def chi_square_test(statistic: Column, df_: Column) -> Column:
    """Upper-tail probability of a chi-square statistic."""
    return chi2_upper_tail(statistic, df_)


def null_deviance_test(spark, null_deviance: float, residual_deviance: float, df_: int) -> DataFrame:
    """Likelihood-ratio test of a fitted model against the intercept-only model."""
    row = spark.createDataFrame([(float(null_deviance), float(residual_deviance), int(df_))],
                                "null_deviance double, residual_deviance double, df int")
    chi = F.col("null_deviance") - F.col("residual_deviance")
    return row.select("null_deviance", "residual_deviance", chi.alias("chi_square"), "df", chi2_upper_tail(chi, F.col("df")).alias("p"))


def likelihood_ratio_test(df: DataFrame, y: Column, p: Column, n_params: int) -> DataFrame:
    """Likelihood-ratio test of scored rows against the intercept-only model: null and
    residual deviance (-2 log-likelihood), their difference and its chi-square p on
    ``n_params`` degrees of freedom (the model's coefficients besides the intercept), from one
    aggregate over the rows."""
    ll = log_likelihoods(df, y, p)
    chi = F.lit(2.0) * (F.col("llh") - F.col("llh_null"))
    return ll.select((F.lit(-2.0) * F.col("llh_null")).alias("null_deviance"),
                     (F.lit(-2.0) * F.col("llh")).alias("residual_deviance"), chi.alias("chi_square"),
                     F.lit(int(n_params)).alias("df"), chi2_upper_tail(chi, F.lit(int(n_params))).alias("p"))


def compare_deviance(spark, fits: dict, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Analysis of deviance between pairs of fitted models (first minus second).  ``p`` is the
    chi-square tail of the change signed by the parameter difference; it is null when the
    models have as many parameters or the signed change is negative."""
    rows = []
    for a, b in pairs:
        fa, fb = fits[a], fits[b]
        rows.append((a, b, fa.deviance, fb.deviance, fa.df_residual, fb.df_residual, fa.deviance - fb.deviance, fb.rank - fa.rank))
    table = spark.createDataFrame(rows, "model_a string, model_b string, deviance_a double, deviance_b double, "
                                        "df_residual_a bigint, df_residual_b bigint, deviance_change double, df_change int")
    signed = F.col("deviance_change") * F.signum(F.col("df_change"))
    p = F.when((F.col("df_change") != 0) & (signed >= 0), chi2_upper_tail(signed, F.abs(F.col("df_change"))))
    return table.withColumn("p", p)


def gvif(df: DataFrame, design: Design, estimates: Sequence[float], terms: Sequence[str]) -> DataFrame:
    """Generalised variance inflation of each term of a fitted logistic model: GVIF, its
    degrees of freedom (the term's design columns) and GVIF^(1/(2 df)).  The inverse
    information matrix comes from one aggregate over the rows."""
    cov = np.linalg.inv(information_matrix(df, design, estimates))[1:, 1:]
    names = design.names[1:]
    groups = [[i for i, n in enumerate(names) if design.term_of[n] == term] for term in terms]
    rows = [(term, g, d, adj) for term, (g, d, adj) in zip(terms, gvif_values(cov, groups))]
    return df.sparkSession.createDataFrame(rows, "term string, gvif double, df int, adjusted double")


def analysis_of_deviance(df: DataFrame, label: Column, term_lists: Mapping[str, Sequence[tuple[str, ...]]],
                         factors: Mapping[str, Sequence[str]], pairs: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Fit each named model (unpenalised logistic, all together) and compare pairs of them by
    the change in deviance and parameters with its chi-square p; by default each model
    against the next, as an analysis-of-deviance table lists them."""
    fits = fit_models(df, label, term_lists, factors)
    names = list(term_lists)
    return compare_deviance(df.sparkSession, fits, pairs if pairs is not None else list(zip(names, names[1:])))
