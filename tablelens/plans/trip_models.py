"""Rider-type models of the prepared trips: the chosen logistic GLM with its diagnostics and
evaluation, the analysis of deviance over the candidate models, and a pruned
classification tree under five-fold cross-validation.

The chosen model is ``rideable_type * ride_duration_mins + distance_miles +
start_time_period + day_type`` with baselines classic_bike, Afternoon and weekday; it models
the probability that a ride is a member's.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.stats import chi2_upper_tail, normal_two_sided_p
from tablelens.operators import diagnostics, evaluate, pruned_trees, trees
from tablelens.operators.encoding import Design, crossed, design_matrix
from tablelens.operators.profile import level_list
from tablelens.operators.glm import GlmFit, coefficient_table, fit_logit_glm, odds_ratios, probability, score_rows
from tablelens.operators.growing import score_next_period
from tablelens.operators.joint import fit_models
from tablelens.operators.sampling import random_folds
from tablelens.plans.tables import monthly_trips, prepared_trips
from tablelens.session import remembered

SEED = 42
TYPE, DUR, DIST, PERIOD, DAY = "rideable_type", "ride_duration_mins", "distance_miles", "start_time_period", "day_type"
BASELINES = {TYPE: "classic_bike", PERIOD: "Afternoon", DAY: "weekday"}
CHOSEN_TERMS = [(TYPE,), (DUR,), (TYPE, DUR), (DIST,), (PERIOD,), (DAY,)]
# Candidate models of the deviance analysis, as term lists (a*b = all products).
CANDIDATES = {
    "m1": [(DUR,)],
    "m2": [(TYPE,), (DUR,)],
    "m3": [(TYPE,), (DUR,), (DAY,)],
    "m4": [(TYPE,), (DIST,), (DUR,), (DAY,)],
    "m5": crossed(TYPE, DUR),
    "m6": crossed(TYPE, DUR, DAY),
    "m7": crossed(TYPE, DIST, DUR, DAY),
    "m8": crossed(TYPE, DIST, DUR, DAY, PERIOD),
    "m9": [(TYPE,), (DIST,), (DUR,), (DAY,), (PERIOD,)],
    "m10": [(TYPE,), (DUR,), (TYPE, DUR), (DIST,), (PERIOD,), (DAY,)],
    "m11": [(DIST,), (TYPE,), (DUR,), (TYPE, DUR), (DAY,)],
}
COMPARISONS = [("m1", "m2"), ("m2", "m3"), ("m3", "m4"), ("m4", "m5"), ("m5", "m6"), ("m6", "m7"), ("m7", "m8"),
               ("m8", "m9"), ("m4", "m9"), ("m9", "m10"), ("m4", "m11"), ("m11", "m10"), ("m4", "m10")]
# Term groups of the chosen model for generalised variance inflation.
GVIF_TERMS = [TYPE, DUR, DIST, PERIOD, DAY, f"{TYPE}:{DUR}"]


def member():
    """1.0 for a member's ride, 0.0 for a casual rider's, null otherwise."""
    return F.when(F.col("member_casual") == "member", F.lit(1.0)).when(F.col("member_casual") == "casual", F.lit(0.0))


def _factors(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    def build():
        prepared = prepared_trips(spark, data_dir)
        out = {}
        for var, base in BASELINES.items():
            out[var] = [base] + [lv for lv in level_list(prepared, var) if lv != base]
        return out

    return remembered(spark, "trip_factors", data_dir, build)


def chosen_design(spark: SparkSession, data_dir: str) -> Design:
    return design_matrix(CHOSEN_TERMS, _factors(spark, data_dir))


def chosen_fit(spark: SparkSession, data_dir: str) -> GlmFit:
    return remembered(spark, "trip_chosen_fit", data_dir,
                      lambda: fit_logit_glm(prepared_trips(spark, data_dir), member(), chosen_design(spark, data_dir)))


def scored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared trips with y (1 = member) and the chosen model's in-sample probability."""
    design, fit = chosen_design(spark, data_dir), chosen_fit(spark, data_dir)
    return prepared_trips(spark, data_dir).withColumns({"y": member().cast("int"), "p": probability(design, fit.estimates)})


def trip_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment-coded design columns of the chosen model, one row per (ride, term)."""
    design = chosen_design(spark, data_dir)
    entries = [F.struct(F.lit(name).alias("term"), expr.cast("double").alias("value")) for name, expr in design.columns]
    return prepared_trips(spark, data_dir).select("ride_id", F.inline(F.array(*entries)), member().cast("int").alias("y"))


def trip_glm_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood coefficients of the chosen model with deviances and AIC."""
    return coefficient_table(spark, chosen_fit(spark, data_dir))


def trip_lr_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood-ratio test of the chosen model against the intercept-only model."""
    fit = chosen_fit(spark, data_dir)
    return diagnostics.null_deviance_test(spark, fit.null_deviance, fit.deviance, fit.rank - 1)


def trip_pseudo_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo R-squared figures of the chosen model."""
    scored = scored_trips(spark, data_dir)
    return diagnostics.pseudo_r2(scored, F.col("y").cast("double"), F.col("p"))


def trip_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member probability of each prepared trip and the predicted rider type at cutoff 0.5."""
    design, fit = chosen_design(spark, data_dir), chosen_fit(spark, data_dir)
    scored = score_rows(prepared_trips(spark, data_dir), design, fit.estimates, 0.5, ("casual", "member"))
    return scored.select("ride_id", "member_casual", "probability", "predicted")


def trip_confusion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion-matrix statistics in sample at cutoffs 0.5 and 0.61, member positive."""
    counts = evaluate.threshold_counts(scored_trips(spark, data_dir), "y", "p", [(0.5, False), (0.61, False)])
    stats = evaluate.confusion_stats(counts)
    return stats.select("cutoff", "tp", "fn", "fp", "tn", "accuracy", "kappa", "sensitivity", "specificity", "ppv", "npv",
                        "prevalence", "balanced_accuracy", "nir", "p_acc_gt_nir", "mcnemar_p", "ci_low", "ci_high")


SWEEP_CUTOFFS = [round(0.30 + 0.05 * i, 2) for i in range(11)]


def trip_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, sensitivity, specificity and error rates at cutoffs 0.30, 0.35, ..., 0.80."""
    return evaluate.threshold_sweep(scored_trips(spark, data_dir), "y", "p", SWEEP_CUTOFFS)


def trip_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points at every distinct probability and the AUC of the chosen model, in sample."""
    return evaluate.roc_curve(scored_trips(spark, data_dir), "y", "p")


def trip_gvif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generalised variance inflation of each term of the chosen model, from the inverse
    information matrix (one aggregate over the trips)."""
    design, fit = chosen_design(spark, data_dir), chosen_fit(spark, data_dir)
    return diagnostics.gvif(prepared_trips(spark, data_dir), design, fit.estimates, GVIF_TERMS)


def _candidate_fits(spark: SparkSession, data_dir: str) -> dict[str, GlmFit]:
    """The eleven candidate models, fitted together once per session."""
    return remembered(spark, "trip_candidate_fits", data_dir,
                      lambda: fit_models(prepared_trips(spark, data_dir), member(), CANDIDATES, _factors(spark, data_dir)))


def trip_deviance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square analysis of deviance between the candidate models."""
    return diagnostics.compare_deviance(spark, _candidate_fits(spark, data_dir), COMPARISONS)


def _formula(terms) -> str:
    return " + ".join(":".join(t) for t in terms)


def trip_candidate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit statistics of each candidate rider-type model: its terms, number of
    coefficients, null and residual deviance with their degrees of freedom, and AIC."""
    rows = [(name, _formula(CANDIDATES[name]), fit.rank, fit.null_deviance, fit.deviance, fit.df_null, fit.df_residual,
             fit.aic) for name, fit in _candidate_fits(spark, data_dir).items()]
    return spark.createDataFrame(rows, "model string, terms string, coefficients int, null_deviance double, "
                                       "residual_deviance double, df_null bigint, df_residual bigint, aic double")


def trip_candidate_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of every candidate rider-type model: estimate, standard error,
    z and two-sided p of each term, one row per (model, term)."""
    tables = [coefficient_table(spark, fit).select(F.lit(name).alias("model"), "term", "estimate", "std_error", "z", "p")
              for name, fit in _candidate_fits(spark, data_dir).items()]
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


# ------------------------------------------------------------------ pruned tree, five folds

TREE_NUMERIC = [DIST, DUR]
TREE_CLASSES = ["casual", "member"]
TREE_DEPTH = 30
CP = 0.01
TREE_ARGS = {"cp": CP, "max_depth": TREE_DEPTH, "min_bucket": 7, "min_split": 20}
FOLDS = 5
INNER_FOLDS = 10


def _binned_trips(spark: SparkSession, data_dir: str) -> pruned_trees.BinnedRows:
    """Prepared trips counted by the binned features of the tree, rider type, fold and inner fold."""

    def build():
        factors = _factors(spark, data_dir)
        cats = {TYPE: factors[TYPE], PERIOD: factors[PERIOD], DAY: factors[DAY]}
        folded = random_folds(prepared_trips(spark, data_dir), "ride_id", FOLDS, SEED)
        folded = random_folds(folded, "ride_id", INNER_FOLDS, SEED + 1, "inner_fold")
        return pruned_trees.bin_rows(folded, "member_casual", TREE_CLASSES, TREE_NUMERIC, cats, "fold", "inner_fold")

    return remembered(spark, "binned_trips", data_dir, build)


def trip_tree_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold accuracy of the cost-complexity pruned (cp 0.01) rider-type tree."""
    grown = pruned_trees.grow(_binned_trips(spark, data_dir), [(fold, None) for fold in range(FOLDS)], **TREE_ARGS)
    return pruned_trees.accuracy_by_fold(spark, grown, CP)


def trip_complexity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost-complexity table of each fold's tree, root first: complexity parameter, splits,
    relative training error, and its ten-fold cross-validated error within the training rows
    (``xerror``) with its standard error (``xstd``)."""
    rows = _binned_trips(spark, data_dir)
    left_out = [(fold, part) for fold in range(FOLDS) for part in (None, *range(INNER_FOLDS))]
    return pruned_trees.complexity_table(spark, rows, pruned_trees.grow(rows, left_out, **TREE_ARGS), CP)


def _full_tree(spark: SparkSession, data_dir: str) -> dict:
    """The pruned rider-type tree fitted on all prepared trips."""

    def build():
        rows = _binned_trips(spark, data_dir)
        # No trip is in fold -1, so this tree leaves none out.
        tree = pruned_trees.pruned(rows, pruned_trees.grow(rows, [(-1, None)], **TREE_ARGS)[0], CP)
        return {"pruned": trees.PrunedTree(tree, trees.prune_sequence(tree, min_split=0), frozenset())}

    return remembered(spark, "trip_tree_full", data_dir, build)


def trip_tree_leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per leaf of the cost-complexity pruned (cp 0.01) rider-type tree refitted on
    all prepared trips: node id, rule, predicted rider type, depth, and the prepared trips
    that reach the leaf by rider type."""
    return pruned_trees.leaf_rules(spark, _full_tree(spark, data_dir)["pruned"].tree)


def trip_tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf count, depth and feature importances of the cost-complexity pruned (cp 0.01)
    rider-type tree refitted on all prepared trips: which trip characteristics separate
    members from casual riders."""
    return trees.pruned_summary(spark, _full_tree(spark, data_dir)["pruned"])


def trip_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient and odds ratio (its exponential) of each term of the chosen rider-type
    model: how much each trip characteristic multiplies the odds that a ride is a member's."""
    fit = chosen_fit(spark, data_dir)
    return odds_ratios(spark, fit.terms, fit.estimates)


def trip_next_month_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the chosen rider-type model does on rides that it hasn't seen: for each month but the
    first, fitted on all earlier months and scored on that one."""
    return score_next_period(monthly_trips(spark, data_dir), "month", member(), chosen_design(spark, data_dir))


def trip_season_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the time of year changes who rides, beyond the factors of the chosen rider-type model:
    each calendar month's effect against the first, and a test of all of them together."""
    trips = monthly_trips(spark, data_dir).withColumn("month", F.substring("month", 6, 2))
    months = trips.groupBy(F.col("month").cast("int").alias("month")).agg(F.count(F.lit(1)).alias("trips"), F.avg(member()).alias("member_share"))
    levels = sorted(r["month"] for r in months.select("month").collect())
    factors = _factors(spark, data_dir) | {"month": [f"{m:02d}" for m in levels]}
    fits = fit_models(trips, member(), {"without": CHOSEN_TERMS, "with": [*CHOSEN_TERMS, ("month",)]}, factors)
    added = len(levels) - 1
    change = fits["without"].deviance - fits["with"].deviance if added > 0 else None
    effects = list(zip(levels[1:], fits["with"].estimates[-added:], fits["with"].std_errors[-added:])) if added > 0 else []
    table = spark.createDataFrame([(m, 0.0, None) for m in levels[:1]] + effects, "month int, coefficient double, std_error double")
    deviance = F.lit(change).cast("double")
    return months.join(F.broadcast(table), "month").select(
        "month", "trips", "member_share", "coefficient", "std_error",
        F.when(F.col("std_error") > 0, normal_two_sided_p(F.col("coefficient") / F.col("std_error"))).alias("p"),
        F.exp("coefficient").alias("odds_ratio"), deviance.alias("deviance_change"),
        F.when(deviance.isNotNull(), chi2_upper_tail(deviance, max(added, 1))).alias("season_p"))
