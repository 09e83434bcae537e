"""Physical plans of the jobs: no Python evaluation anywhere, and no window that gathers raw
rows into one partition (a window without partition keys must run over a grouped table)."""

import pytest

from tablelens.plans import campaign_models, campaigns, trip_models, trips

SQL_JOBS = [
    (m, name)
    for m in (campaigns, trips,)
    for name in dir(m)
    if callable(getattr(m, name)) and not name.startswith("_") and hasattr(m, f"{name.upper()}_SQL")
    and getattr(getattr(m, name), "__module__", "") == m.__name__
]
MODEL_JOBS = [(trip_models, "trip_score_rows"), (trip_models, "trip_design_matrix"), (trip_models, "trip_roc_auc"),
              (trip_models, "trip_threshold_sweep"), (trip_models, "trip_tree_leaf_rules"),
              (campaign_models, "campaign_tree_confusion"), (campaign_models, "campaign_logistic_roc"),
              (campaign_models, "us_logit_confusion"), (campaign_models, "campaign_logistic_accuracy"),
              (campaign_models, "campaign_logistic_report_low_cutoff"), (trip_models, "trip_tree_summary")]
JOBS = SQL_JOBS + MODEL_JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
GROUPED = ("HashAggregate", "SortAggregate", "ObjectHashAggregate", "LocalTableScan", "Scan ExistingRDD", "Union",
           "BroadcastHashJoin", "SortMergeJoin", "ShuffledHashJoin", "Generate")
SCANS = ("FileScan", "Scan parquet", "BatchScan")
PASS_THROUGH = ("Project", "Filter", "Sort ", "WholeStageCodegen", "ColumnarToRow", "InputAdapter", "AQEShuffleRead",
                "*(")


def _depth(line: str) -> int:
    return line.find("+-") if "+-" in line else 0


def _text(line: str) -> str:
    return line.lstrip(" :+-")


def single_partition_windows_on_scans(plan: str) -> list[str]:
    """Window operators whose input is gathered by a single-partition exchange straight from a
    table scan (only projections and filters in between)."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if not _text(line).startswith("Window "):
            continue
        depth = _depth(line)
        gathered = False
        for sub in lines[i + 1:]:
            if _depth(sub) <= depth:
                break
            text = _text(sub)
            if text.startswith("Exchange"):
                if gathered:
                    break
                gathered = text.startswith("Exchange SinglePartition")
                if not gathered:
                    break
                continue
            if not gathered or text.startswith(PASS_THROUGH):
                continue
            if text.startswith(SCANS):
                bad.append(line.strip())
            break
    return bad


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_stays_in_the_jvm_and_never_gathers_raw_rows(spark, small_dir, module, name):
    plan = getattr(module, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan]
    assert single_partition_windows_on_scans(plan) == []


def test_the_window_check_catches_a_window_over_raw_rows(spark, small_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{small_dir}/campaigns.parquet")
    bad = raw.withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert single_partition_windows_on_scans(bad._jdf.queryExecution().executedPlan().toString())
    grouped = raw.groupBy("main_category").count().withColumn("r", F.row_number().over(Window.orderBy("count")))
    assert not single_partition_windows_on_scans(grouped._jdf.queryExecution().executedPlan().toString())


def test_large_classes_are_not_shuffled_to_meet_their_sizes(spark, small_dir):
    from tablelens.operators.sampling import stratified_folds

    raw = spark.read.parquet(f"{small_dir}/campaigns.parquet").select("id", "state")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = stratified_folds(raw, "id", "state", 5)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_measures_that_are_not_numbers_leave_the_row_out(spark):
    from tablelens.functions.columns import booleans_to_int, coerce_numeric

    df = spark.createDataFrame([("2022", True), ("n/a", False), (None, None), (" 7.5", False)], "a string, b boolean")
    out = coerce_numeric(booleans_to_int(df), ["a", "b"])
    assert [tuple(r) for r in out.collect()] == [(2022.0, 1.0), (None, 0.0), (None, None), (7.5, 0.0)]
