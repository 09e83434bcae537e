"""Forward selection on small tables made for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.operators.glm import fit_logistic
from tablelens.operators.selection import forward_select, held_out_accuracies, numeric_design


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    data = []
    for i in range(240):
        a, b, big = rng.normal(), rng.normal(), float(rng.integers(0, 10**6))
        y = int(a - 0.5 * b + rng.normal() > 0)
        data.append((i % 3, y, a, b, big, float(y)))
    data.append((0, 1, None, 0.0, 0.0, 1.0))
    return spark.createDataFrame(data, "fold int, y int, a double, b double, big double, answer double").repartition(3)


def test_joint_fits_equal_separate_fits(rows):
    cases = [(["a"], 0), (["a", "b"], 1), (["b", "a"], 2), (["b", "answer"], 0)]
    got = held_out_accuracies(rows, "y", "fold", [(f, k, np.zeros(len(f) + 1)) for f, k in cases])
    for (features, fold), (found, accuracy) in zip(cases, got):
        known = rows.dropna(subset=features)
        fit = fit_logistic(known.where(F.col("fold") != fold), F.col("y"), numeric_design(features))
        assert found == pytest.approx(fit.estimates, abs=1e-4)
        held = np.array(known.where(F.col("fold") == fold).select("y", *features).collect(), float)
        right = (found[0] + held[:, 1:] @ found[1:] > 0) == (held[:, 0] == 1)
        assert accuracy == pytest.approx(right.mean())


def test_path_goes_on_after_a_perfect_score(rows):
    path = forward_select(rows, "y", ["big", "b", "answer", "a"], "fold")
    assert [s.step for s in path] == [1, 2, 3, 4]
    assert (path[0].added, path[0].accuracy) == ("answer", 1.0)
    assert sorted(path[-1].features) == ["a", "answer", "b", "big"]


def test_folds_with_one_class(spark):
    same = spark.createDataFrame([(i % 2, 1, float(i)) for i in range(6)], "fold int, y int, a double")
    assert [(s.added, s.accuracy) for s in forward_select(same, "y", ["a"], "fold")] == [("a", 1.0)]
