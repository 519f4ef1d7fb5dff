"""Crowd sizes against exact counting, and the laws of practice."""

from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdlens.operators import crowd_size, practice
from crowdlens.plans import jobs
from crowdlens.sources.tables import load_responses


def exact_chance(n, yes, k):
    return sum(comb(yes, j) * comb(n - yes, k - j) for j in range(k // 2 + 1, k + 1)) / comb(n, k)


@pytest.mark.parametrize("n, yes", [(1, 0), (1, 1), (2, 1), (7, 4), (8, 4), (31, 30), (300, 150), (301, 140), (400, 0)])
def test_chances_equal_exact_counting(n, yes):
    expected = [exact_chance(n, yes, k) for k in range(1, n + 1)]
    for block in (1, 7, 1000):
        got = np.concatenate(list(crowd_size.chances_of_yes(n, yes, block)))
        assert got == pytest.approx(expected, abs=1e-12)


def test_curve_ends_at_the_majority_and_takes_an_empty_table(spark, sf_tiny):
    curve = jobs.crowd_size_curve(spark, sf_tiny).collect()
    accuracy = {(r["scope"], r["version"]): r["accuracy"] for r in jobs.crowd_majority_metrics(spark, sf_tiny).collect()}
    for scope, expected in accuracy.items():
        points = sorted((r["k"], r["n_questions"], r["expected_accuracy"]) for r in curve if (r["scope"], r["version"]) == scope)
        assert [p[0] for p in points] == list(range(1, len(points) + 1))
        assert points[-1][2] == pytest.approx(expected)
        assert all(a[1] >= b[1] for a, b in zip(points, points[1:]))
    nothing = spark.createDataFrame([], "SurveyVersion int, n_responses long, n_yes long, y int")
    assert crowd_size.crowd_size_curve(nothing).count() == 0


def test_practice_is_the_same_for_any_number_of_ranges(spark, sf_tiny):
    responses = load_responses(spark, sf_tiny)
    one, many = ([tuple(r) for r in practice.practice_effect(responses, n).orderBy("earlier_from").collect()]
                 for n in (10_000_000, 100))
    assert len(one) == len(many) and all(a == pytest.approx(b) for a, b in zip(one, many))
    raters = [r[2] for r in one]
    assert raters == sorted(raters, reverse=True)
    assert practice.practice_effect(responses.where(F.lit(False))).count() == 0
