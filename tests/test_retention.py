"""Staying curves and noisy headcounts."""

import math
from collections import Counter

import pytest

from lakecheck.operators.noise import noisy_count, two_sided_geometric
from lakecheck.plans import privacy, retention
from tests.oracle import check_against_sql, sql_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_staying_curves_match_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    check_against_sql(retention.staying_curve_by_department(spark, folder), folder, retention.STAYING_CURVE_SQL)


def test_curve_of_a_few_careers(spark):
    careers = spark.createDataFrame([("a", 1, True), ("a", 1, False), ("a", 3, True), ("a", 3, False), ("b", 0, True)], "team string, years int, has_left boolean")
    found = sorted(map(tuple, retention.staying_curves(careers, "team").collect()))
    assert found == [("a", 1, 4, 1, 0.75), ("a", 3, 2, 1, 0.375), ("b", 0, 1, 1, 0.0)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_noisy_headcounts_are_near_the_exact_ones(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact = {r[:2]: r[2] for r in sql_rows(folder, privacy.EXACT_HEADCOUNTS_SQL)[1]}
    published = privacy.private_headcounts(spark, folder)
    found = {(r.dept_code, r.status): r.noisy_employees for r in published.collect()}
    assert found.keys() == exact.keys()
    assert all(n >= 0 and abs(n - exact[cell]) <= 25 for cell, n in found.items())
    assert found == {(r.dept_code, r.status): r.noisy_employees for r in published.collect()}
    again = {(r.dept_code, r.status): r.noisy_employees for r in privacy.private_headcounts(spark, folder).collect()}
    assert again != found
    nearly_exact = privacy.private_headcounts(spark, folder, epsilon=50.0).collect()
    assert {(r.dept_code, r.status): r.noisy_employees for r in nearly_exact} == exact


@pytest.mark.parametrize("epsilon", [0.5, 1.0, 2.5])
def test_noise_has_the_stated_distribution(epsilon):
    draws = 40_000
    counts = Counter(two_sided_geometric(epsilon) for _ in range(draws))
    share = math.exp(-epsilon)
    for n in range(-4, 5):
        expected = draws * (1 - share) / (1 + share) * share ** abs(n)
        assert abs(counts[n] - expected) < 6 * math.sqrt(expected) + 1


def test_epsilon_must_be_positive(spark):
    with pytest.raises(ValueError, match="epsilon"):
        noisy_count(spark.range(1)["id"], 0)
