"""Logistic regression against worked examples and a plain fit, on subjects made up for the test."""

import math

import numpy as np
import pytest

from cohortlab.operators.regression import logistic_regression, odds_statements
from cohortlab.plans import queries


def plain_fit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and standard errors by a hundred unhurried steps."""
    x = np.hstack([np.ones((len(x), 1)), x])
    b = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ b))
        curve = x.T @ (x * (p * (1 - p))[:, None])
        b += np.linalg.solve(curve, x.T @ (y - p))
    return b[1:], np.sqrt(np.diag(np.linalg.inv(curve)))[1:]


def test_groups_are_fitted_on_their_own(spark):
    draw = np.random.default_rng(2)
    rows, want = [], {}
    # 12 of 20 against 5 of 25: the odds ratio is (12 / 8) / (5 / 20) = 6.
    rows += [("two by two", i < 12, 1.0, draw.normal()) for i in range(20)] + [("two by two", i < 5, 0.0, draw.normal()) for i in range(25)]
    for name, n in (("a", 400), (None, 150)):
        x = np.stack([draw.integers(0, 2, n), draw.normal(130, 15, n)], 1).astype(float)
        y = draw.random(n) < 1 / (1 + np.exp(-(0.7 * x[:, 0] - 0.05 * (x[:, 1] - 130))))
        rows += [(name, bool(b), *map(float, a)) for a, b in zip(x, y, strict=True)]
        want[name] = plain_fit(x, y)
    rows += [("constant term", i % 3 == 0, 1.0, float(i)) for i in range(30)]
    rows += [("separated", i >= 15, float(i % 2), float(i)) for i in range(30)]
    rows += [("nobody left", False, float(i % 2), float(i)) for i in range(30)]
    rows += [("a", None, 1.0, 1.0), ("a", True, None, 1.0)]
    subjects = spark.createDataFrame(rows, "study string, left_early boolean, arm double, pressure double")
    got = {(r.study, r.term): r for r in logistic_regression(subjects, "study", "left_early", ["arm", "pressure"]).collect()}
    assert len(got) == 12
    for name, (b, se) in want.items():
        for i, term in enumerate(("arm", "pressure")):
            assert (got[name, term].coefficient, got[name, term].std_error) == pytest.approx((b[i], se[i]), rel=1e-6)
    assert got["a", "arm"].n == 400
    for name in ("constant term", "separated", "nobody left"):
        assert got[name, "arm"].coefficient is got[name, "pressure"].std_error is None
    one = logistic_regression(subjects.where("study = 'two by two'"), "study", "left_early", ["arm"])
    r = odds_statements(one, {"arm": "arm B"}, "leaving").first()
    se = math.sqrt(1 / 12 + 1 / 8 + 1 / 5 + 1 / 20)
    assert (r.n, r.n_events, r.direction) == (45, 17, "increase")
    assert (r.odds_ratio, r.ci_low, r.ci_high, r.change_pct) == pytest.approx((6, 6 * math.exp(-1.959964 * se), 6 * math.exp(1.959964 * se), 500), rel=1e-5)
    assert r.p_value == pytest.approx(math.erfc(math.log(6) / se / math.sqrt(2)), rel=1e-6)
    assert r.sentence.startswith("With arm B, the odds of leaving increase by 500.0%")


def test_an_empty_table(spark):
    assert logistic_regression(spark.createDataFrame([], "g string, y boolean, x double"), "g", "y", ["x"]).count() == 0


def test_dropout_odds(spark, root):
    rows = queries.dropout_odds(spark, f"{root}/sf0.01").collect()
    assert len({(r.study_id, r.term) for r in rows}) == len(rows) > 0
    fitted = [r for r in rows if r.odds_ratio is not None]
    assert fitted and all(r.ci_low < r.odds_ratio < r.ci_high and 0 <= r.p_value <= 1 for r in fitted)
