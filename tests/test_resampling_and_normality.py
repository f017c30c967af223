"""The normality test and the Monte Carlo tests against published and exact values."""

import math

import pytest

from cohortlab.operators import inference


def test_armitage_permutation_against_all_assignments(spark):
    """Bands of 4, 4 and 4 subjects with 0, 1 and 3 cases: every choice of 4 cases is equally likely."""
    rows = [("S", band, int(i < cases)) for band, cases in enumerate((0, 1, 3), 1) for i in range(4)]
    got = inference.armitage_permutation(spark.createDataFrame(rows, "study_id string, trend_ord int, htn int")).collect()
    share = 0
    for a in range(5):
        for b in range(5 - a):
            c = 4 - a - b
            if abs(b + 2 * c - 4) >= 3:  # cases' score sum, 7 observed, 4 expected
                share += math.comb(4, a) * math.comb(4, b) * math.comb(4, c)
    assert len(got) == 1 and got[0].n == 12
    assert got[0].p_value == pytest.approx(share / math.comb(12, 4), abs=0.01)
    assert got[0].statistic == pytest.approx(inference.K.armitage_stat([4, 4, 4], [0, 1, 3]))


def test_chi_square_permutation_against_exact_share(spark):
    """A 2 x 2 table of 3, 1, 1, 3: as extreme are 4 and 0 as well as the mirror images."""
    cells = [("S", "v", level, group, n) for (level, group), n in {("a", 1): 3, ("a", 2): 1, ("b", 1): 1, ("b", 2): 3}.items()]
    got = inference.chi_square_permutation(spark.createDataFrame(cells, "study_id string, variable string, level string, group int, n long")).collect()
    assert len(got) == 1 and (got[0].n, got[0].statistic) == (8, 2.0)
    assert got[0].p_value == pytest.approx(34 / 70, abs=0.01)
