"""Each query that has reference SQL returns the same rows as that SQL."""

import pytest

from cohortlab.operators.sql import all_reference_sql
from cohortlab.plans import queries
from tests.compare import compare, duck

NAMES = sorted(all_reference_sql())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, root, name, tables):
    folder = f"{root}/{tables}"
    df = getattr(queries, name)(spark, folder)
    compare(df, duck(folder), all_reference_sql()[name])
