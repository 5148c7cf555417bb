"""Check that each plan with a reference SQL statement returns the same rows as that statement."""

import pytest

from quotelake.plans.registry import PLANS
from quotelake.plans.sql import has_sql_statement
from tests.comparison import assert_matches_statement


@pytest.mark.parametrize("lake", ["sample_lake", "odd_lake"])
@pytest.mark.parametrize("name", [name for name in PLANS if has_sql_statement(name)])
def test_plan_matches_reference_sql(spark, request, name, lake):
    data_dir = request.getfixturevalue(lake)
    assert_matches_statement(PLANS[name](spark, data_dir), name, data_dir)
