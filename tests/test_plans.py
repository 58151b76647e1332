"""Compare standard reports with their reference SQL and check their physical plans."""

import importlib
import importlib.util
import re

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.query_plans import physical_plan
from wealthloom.plans.catalogue import PLANS

UNSCALABLE_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition"
)


def get_reference_sql(plan_name):
    module_name = f"{PLANS[plan_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{plan_name.upper()}_SQL", None
    )


WITH_SQL = [name for name in PLANS if get_reference_sql(name)]


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_warehouse(spark, sample_folder, name):
    folder = sample_folder(0.001)
    assert_matches_sql(PLANS[name](spark, folder), get_reference_sql(name), folder)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_messy_data_with_scalable_plans(
    spark, messy_folder, written_plans, name
):
    result_df = PLANS[name](spark, messy_folder)

    row_count = assert_matches_sql(result_df, get_reference_sql(name), messy_folder)
    assert row_count > 0
    for plan in [*written_plans, physical_plan(result_df)]:
        assert not UNSCALABLE_OPERATORS.search(plan)


def test_every_plan_has_docstring():
    assert all(plan.__doc__ for plan in PLANS.values())
