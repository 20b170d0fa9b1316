"""Compare each plan that has a reference SQL query with that query's result in DuckDB."""

import importlib
import importlib.util
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from spokewise.cli import Plan, get_all_plans
from tests.support.compare import assert_matches_sql
from tests.support.settings import as_if_large


def get_reference_sql(plan: Plan) -> str | None:
    module_name = f"{plan.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), plan.__name__.upper(), None)


PLANS = get_all_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if get_reference_sql(plan)]
PLANS_WITHOUT_SQL = [name for name in PLANS if name not in PLANS_WITH_SQL]


@pytest.fixture(scope="module", params=["sf0.001", "messy", "empty"])
def comparisons(request, spark, data_dirs) -> dict[str, Future]:
    """Run the selected plan comparisons concurrently, treating the messy dataset as large."""
    data_dir = data_dirs[request.param]
    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    plan_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def compare_plan(name: str) -> None:
        assert_matches_sql(
            PLANS[name](spark, data_dir), get_reference_sql(PLANS[name]), data_dir
        )

    with as_if_large(spark) if request.param == "messy" else nullcontext():
        with ThreadPoolExecutor(6) as pool:
            return {
                name: pool.submit(compare_plan, name) for name in reversed(plan_names)
            }


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()
