"""Every plan with a reference SQL query returns the same result as that query."""

from __future__ import annotations

import pytest

from feedtone.plans import catalogue
from feedtone.sources.tables import SCHEMAS
from tests.support import (
    MANY_TASKS_CONF,
    assert_tables_equal,
    query,
    run_concurrently,
    get_plan_sql,
    write_tables,
)

PLANS = catalogue()
SQL_STATEMENTS = {name: sql for name in PLANS if (sql := get_plan_sql(name))}


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ())
    )
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def plan_results(request, spark, folders):
    many_tasks_session = spark.newSession()
    for key, value in MANY_TASKS_CONF.items():
        many_tasks_session.conf.set(key, value)

    def run_plan(name, tables):
        session = many_tasks_session if tables == "awkward" else spark
        return PLANS[name](session, folders[tables]).toArrow()

    yield from run_concurrently(request, run_plan)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_plan_matches_reference_sql(request, folders, plan_results, tables, name):
    expected = query(folders[tables], SQL_STATEMENTS[name])
    assert expected.num_rows > 0 or tables == "empty"
    assert_tables_equal(plan_results[request.node].result(), expected)
