"""Every job with a reference SQL query returns the same result as that query run in DuckDB."""

import importlib
import pkgutil

import pytest

from shelfrank import plans, streaming
from shelfrank.jobs import JOBS
from tests.tables import SCHEMAS, assert_same_rows, run_sql, write_table

SQL_BY_JOB = {
    name.lower(): sql
    for package in (plans, streaming)
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    if module.name.endswith("_sql")
    for name, sql in vars(importlib.import_module(module.name)).items()
    if name.lower() in JOBS
}


@pytest.fixture(scope="module")
def empty_shop(tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("empty_shop")
    for table_name in SCHEMAS:
        write_table(dataset_dir, table_name, [])
    return str(dataset_dir)


@pytest.mark.parametrize("name", sorted(SQL_BY_JOB))
@pytest.mark.parametrize("shop", ["small_shop", "odd_shop", "empty_shop"])
def test_job_matches_reference_sql(spark, request, shop, name):
    dataset_dir = request.getfixturevalue(shop)
    expected = run_sql(dataset_dir, SQL_BY_JOB[name])

    result = JOBS[name](spark, dataset_dir)

    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
