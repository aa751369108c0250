"""Every report with a plain-SQL statement of its result matches it (DuckDB)."""

import pytest

from pricelens.plans import jobs
from pricelens.plans.reference_sql import reference_sql, reference_sql_names

from .conftest import data_dir, duck_for
from .frames import assert_same_rows, duck_result, spark_result

_DUCK = {}


def _duck(folder):
    if folder not in _DUCK:
        _DUCK[folder] = duck_for(data_dir(folder))
    return _DUCK[folder]


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, name, folder):
    actual = spark_result(getattr(jobs, name)(spark, data_dir(folder)))
    expected = duck_result(_duck(folder), reference_sql(name))
    assert_same_rows(actual, expected)
