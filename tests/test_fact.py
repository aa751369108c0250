from pricelens.operators import windows
from pricelens.plans import jobs

from .frames import assert_same_rows, spark_result


def test_day_level_join_equals_line_level(spark, sf_small):
    """The pre-aggregated day-level join gives the same rows as grouping line pairs."""
    ws = jobs.Workspace.of(spark, sf_small)
    direct = windows.daily_reprice_from_pairs(ws.pairs, ws.reprices)
    assert_same_rows(spark_result(ws.daily), spark_result(direct.select(ws.daily.columns)))
