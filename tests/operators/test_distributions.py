import numpy as np
import pytest

from spokewise.operators import trends
from tests.support.compare import assert_rows, rows
from tests.support.frames import make_df, collect_sorted, make_indexed_df

PRICES = [12000, 6000, 3000, 2000, 2500, 2500, 5000, 7000, None]


def test_linear_trend_ignores_nulls_and_requires_two_points(spark):
    trend_df = trends.fit_linear_trend(
        make_indexed_df(spark, [24, 18, 12, None]), "n", "value"
    )
    assert collect_sorted(trend_df, "fitted") == pytest.approx([24, 18, 12, 6])
    assert_rows(
        trends.fit_linear_trend(make_indexed_df(spark, [1]), "n", "value"),
        [(0, 1, None, None, None)],
    )


def test_robust_trend_is_unaffected_by_outlier(spark):
    points = [("a", x, 1e9 if x == 18 else 5.0 + 2 * (x - 10)) for x in range(10, 20)]
    series = make_df(spark, [*points, ("b", 3, 7.0)], "g string, x long, y double")
    trend_rows = sorted(rows(trends.fit_robust_trend(series, "x", "y", ["g"])))
    assert trend_rows[0][1:5] == pytest.approx((10, 10, 2, 5), abs=1e-6)
    assert trend_rows[1] == ("b", 1, 3, 0, 7, 0)
