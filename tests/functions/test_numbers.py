import pytest
from pyspark.sql.functions import lit, struct

from spokewise.functions import aggregates, numbers
from tests.support.frames import evaluate


def test_non_finite_results_become_null(spark):
    values = [1.0, 0.0, -1.0, float("inf"), float("nan"), None]
    assert evaluate(spark, numbers.logarithm, values, "double") == [0.0] + [None] * 5
    assert (
        evaluate(spark, lambda v: numbers.power(v, 0.5), values, "double")
        == [1, 0] + [None] * 4
    )
    assert evaluate(spark, lambda v: numbers.ratio(lit(1), v), [4, 0], "long") == [
        0.25,
        None,
    ]


@pytest.mark.parametrize(
    "values, expected",
    [
        ([1, 2], (3, 1.5, 3, 1.5)),
        ([1, None, 2], (None, None, 3, 1.5)),
        ([], (0, None, 0, None)),
    ],
)
def test_total_and_mean_handle_nulls_and_empty_input(spark, values, expected):
    def summarize(column):
        non_null_aggs = [
            agg_func(column, skip_nulls=True)
            for agg_func in (aggregates.total, aggregates.mean)
        ]
        return struct(aggregates.total(column), aggregates.mean(column), *non_null_aggs)

    assert evaluate(spark, summarize, values, "long") == [expected]
