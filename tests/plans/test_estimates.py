"""Test that approximate plans stay within their documented error bounds."""

import numpy as np

from spokewise.plans import estimates
from tests.support.compare import connect_duckdb, rows


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = {}
    for grain in ("month", "year"):
        query = f"""SELECT date_trunc('{grain}', order_date)::DATE, count(*),
            count(DISTINCT order_id), count(DISTINCT customer_id), count(DISTINCT product_id)
            FROM orderlines WHERE order_date IS NOT NULL GROUP BY ALL"""
        exact |= {
            (grain, row[0]): row[1:]
            for row in connect_duckdb(data_dir).sql(query).fetchall()
        }
    approx = {
        row[:2]: row[2:]
        for row in rows(estimates.approx_distinct_counts(spark, data_dir))
    }
    assert approx.keys() == exact.keys()
    for period, (line_count, *distinct_counts) in exact.items():
        assert approx[period][0] == line_count
        assert all(
            abs(a - b) <= max(2, 0.03 * b)
            for a, b in zip(approx[period][1:], distinct_counts)
        )


def test_approx_best_sellers_has_no_false_negatives(spark, data_dir):
    query = """SELECT product_id, sum(quantity) FROM orderlines
        WHERE product_id IS NOT NULL AND quantity > 0 GROUP BY ALL"""
    exact = dict(connect_duckdb(data_dir).sql(query).fetchall())
    total = sum(exact.values())
    approx = rows(estimates.approx_best_sellers(spark, data_dir))
    assert {key for key, units in exact.items() if units > 0.001 * total} <= {
        r[0] for r in approx
    }
    for product, units, total_units in approx:
        assert total_units == total and exact[product] > 0.0008 * total
        assert 0 <= exact[product] - units <= 0.0002 * total
