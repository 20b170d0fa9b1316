"""Test plans against hand-computed results on small inputs containing nulls and ties."""

from datetime import datetime

import pytest

from spokewise.cli import get_all_plans
from tests.support.compare import assert_rows
from tests.support.tables import write_tables

# Prices are $1 so that line revenue equals quantity. Bike 5 has no price; bike 9 does not exist.
BIKES = [
    (1, "Synapse Disc", "Road - Race - Carbon", 1),
    (2, "Bad Habit 1", "Mountain - Trail - Steel", 1),
    (3, "Bad Habit 2", "Mountain - Snow - Steel", 1),
    (4, "Bad", "Road", 1),
    (5, "a b c d e f g ", "Kids - Tiny - Steel", None),
]
SHOPS = [
    (1, "Alder", "Ithaca, NY"),
    (2, "Birch", "Troy, NY"),
    (3, "Alder", "Reno"),
    (4, None, ""),
]


def lines(*sales):
    """Build a single-line order for each (customer, product, quantity, year) tuple."""
    return [
        (n, n, 1, year and datetime(year, 6, 1), customer, product, quantity)
        for n, (customer, product, quantity, year) in enumerate(sales, start=1)
    ]


YEARLY_LINES = lines(
    *[
        (1, 1, 30, 2011),
        (1, 2, 30, 2011),
        (1, 4, 40, 2011),
        (1, 5, 9, 2011),
        (1, 1, 9, None),
    ],
    *[(1, 2, 0, 2012), (1, 1, 60, 2014), (1, 2, 20, 2014), (2, 3, 120, 2014)],
)


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(name, orderlines, bikes=BIKES, bikeshops=SHOPS):
        data_dir = write_tables(
            tmp_path, orderlines=orderlines, bikes=bikes, bikeshops=bikeshops
        )
        return get_all_plans()[name](spark, data_dir)

    return run_plan


def test_input_audit_counts_each_violation_once(run):
    orderlines = lines(
        (1, 1, 1, 2011), (9, 9, 1, None), (None, None, 1, 2011), (1, 9, 1, 2011)
    )
    orderlines += [
        (5, *orderlines[0][1:]),
        (6, None, *orderlines[0][2:]),
        (7, None, *orderlines[0][2:]),
    ]
    bikes = [*BIKES, BIKES[0], BIKES[0], (None, None, None, 1), (None, "", " -  - ", 1)]
    line_errors = {
        "null_field": 4,
        "unknown_product": 2,
        "unknown_customer": 1,
        "repeated_line": 1,
    }
    bike_errors = {
        "null_bike_id": 2,
        "repeated_bike_id": 2,
        "null_price": 1,
        "bad_description": 2,
    }
    shop_errors = {"null_shop_id": 0, "repeated_shop_id": 1, "bad_location": 3}
    checks = [(7, line_errors), (9, bike_errors | {"long_model": 1}), (5, shop_errors)]
    expected = [
        (name, num_rows, count)
        for num_rows, counts in checks
        for name, count in counts.items()
    ]
    assert_rows(
        run("input_audit", orderlines, bikes, [*SHOPS, (1, "Alder", "a, b, c")]),
        expected,
    )


def test_quarantine_reports_first_matching_reason(run):
    reasons = {
        (9, 9, None, 2011): "missing_field",
        (9, 9, 1, 2011): "unknown_product",
        (9, 2, 1, 2011): "unknown_customer",
        (2, 2, 1, 2011): "ambiguous_product",
        (2, 5, 1, 2011): "ambiguous_customer",
        (1, 5, 1, 2011): "no_price",
    }
    orderlines = lines(*reasons, (4, 4, -1, 2011))
    actual = run(
        "quarantine_orderlines", orderlines, [*BIKES, BIKES[1]], [*SHOPS, SHOPS[1]]
    )
    assert_rows(
        actual.select("row_id", "reason"), list(enumerate(reasons.values(), start=1))
    )


def test_top_customers_by_state_keeps_fifth_place_ties_and_shop_named_other(run):
    spend = {"Other": 40, "b": 20, "a": 20, "c": 8, "e": 5, "D": 5, "f": 2}
    shops = [(n, name, "Troy, NY") for n, name in enumerate([*spend, None])] + [
        (8, "a", "Reno")
    ]
    sales = [(n, 1, units, 2011) for n, units in enumerate([*spend.values(), 99, 0])]
    top_shops = [
        ("Other", 0.4),
        ("a", 0.6),
        ("b", 0.8),
        ("c", 0.88),
        ("D", 0.93),
        ("e", 0.98),
    ]
    expected = [
        ("NY", n, k, False, 1, spend[k], cum)
        for n, (k, cum) in enumerate(top_shops, start=1)
    ]
    expected += [("NY", 7, "Other", True, 1, 2, 1), (None, 1, "a", False, 1, 0, None)]
    assert_rows(run("top_customers_by_state", lines(*sales), bikeshops=shops), expected)


def test_customer_pareto_groups_by_shop_name_and_allows_negative_revenue(run):
    sales = [(1, 1, 4), (3, 1, 2), (2, 1, 6), (2, 5, 50), (4, 1, 70), (5, 1, -2)]
    orderlines = lines(*[(*sale, 2011) for sale in sales])
    shops = [*SHOPS, (5, "Cedar", None)]
    expected = [
        ("Alder", 1, 6, 0.6, 0.6),
        ("Birch", 2, 6, 0.6, 1.2),
        ("Cedar", 3, -2, -0.2, 1),
    ]
    assert_rows(run("customer_pareto", orderlines, bikeshops=shops), expected)


def test_preferred_category_breaks_ties_alphabetically(run):
    sales = [
        (1, 1, 2),
        (3, 2, 2),
        (1, 1, -9),
        (1, 9, 9),
        (2, 1, 1),
        (2, 5, 5),
        (4, 2, 9),
    ]
    expected = [("Alder", 4, "Mountain", 0.5, 2.5), ("Birch", 6, "Kids", 5 / 6, 5 / 3)]
    assert_rows(
        run("shop_preferences", lines(*[(*sale, 2011) for sale in sales])), expected
    )


def test_category_share_by_year_skips_years_without_category_orders(run):
    expected = [
        (2011, "Race", 30, 0.3, None, 1),
        (2011, "Trail", 30, 0.3, None, 1),
        (2011, None, 40, 0.4, None, 1),
        (2012, "Trail", 0, None, 0.3, 0),
        (2014, "Race", 60, 0.3, 0.3, 2),
        (2014, "Trail", 20, 0.1, None, 2 / 3),
        (2014, "Snow", 120, 0.6, None, 1),
    ]
    assert_rows(run("category_share_by_year", YEARLY_LINES), expected)


def test_last_row_per_year_has_null_rank(run):
    expected = [
        (2011, 1, "Race", 30, 1),
        (2011, 2, "Trail", 30, 2),
        (2011, 3, None, 40, None),
    ]
    expected += [
        (2014, 1, "Snow", 120, 1),
        (2014, 2, "Race", 60, 2),
        (2014, 3, "Trail", 20, None),
    ]
    assert_rows(
        run("mask_last_rank", YEARLY_LINES), [*expected, (2012, 1, "Trail", 0, None)]
    )


def test_sales_trend_skips_years_without_orders(run):
    # Years 0, 1 and 3 with sales of 100, 0 and 80 have a mean of (4/3, 60) and a slope of 0.
    uptrend_lines = [
        (100 + n, *line) for n, *line in lines((3, 1, 1, 2011), (3, 1, 7, 2014))
    ]
    expected = [(1, 3, 2014, 0, 60), (2, 1, 2014, None, None), (3, 2, 2014, 2, 7)]
    assert_rows(run("shop_sales_trends", YEARLY_LINES + uptrend_lines), expected)


def test_numeric_summary_counts_line_once_per_matching_shop(run):
    orderlines = lines(
        (1, 1, 1, 2011), (2, 4, 4, 2011), (1, 1, None, 2011), (1, 9, 7, 2011)
    )
    expected = [
        ("Road", "quantity", 3, 1, 9, 3, 1, 4),
        ("Road", "price", 4, 0, 4, 1, 1, 1),
        ("Road", "total_price", 3, 1, 9, 3, 1, 4),
        (None, "quantity", 1, 0, 7, 7, 7, 7),
        (None, "price", 0, 1, 0, None, None, None),
        (None, "total_price", 0, 1, 0, None, None, None),
    ]
    assert_rows(
        run("summarize_numeric", orderlines, bikeshops=[*SHOPS, SHOPS[1]]), expected
    )


def test_revenue_is_grouped_by_model_base_with_null_for_incomplete_name(run):
    sales = [
        (1, product, units, 2011)
        for product, units in enumerate([5, 2, 3, 5, 9], start=1)
    ]
    expected = [(1, "Bad Habit", 2, 5, 5), (2, "Synapse", 1, 5, 5), (3, None, 1, 5, 5)]
    assert_rows(run("model_base_revenue", lines(*sales)), expected)


def test_price_box_stats_breaks_median_ties_by_first_order(run):
    prices = [
        ("A", 20),
        ("B", 10),
        ("B", 19),
        ("B", 20),
        ("B", 21),
        ("B", 24),
        ("C", 5),
    ]
    bikes = [
        (n, f"m{n}", f"Road - {category}", price)
        for n, (category, price) in enumerate(prices, 1)
    ]
    bikes += [
        (8, "plain", "Road", 1),
        (9, "free", "Road - A", None),
        (10, "unsold", "x - C", 9),
    ]
    orderlines = lines(*[(1, product, 1, 2011) for product in range(9, 0, -1)])
    expected = [
        ("C", 1, 1, 5, 5, 5, 5, 5, 0),
        ("B", 2, 5, 19, 19, 20, 21, 24, 1),
        ("A", 3, 1, 20, 20, 20, 20, 20, 0),
        (None, None, 1, 1, 1, 1, 1, 1, 0),
    ]
    assert_rows(run("price_box_stats", orderlines, bikes), expected)
