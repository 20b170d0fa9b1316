"""DuckDB SQL queries for customer order history."""

from spokewise.plans.lines_sql import ENTRIES, LINES

_DATED_SALES = "priced WHERE customer_id IS NOT NULL AND year IS NOT NULL AND total_price IS NOT NULL"
_CUSTOMER_WINDOW = "(PARTITION BY customer_id ORDER BY order_date, row_id)"

SHOP_MONTHLY_CHANGE = f"""{LINES}, monthly AS (
    SELECT customer_id, year_month, sum(total_price) AS amount FROM {_DATED_SALES} GROUP BY ALL
)
SELECT customer_id, year_month, amount::DOUBLE AS sales,
    (lag(amount, 1, amount) OVER history)::DOUBLE AS sales_lag_1,
    (amount - lag(amount, 1, amount) OVER history)::DOUBLE AS diff_1,
    diff_1 / nullif(sales_lag_1, 0) AS pct_diff_1, first_value(sales) OVER history AS first_sales,
    (sum(amount) OVER history)::DOUBLE AS cumulative_sales
FROM monthly WINDOW history AS (PARTITION BY customer_id ORDER BY year_month)"""

SHOP_RUNNING_SPEND = f"""{ENTRIES}
SELECT row_id, customer_id, line_value::DOUBLE AS line_value,
    (sum(line_value) OVER {_CUSTOMER_WINDOW})::DOUBLE AS running_spend,
    running_spend / nullif(sum(line_value) OVER (PARTITION BY customer_id), 0) AS cum_pct
FROM entries"""

SHOP_SALES_TRENDS = f"""{LINES}, yearly AS (
    SELECT customer_id, year, sum(total_price)::DOUBLE AS sales FROM {_DATED_SALES} GROUP BY ALL
)
SELECT customer_id, count(*) AS n_years, max(year) AS last_year,
    if(count(*) > 1, regr_slope(sales, year), NULL) AS slope,
    regr_intercept(sales, year) + slope * max(year) AS fitted_last
FROM yearly GROUP BY customer_id"""

PREVIOUS_ORDER_DATES = f"""
SELECT row_id, customer_id, order_date, lag(order_date) OVER {_CUSTOMER_WINDOW} AS previous
FROM orderlines"""

FIRST_ORDER_DATES = """
SELECT row_id, customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS since
FROM orderlines"""

ENTRY_NUMBERS = f"""
SELECT row_id, customer_id, order_date, row_number() OVER {_CUSTOMER_WINDOW} AS position FROM orderlines"""
