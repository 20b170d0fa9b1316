"""DuckDB SQL for sales over time."""

from spokewise.operators.labels_sql import (
    number_label,
    with_currency_labels,
    with_percent_labels,
)
from spokewise.plans.lines_sql import KNOWN_SUM, LINES, STRICT_SUM

_YEARS = f"{LINES}, series AS (SELECT year AS period, {STRICT_SUM} AS amount FROM lines GROUP BY 1)"

_MONTHS = f"""{LINES}, series AS (
    SELECT year_month AS period, {STRICT_SUM} AS amount FROM lines GROUP BY 1
)"""

_LAGGED = "(SELECT *, coalesce(lag(amount) OVER (ORDER BY period), amount) AS earlier FROM series)"

_CHANGES = f"""amount::DOUBLE AS sales, earlier::DOUBLE AS sales_lag_1,
    (amount - earlier)::DOUBLE AS diff_1, ratio AS pct_diff_1, percent_label AS pct_diff_1_chr
FROM {with_percent_labels(_LAGGED, "(amount - earlier)", "earlier")}"""

_TREND = """if(count(*) OVER line > 1, regr_slope(sales, year) OVER line, NULL) AS slope,
    avg(sales) OVER line - slope * avg(year) OVER line AS intercept,
    intercept + slope * year AS fitted"""

SALES_BY_YEAR = f"{_YEARS} SELECT period AS year, amount::DOUBLE AS sales FROM series"

SALES_BY_MONTH = (
    f"{_MONTHS} SELECT period AS year_month, amount::DOUBLE AS sales FROM series"
)

SALES_BY_YEAR_MONTH = f"""{LINES}
SELECT year, strftime(year_month, '%b') AS month, month(year_month) AS month_number,
    {STRICT_SUM}::DOUBLE AS sales, {KNOWN_SUM}::DOUBLE AS known_sales
FROM lines GROUP BY year, year_month"""

MONTHLY_SALES_CHANGE = f"{_MONTHS} SELECT period AS year_month, {_CHANGES}"

YEARLY_SALES_CHANGE = f"{_YEARS} SELECT period AS year, {_CHANGES}"

QUARTERLY_CATEGORY_CHANGE = f"""{LINES}, quarters AS (
    SELECT category_1, date_trunc('quarter', order_date)::DATE AS quarter,
        sum(total_price) AS amount
    FROM lines WHERE order_date IS NOT NULL AND total_price IS NOT NULL GROUP BY ALL
), lagged AS (
    SELECT *, lag(amount, 1, amount) OVER (PARTITION BY category_1 ORDER BY quarter) AS earlier
    FROM quarters
)
SELECT category_1, quarter, amount::DOUBLE AS sales, earlier::DOUBLE AS sales_lag_1,
    (amount - earlier)::DOUBLE AS diff_1, diff_1 / nullif(sales_lag_1, 0) AS pct_diff_1
FROM lagged"""

YEARLY_RUNNING_SALES = f"""{_YEARS}
SELECT period AS year, amount::DOUBLE AS sales, first_value(sales) OVER so_far AS first_sales,
    CASE WHEN count(amount) OVER so_far = count(*) OVER so_far
        THEN sum(amount) OVER so_far END::DOUBLE AS cumulative_sales
FROM series WINDOW so_far AS (ORDER BY period)"""

YEARLY_REVENUE_LABELS = f"""{_YEARS}
SELECT period AS year, amount::DOUBLE AS revenue, label
FROM {with_currency_labels("series", "amount", 1_000_000, "M")}"""

MONTHLY_SALES_LABELS = f"""{_MONTHS}
SELECT period AS year_month, amount::DOUBLE AS sales,
    {number_label("(amount * 100)::HUGEINT", "100000", "1", "$", "K", ",")} AS label
FROM series"""

YEARLY_SALES_TREND = f"""
SELECT year, sales, {_TREND}
FROM ({SALES_BY_YEAR}) WHERE year IS NOT NULL AND sales IS NOT NULL WINDOW line AS ()"""

CATEGORY_SALES_TRENDS = f"""{LINES}, yearly AS (
    SELECT category_1, year, sum(total_price)::DOUBLE AS sales
    FROM lines WHERE year IS NOT NULL AND total_price IS NOT NULL GROUP BY ALL
)
SELECT *, {_TREND} FROM yearly WINDOW line AS (PARTITION BY category_1)"""

ORDER_YEARS = "SELECT row_id, order_date, year(order_date) AS year FROM orderlines"

ORDER_MONTH_BOUNDS = """
SELECT row_id, date_trunc('month', order_date)::DATE AS month_start,
    last_day(order_date) + 1 AS next_month_start
FROM orderlines"""

UNITS_BY_SEASON = """
SELECT month(order_date) AS month_number, strftime(order_date, '%b') AS month,
    coalesce(sum(quantity), 0)::BIGINT AS units
FROM orderlines GROUP BY ALL"""
