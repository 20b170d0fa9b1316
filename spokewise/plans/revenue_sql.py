"""DuckDB SQL queries for total revenue and revenue by category."""

from spokewise.operators.labels_sql import with_currency_labels
from spokewise.plans.lines_sql import KNOWN_SUM, LINES, STRICT_SUM

TOTAL_REVENUE = f"""{LINES}
SELECT count(*) AS line_count, count(*) - count(total_price) AS missing_lines,
    {STRICT_SUM}::DOUBLE AS revenue, {STRICT_SUM}::DOUBLE / nullif(count(*), 0) AS mean_value,
    {KNOWN_SUM}::DOUBLE AS known_revenue, avg(total_price) AS known_mean
FROM lines"""

MEAN_LINE_MEASURES = f"""{LINES}
SELECT avg(quantity) AS mean_quantity, avg(price) AS mean_price,
    avg(total_price) AS mean_total_price
FROM lines"""

REVENUE_BY_CATEGORY = f"""{LINES}
SELECT category_1, {STRICT_SUM}::DOUBLE AS revenue, {KNOWN_SUM}::DOUBLE AS known_revenue,
    row_number() OVER (ORDER BY revenue DESC, category_1) AS position
FROM lines GROUP BY category_1"""

REVENUE_BY_HIERARCHY = f"""{LINES}
SELECT category_1, category_2, frame_material, {STRICT_SUM}::DOUBLE AS revenue,
    {KNOWN_SUM}::DOUBLE AS known_revenue,
    row_number() OVER (ORDER BY revenue DESC, category_1, category_2, frame_material) AS position
FROM lines GROUP BY category_1, category_2, frame_material"""

RANKED_CATEGORY_REVENUE = f"""{LINES}
SELECT category_2, {STRICT_SUM}::DOUBLE AS revenue,
    CASE WHEN category_2 IS NOT NULL THEN row_number() OVER (
        PARTITION BY category_2 IS NULL ORDER BY revenue DESC, category_2) END AS level
FROM lines GROUP BY category_2"""

CATEGORY_SALES_REPORT = f"""{LINES}, amounts AS (
    SELECT category_1, {STRICT_SUM} AS amount FROM lines GROUP BY category_1
)
SELECT category_1 AS "Primary Category", amount::DOUBLE AS Sales, label AS Sales1
FROM {with_currency_labels("amounts", "amount")}"""

CATEGORY_VALUES = f"""{LINES}
SELECT 'category_1' AS attribute, category_1 AS value FROM priced
UNION SELECT 'category_2', category_2 FROM priced
UNION SELECT 'frame_material', frame_material FROM priced"""

CATEGORY_PAIRS = f"{LINES} SELECT DISTINCT category_1, category_2 FROM priced"

SUMMARIZE_NUMERIC = f"""{LINES}, measured AS (
    SELECT category_1, 'quantity' AS measure, quantity AS v FROM lines
    UNION ALL SELECT category_1, 'price', price FROM lines
    UNION ALL SELECT category_1, 'total_price', total_price FROM lines
)
SELECT category_1, measure, count(v) AS n, count(*) - count(v) AS missing,
    coalesce(sum(v), 0)::DOUBLE AS total, avg(v) AS mean, min(v)::DOUBLE AS minimum,
    max(v)::DOUBLE AS maximum
FROM measured GROUP BY category_1, measure"""

_CATEGORY_YEARS = f"""{LINES}, category_years AS (
    SELECT year, category_2, sum(total_price)::DOUBLE AS sales,
        sales / nullif(sum(sum(total_price)) OVER (PARTITION BY year), 0) AS share
    FROM priced WHERE year IS NOT NULL AND total_price IS NOT NULL GROUP BY year, category_2
)"""

CATEGORY_SHARE_BY_YEAR = f"""{_CATEGORY_YEARS}
SELECT *, lag(share) OVER history AS previous_share,
    sales / nullif(first_value(sales) OVER history, 0) AS sales_index
FROM category_years WINDOW history AS (PARTITION BY category_2 ORDER BY year)"""

MASK_LAST_RANK = f"""{_CATEGORY_YEARS}
SELECT year,
    row_number() OVER (PARTITION BY year ORDER BY category_2 IS NULL, sales DESC, category_2)
        AS position,
    category_2, sales AS revenue, nullif(position, count(*) OVER (PARTITION BY year)) AS rank
FROM category_years"""
