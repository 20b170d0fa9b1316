"""DuckDB batch queries for the expected streaming table contents after all lines are processed."""

from spokewise.plans.lines_sql import ENTRIES, KNOWN_SUM, LINES, WIDE_COLUMNS
from spokewise.plans.upkeep_sql import IS_LATEST_ENTRY

STREAM_WIDE_TABLE = f"{LINES} SELECT row_id, {WIDE_COLUMNS} FROM lines"

STREAM_MONTHLY_SALES = f"""{LINES}
SELECT year_month, category_1, count(*) AS line_count,
    count(*) - count(total_price) AS missing_lines, {KNOWN_SUM}::DOUBLE AS known_sales
FROM priced GROUP BY ALL"""

STREAM_ORDER_VALUE = f"""{ENTRIES}
SELECT order_id, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    sum(line_value)::DOUBLE AS total_price
FROM (SELECT * FROM entries QUALIFY {IS_LATEST_ENTRY})
WHERE order_id IS NOT NULL AND order_line IS NOT NULL GROUP BY order_id"""

STREAM_TOP_CUSTOMERS = f"""{LINES}, spend AS (
    SELECT year, bikeshop_name, sum(total_price) AS amount FROM lines
    WHERE year IS NOT NULL AND bikeshop_name IS NOT NULL AND total_price IS NOT NULL GROUP BY ALL
)
SELECT year, bikeshop_name, rank() OVER (PARTITION BY year ORDER BY amount DESC) AS rank,
    amount::DOUBLE AS revenue, revenue / nullif(sum(amount) OVER (PARTITION BY year), 0) AS share
FROM spend QUALIFY rank <= 10"""

STREAM_PURCHASE_MIX = f"""{LINES}
SELECT customer_id, category_1, category_2, sum(quantity)::BIGINT AS total_qty,
    total_qty / nullif(sum(total_qty) OVER (PARTITION BY customer_id), 0) AS pct
FROM priced WHERE customer_id IS NOT NULL AND quantity IS NOT NULL
GROUP BY customer_id, category_1, category_2"""
