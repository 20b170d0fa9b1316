"""DuckDB SQL queries for the denormalized order lines table and related extracts."""

from spokewise.plans.lines_sql import LINES, WIDE_COLUMNS

WRANGLE_ORDERLINES = f"{LINES} SELECT {WIDE_COLUMNS} FROM lines"

ARCHIVE_ORDERLINES = "SELECT *, year(order_date) AS order_year FROM orderlines"

LINES_WITH_BIKES = """
SELECT orderlines.*, model, description, price::DOUBLE AS price
FROM orderlines LEFT JOIN bikes ON product_id IS NOT DISTINCT FROM bike_id"""

LINES_WITH_BIKES_AND_SHOPS = f"""
SELECT * EXCLUDE (bikeshop_id)
FROM ({LINES_WITH_BIKES}) LEFT JOIN bikeshops ON customer_id IS NOT DISTINCT FROM bikeshop_id"""

FILTER_IN = f"{WRANGLE_ORDERLINES} WHERE category_2 IN ('Over Mountain', 'Trail', 'Endurance Road')"

SELECT_BY_TYPE = f"""
SELECT order_id, customer_id, product_id, order_line, quantity, price, total_price
FROM ({WRANGLE_ORDERLINES})"""

LINES_WITHOUT_CUSTOMERS = f"""
SELECT * EXCLUDE (customer_id, bikeshop_name, city) FROM ({WRANGLE_ORDERLINES})"""

LINES_WITHOUT_IDS = f"""
SELECT * EXCLUDE (order_id, customer_id, product_id) FROM ({WRANGLE_ORDERLINES})"""

LINES_KEYS_FIRST = f"""{LINES}
SELECT order_date, row_id, * EXCLUDE (order_date, row_id)
FROM (SELECT row_id, {WIDE_COLUMNS} FROM lines)"""
