"""DuckDB SQL queries for input data quality checks."""

_HAS_NULL = """(order_id IS NULL OR order_line IS NULL OR order_date IS NULL
    OR customer_id IS NULL OR product_id IS NULL OR quantity IS NULL)"""

_MATCHED = """
WITH matched AS (
    SELECT *, (SELECT count(*) FROM bikes WHERE bike_id = product_id) AS bike_rows,
        (SELECT count(price) FROM bikes WHERE bike_id = product_id) AS prices,
        (SELECT count(*) FROM bikeshops WHERE bikeshop_id = customer_id) AS shop_rows
    FROM orderlines
)"""

INPUT_AUDIT = f"""{_MATCHED}
SELECT 'null_field' AS check_name, count(*) AS checked_rows,
    count(*) FILTER ({_HAS_NULL}) AS failing_rows FROM orderlines
UNION ALL SELECT 'unknown_product', count(*), count(product_id) FILTER (bike_rows = 0) FROM matched
UNION ALL SELECT 'unknown_customer', count(*), count(customer_id) FILTER (shop_rows = 0)
    FROM matched
UNION ALL SELECT 'repeated_line', count(*), count(line) - count(DISTINCT line)
    FROM (SELECT order_id || '.' || order_line AS line FROM orderlines)
UNION ALL SELECT 'null_bike_id', count(*), count(*) - count(bike_id) FROM bikes
UNION ALL SELECT 'repeated_bike_id', count(*), count(bike_id) - count(DISTINCT bike_id) FROM bikes
UNION ALL SELECT 'null_price', count(*), count(*) - count(price) FROM bikes
UNION ALL SELECT 'bad_description', count(*),
    count(*) FILTER (len(string_split(description, ' - ')) IS DISTINCT FROM 3) FROM bikes
UNION ALL SELECT 'long_model', count(*), count(*) FILTER (len(string_split(model, ' ')) > 7)
    FROM bikes
UNION ALL SELECT 'null_shop_id', count(*), count(*) - count(bikeshop_id) FROM bikeshops
UNION ALL SELECT 'repeated_shop_id', count(*), count(bikeshop_id) - count(DISTINCT bikeshop_id)
    FROM bikeshops
UNION ALL SELECT 'bad_location', count(*),
    count(*) FILTER (len(string_split(location, ', ')) IS DISTINCT FROM 2) FROM bikeshops"""

QUARANTINE_ORDERLINES = f"""{_MATCHED}
SELECT row_id, order_id, customer_id, product_id,
    CASE WHEN {_HAS_NULL} THEN 'missing_field'
        WHEN bike_rows = 0 THEN 'unknown_product' WHEN shop_rows = 0 THEN 'unknown_customer'
        WHEN bike_rows > 1 THEN 'ambiguous_product' WHEN shop_rows > 1 THEN 'ambiguous_customer'
        WHEN prices = 0 THEN 'no_price' END AS reason
FROM matched WHERE reason IS NOT NULL"""
