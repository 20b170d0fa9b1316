"""Final state of the incrementally maintained tables, computed in a single pass in DuckDB SQL."""

from spokewise.plans.lines_sql import ENTRIES

IS_LATEST_ENTRY = "row_id = max(row_id) OVER (PARTITION BY order_id, order_line)"

_MERGED = """
WITH latest AS (
    SELECT * FROM bike_updates WHERE bike_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY updated_at DESC, update_id DESC) = 1
), merged AS (
    SELECT bike_id, model, description, price,
        if(bike_id IN (SELECT bike_id FROM bikes), 'updated', 'inserted') AS status, update_id
    FROM latest
    UNION ALL SELECT *, 'kept', NULL FROM bikes ANTI JOIN latest USING (bike_id)
)"""

UPSERT_ORDERLINES = f"""
SELECT order_id, order_line, row_id, order_date, customer_id, product_id, quantity FROM orderlines
WHERE order_id IS NOT NULL AND order_line IS NOT NULL QUALIFY {IS_LATEST_ENTRY}"""

INCREMENTAL_MONTHLY_SALES = f"""{ENTRIES}
SELECT year_month, count(*) AS line_count, sum(line_value)::DOUBLE AS sales
FROM (SELECT * FROM entries QUALIFY {IS_LATEST_ENTRY} OR order_id IS NULL OR order_line IS NULL)
GROUP BY year_month"""

UPSERT_CATALOGUE = f"{_MERGED} SELECT * REPLACE (price::DOUBLE AS price) FROM merged"

REFRESH_WIDE_TABLE = f"""{_MERGED}
SELECT row_id, order_date, product_id, quantity, price::DOUBLE AS price,
    (price * quantity)::DOUBLE AS total_price, model,
    string_split(description, ' - ')[1] AS category_1,
    string_split(description, ' - ')[2] AS category_2,
    string_split(description, ' - ')[3] AS frame_material, update_id IS NOT NULL AS refreshed
FROM orderlines LEFT JOIN merged ON product_id IS NOT DISTINCT FROM bike_id"""
