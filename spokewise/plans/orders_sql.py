"""DuckDB SQL for order-level aggregates and their distributions."""

from spokewise.operators.distributions_sql import box_stats, equal_width_bin, histogram
from spokewise.plans.lines_sql import LINES, ORDERS, STRICT_SUM

_VALUES = "(SELECT 0 AS g, order_value AS v FROM whole_orders)"
_VALUES_BY_YEAR = "(SELECT year AS g, order_value AS v FROM whole_orders)"
_SIZES_BY_YEAR = "(SELECT year AS g, total_quantity AS v FROM whole_orders)"

ORDER_VALUE = f"""{LINES}
SELECT order_id,
    CASE WHEN count(quantity) = count(*) THEN sum(quantity) END::BIGINT AS total_quantity,
    {STRICT_SUM}::DOUBLE AS total_price
FROM lines GROUP BY order_id"""

ORDER_VALUE_BOX_STATS = (
    f"{ORDERS} SELECT * RENAME (g AS year) FROM {box_stats(_VALUES_BY_YEAR)}"
)

ORDER_SIZE_BOX_STATS = (
    f"{ORDERS} SELECT * RENAME (g AS year) FROM {box_stats(_SIZES_BY_YEAR)}"
)

ORDER_VALUE_HISTOGRAM = f"{ORDERS} SELECT * EXCLUDE (g) FROM {histogram(_VALUES)}"

ORDER_VALUE_HISTOGRAM_BY_YEAR = f"""{ORDERS}
SELECT * RENAME (g AS year) FROM {histogram(_VALUES_BY_YEAR)}"""

ORDER_VALUE_GRID = f"""{ORDERS}, binned AS (
    SELECT {equal_width_bin("total_quantity")} AS quantity_bin,
        {equal_width_bin("order_value")} AS value_bin, order_value
    FROM whole_orders
)
SELECT quantity_bin, value_bin, count(*) AS order_count, sum(order_value)::DOUBLE AS revenue
FROM binned GROUP BY ALL"""

ORDER_VALUE_LOGARITHMS = f"""{ORDERS}
SELECT order_id, order_value::DOUBLE AS order_value,
    ln(if(order_value > 0, order_value, NULL)) AS log_value
FROM whole_orders"""

ORDER_MARKER_SIZES = f"""{ORDERS}
SELECT order_id, order_value::DOUBLE AS order_value,
    sqrt(if(order_value >= 0, order_value, NULL)) AS radius
FROM whole_orders"""

ORDER_UNIT_PRICES = f"""{ORDERS}
SELECT order_id, order_value::DOUBLE / nullif(total_quantity, 0) AS unit_price,
    unit_price >= 5000 AS is_premium
FROM whole_orders"""
