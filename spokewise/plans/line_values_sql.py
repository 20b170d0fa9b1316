"""DuckDB SQL for the columns derived from each order line's value."""

from spokewise.plans.lines_sql import LINES

_BAND = """CASE WHEN cents > quantile_cont(cents, 0.75) OVER peers THEN 'High'
    WHEN cents > quantile_cont(cents, 0.25) OVER peers THEN 'Medium'
    WHEN cents IS NOT NULL THEN 'Low' END"""
_CENTS = "(total_price * 100)::HUGEINT::DOUBLE AS cents"

VALUE_TRANSFORMS = f"""{LINES}
SELECT row_id, total_price::DOUBLE AS total_price,
    ln(if(total_price > 0, total_price, NULL)) AS total_price_log,
    sqrt(if(total_price >= 0, total_price, NULL)) AS total_price_sqrt
FROM lines"""

NTILE_BINS = f"""{LINES}
SELECT row_id, total_price::DOUBLE AS total_price,
    CASE WHEN total_price IS NOT NULL THEN ntile(3) OVER (
        PARTITION BY total_price IS NULL ORDER BY total_price, row_id) END AS total_price_binned
FROM lines"""

QUANTILE_BANDS = f"""{LINES}
SELECT row_id, total_price::DOUBLE AS total_price, {_BAND} AS band
FROM (SELECT *, {_CENTS} FROM lines) WINDOW peers AS ()"""

SHOP_VALUE_BINS = f"""{LINES}
SELECT row_id, customer_id, total_price::DOUBLE AS total_price,
    CASE WHEN cents IS NOT NULL THEN ntile(3) OVER (
        PARTITION BY customer_id, cents IS NULL ORDER BY cents, row_id) END AS bucket,
    {_BAND} AS band
FROM (SELECT *, {_CENTS} FROM priced) WINDOW peers AS (PARTITION BY customer_id)"""

LINE_SHARE_OF_ORDER = """
SELECT row_id, order_id, quantity,
    CASE WHEN count(quantity) OVER whole = count(*) OVER whole
        THEN quantity / nullif(sum(quantity) OVER whole, 0) END AS share
FROM orderlines WINDOW whole AS (PARTITION BY order_id)"""

EXTRA_UNIT_VALUE = f"""{LINES}
SELECT row_id, total_price::DOUBLE AS total_price, (price * (quantity - 1))::DOUBLE AS extra_value,
    extra_value / nullif(total_price, 0) AS extra_share
FROM priced"""

QUANTITY_CLASSES = """
SELECT row_id, quantity, CASE WHEN quantity < 0 THEN 'Return' WHEN quantity > 10 THEN 'Bulk'
    WHEN quantity > 0 THEN 'Sale' ELSE 'None' END AS kind
FROM orderlines"""

CONCAT_TEXT = """
SELECT row_id, 'Order Line: ' || order_id || '.' || order_line AS label FROM orderlines"""
