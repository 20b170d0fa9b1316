"""DuckDB SQL queries for sales by product, model and product family."""

from spokewise.plans.lines_sql import LINES
from spokewise.plans.product_names_sql import with_model_base

MODEL_BASE_REVENUE = f"""{LINES}
SELECT row_number() OVER (ORDER BY sum(total_price) DESC, model_base) AS rank, model_base,
    count(DISTINCT model) AS model_count, sum(quantity)::BIGINT AS units,
    sum(total_price)::DOUBLE AS revenue
FROM {with_model_base("priced")} WHERE total_price IS NOT NULL GROUP BY model_base"""

LEVELS_BY_MEASURE = f"""{LINES}
SELECT model, median(total_price * 2)::DOUBLE / 2 AS median_value,
    row_number() OVER (ORDER BY median_value, min(row_id), model) AS level,
    count(*) OVER () + 1 - level AS reversed_level
FROM priced WHERE model IS NOT NULL AND total_price IS NOT NULL GROUP BY model"""

PRODUCT_RUNNING_UNITS = """
SELECT product_id, order_date, row_id, quantity,
    (sum(coalesce(quantity, 0)) OVER (PARTITION BY product_id ORDER BY order_date, row_id))::BIGINT
        AS units_sold
FROM orderlines"""

PRODUCT_PARETO = """
SELECT *, sum(units) OVER ranking / nullif(sum(units) OVER (), 0) AS cum_pct,
    row_number() OVER ranking AS rank
FROM (
    SELECT product_id, sum(quantity)::BIGINT AS units FROM orderlines
    WHERE product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY product_id
) WINDOW ranking AS (ORDER BY units DESC, product_id)"""
