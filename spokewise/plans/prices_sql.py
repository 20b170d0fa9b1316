"""DuckDB SQL queries for price distributions."""

from spokewise.operators.distributions_sql import (
    box_stats,
    density,
    with_iqr_fences,
    histogram,
)
from spokewise.plans.lines_sql import LINES


def _distinct_prices(group_expr: str) -> str:
    return f"(SELECT DISTINCT {group_expr} AS g, model, price AS v FROM priced WHERE price IS NOT NULL)"


PRICE_HISTOGRAM = (
    f"{LINES} SELECT * EXCLUDE (g) FROM {histogram(_distinct_prices('0'))}"
)

PRICE_HISTOGRAM_BY_MATERIAL = f"""{LINES}
SELECT * RENAME (g AS frame_material) FROM {histogram(_distinct_prices("frame_material"))}"""

PRICE_DENSITY_BY_MATERIAL = f"""{LINES}
SELECT * RENAME (g AS frame_material) FROM {density(_distinct_prices("frame_material"))}"""

PRICE_DENSITY_BY_CATEGORY = f"""{LINES}
SELECT * RENAME (g AS category_1) FROM {density(_distinct_prices("category_1"))}"""

PRICE_BOX_STATS = f"""{LINES}, first_seen AS (
    SELECT category_2, min(row_id) AS first_row_id FROM priced WHERE price IS NOT NULL GROUP BY ALL
)
SELECT category_2, CASE WHEN g IS NOT NULL THEN row_number() OVER (
        PARTITION BY g IS NULL ORDER BY median, first_row_id, g) END AS level,
    n, whisker_low, q1, median, q3, whisker_high, n_outliers
FROM {box_stats(_distinct_prices("category_2"))} JOIN first_seen ON g IS NOT DISTINCT FROM category_2"""

PRICE_OUTLIERS = f"""{LINES}
SELECT g AS category_2, model, v::DOUBLE AS price, if(cents < low, 'low', 'high') AS side,
    if(cents < low, low, high) / 100 AS fence
FROM {with_iqr_fences(_distinct_prices("category_2"))} WHERE cents NOT BETWEEN low AND high"""
