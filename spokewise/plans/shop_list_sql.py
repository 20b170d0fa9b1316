"""Shop list cleaning and ordering queries in DuckDB SQL."""

from spokewise.plans.catalogue_sql import OUTER_WHITE_SPACE
from spokewise.plans.lines_sql import CATALOGUE

_DISTINCT_NAMES = (
    "(SELECT DISTINCT bikeshop_name FROM bikeshops WHERE bikeshop_name IS NOT NULL)"
)

SHOPS_WITH_CITY_AND_STATE = f"{CATALOGUE} SELECT * EXCLUDE (location) FROM shops"

SHOP_LOCATIONS_SPLIT = f"{CATALOGUE} SELECT * FROM shops"

SERVED_CITIES = f"{CATALOGUE} SELECT DISTINCT city, state FROM shops"

SHOP_ADDRESS_LINES = f"""{CATALOGUE}
SELECT bikeshop_id, concat(coalesce(bikeshop_name, 'NA'), ' (', coalesce(city, 'NA'), ', ',
    coalesce(state, 'NA'), ')') AS address_line
FROM shops"""

SHOP_DISPLAY_NAMES = """
SELECT bikeshop_id, coalesce(bikeshop_name, location) AS display_name FROM bikeshops"""

SHOP_NAMES_IN_CAPITALS = """
SELECT bikeshop_id, bikeshop_name, upper(replace(bikeshop_name, 'ß', 'ss')) AS printed_name
FROM bikeshops"""

TRIMMED_SHOP_NAMES = f"""
SELECT bikeshop_id, bikeshop_name,
    regexp_replace(bikeshop_name, '{OUTER_WHITE_SPACE}', '', 'g') AS trimmed_name
FROM bikeshops"""

SHOP_NAME_LEVELS = f"SELECT *, row_number() OVER (ORDER BY bikeshop_name) AS level FROM {_DISTINCT_NAMES}"

SHOP_NAME_LEVELS_REVERSED = f"""
SELECT *, row_number() OVER (ORDER BY bikeshop_name DESC) AS level FROM {_DISTINCT_NAMES}"""

SHOP_NAME_LEVELS_PINNED = f"""
SELECT *, row_number() OVER (ORDER BY bikeshop_name != 'Other', bikeshop_name) AS level
FROM {_DISTINCT_NAMES}"""

SHOP_STATE_CODES = f"""{CATALOGUE}
SELECT bikeshop_id, state,
    CASE WHEN state IS NOT NULL THEN dense_rank() OVER (ORDER BY state) END AS state_code
FROM shops"""
