"""DuckDB reference queries for the catalogue's price lists, searches and column splits."""

from spokewise.plans.lines_sql import CATALOGUE

OUTER_WHITE_SPACE = r"^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$"

_POSITION = (
    "row_number() OVER (ORDER BY price DESC, bike_id, model, description) AS position"
)

SORT_ROWS = f"SELECT {_POSITION}, model, price::DOUBLE AS price FROM bikes"

HEAD_ROWS = """
SELECT row_number() OVER (ORDER BY bike_id, model, description, price) AS position,
    bike_id, model, description, price::DOUBLE AS price
FROM bikes QUALIFY position <= 6"""

SLICE_ROWS = f"""
SELECT {_POSITION}, bike_id, model, description, price::DOUBLE AS price
FROM bikes WHERE price IS NOT NULL QUALIFY position > count(*) OVER () - 5"""

FILTER_RANGE = f"{SORT_ROWS} WHERE price > 5000 AND price < 10000"

FILTER_ABOVE_MEAN = """
SELECT model, price::DOUBLE AS price FROM bikes
QUALIFY bikes.price * count(bikes.price) OVER () > sum(bikes.price) OVER ()"""

FILTER_PATTERN = """
SELECT model, price::DOUBLE AS price FROM bikes
WHERE price > 6000 AND contains(model, 'Supersix')"""

KEYWORD_FLAGS = """
SELECT model, contains(model, 'Supersix')::INT AS supersix, contains(model, 'Black')::INT AS black
FROM bikes"""

SEPARATE_DESCRIPTION = f"""{CATALOGUE}
SELECT description, category_1, category_2, frame_material FROM catalogue"""

SEPARATE_RAGGED = """
SELECT bike_id, model, words[1] AS model_1, words[2] AS model_2, words[3] AS model_3,
    words[4] AS model_4, words[5] AS model_5, words[6] AS model_6, words[7] AS model_7
FROM (SELECT *, string_split(model, ' ') AS words FROM bikes)"""

REPLACE_FIRST = f"""{CATALOGUE}
SELECT bike_id, model, frame_material,
    CASE WHEN try(regexp_matches(model, frame_material)) IS NOT NULL
        THEN regexp_replace(
            regexp_replace(model, frame_material, ''), '{OUTER_WHITE_SPACE}', '', 'g')
    END AS short_model
FROM catalogue"""

MODELS_AND_PRICES = "SELECT model, price::DOUBLE AS price FROM bikes"

CATALOGUE_AS_PRODUCTS = """
SELECT bike_id AS product_id, model AS product_name, description, price::DOUBLE AS unit_price
FROM bikes"""

DISTINCT_CATALOGUE = "SELECT DISTINCT * REPLACE (price::DOUBLE AS price) FROM bikes"

NUMBERED_EDITIONS = """
SELECT bike_id, model, regexp_matches(model, ' [0-9]$') AS is_numbered FROM bikes"""

MODEL_SEARCH_KEYS = "SELECT bike_id, model, lower(model) AS search_key FROM bikes"

CATALOGUE_BY_PRICE_CLASS = f"""{CATALOGUE}, classes AS (
    SELECT category_2, row_number() OVER (ORDER BY median(price * 2), category_2) AS level
    FROM catalogue WHERE category_2 IS NOT NULL AND price IS NOT NULL GROUP BY category_2
)
SELECT category_2, bike_id, model, price::DOUBLE AS price, level
FROM catalogue LEFT JOIN classes USING (category_2)"""
