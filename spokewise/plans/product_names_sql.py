"""DuckDB SQL queries for product name features and corrections."""

from spokewise.plans.catalogue_sql import OUTER_WHITE_SPACE


def with_model_base(table: str, wheel_size_word: int = 1) -> str:
    """Build a subquery that derives ``model_base`` and ``model_tier`` from the ``model`` column."""
    return f"""(
        SELECT * EXCLUDE (words, k),
            CASE WHEN len(words) >= k THEN array_to_string(words[1:k], ' ') END AS model_base,
            regexp_replace(substr(model, length(model_base) + 1), '{OUTER_WHITE_SPACE}', '', 'g')
                AS model_tier
        FROM (
            SELECT *, string_split(model, ' ') AS words,
                CASE WHEN words[1] ILIKE '%supersix%' THEN 2 WHEN words[1] ILIKE '%beast%' THEN 4
                    WHEN words[1] ILIKE '%bad%' OR words[1] ILIKE '%fat%' THEN 2
                    WHEN words[{wheel_size_word}] LIKE '%29%' THEN 2 ELSE 1 END AS k
            FROM {table}))"""


def _keyword_flags(sep_pattern: str) -> str:
    keywords = ("black", "red", "hi_mod", "team", "ultegra", "dura_ace", "disc")
    return ", ".join(
        f"regexp_matches(lower(model_tier), '{keyword.replace('_', sep_pattern)}')::INT AS {keyword}"
        for keyword in keywords
    )


_RULES = """
WITH RECURSIVE rules AS (
    SELECT old_model, arg_min(new_model, fix_id) AS new_model, min(fix_id) AS fix_id
    FROM model_fixes WHERE old_model IS NOT NULL AND new_model IS NOT NULL GROUP BY old_model
)"""

PRODUCT_NAME_FEATURES = f"""
WITH corrected AS (
    SELECT coalesce(MAP {{
        'CAAD Disc Ultegra': 'CAAD12 Disc Ultegra',
        'Supersix Evo Hi-Mod Utegra': 'Supersix Evo Hi-Mod Ultegra',
        'Syapse Carbon Tiagra': 'Synapse Carbon Tiagra'
    }}[model], model) AS model
    FROM bikes
)
SELECT *, {_keyword_flags("_")} FROM {with_model_base("corrected")}"""

PRODUCT_NAME_FEATURES_CORRECTED = f"""{_RULES}, corrected AS (
    SELECT bike_id, coalesce(new_model, model) AS model, description, price::DOUBLE AS price
    FROM bikes LEFT JOIN rules ON model = old_model
)
SELECT *, {_keyword_flags("[-_ ]")} FROM {with_model_base("corrected", wheel_size_word=2)}"""

RECODE_VALUES = f"""{_RULES}
SELECT bike_id, model, coalesce(new_model, model) AS fixed_model, fix_id
FROM bikes LEFT JOIN rules ON model = old_model"""

RESOLVE_FIX_CHAINS = f"""{_RULES}, ending AS (
    SELECT old_model, new_model AS final_model, (old_model != new_model)::BIGINT AS hops
    FROM rules WHERE old_model = new_model OR new_model NOT IN (SELECT old_model FROM rules)
    UNION ALL
    SELECT rules.old_model, final_model, hops + 1
    FROM rules JOIN ending ON new_model = ending.old_model WHERE rules.old_model != new_model
)
SELECT old_model, final_model, hops, hops IS NULL AS circular
FROM rules LEFT JOIN ending USING (old_model)"""
