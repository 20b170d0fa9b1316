"""DuckDB reference queries for the parts of the corpus jobs' results expressible in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

WORD_STATISTICS = rf"""
    WITH split AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words FROM documents),
    windows AS (
        SELECT doc_id, place, words[place:place + 4] AS five
        FROM (SELECT doc_id, words, unnest(range(1, len(words) - 3)) AS place FROM split)
        QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
    ),
    repeats AS (
        SELECT doc_id, count(DISTINCT word) AS repeated
        FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word FROM windows) GROUP BY doc_id
    ),
    lines AS (
        SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates
        FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM split)
        WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        coalesce(duplicates, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)"""

SOURCE_SIZES = f"""
    SELECT doc_id, len({_WORDS}) AS size,
        sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
    FROM documents"""

REVISITS = """
    SELECT page_id, strlen(payload) AS payload_bytes,
        if(page_id = latest, 'response', 'revisit') AS record_type,
        nullif(latest, page_id) AS refers_to
    FROM (
        SELECT page_id, coalesce(html, '') AS payload,
            max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
        FROM pages
    )"""
