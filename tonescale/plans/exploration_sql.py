"""DuckDB reference queries for the exploration jobs."""

from tonescale.plans.common_sql import CLASS_NAME, IS_COMPLETE, REVIEW_SPLIT, tokenized

REVIEW_PREVIEW = f"""
SELECT DISTINCT review_id, sentiment, title, text, count(*) OVER () AS n_complete
FROM reviews WHERE {IS_COMPLETE} ORDER BY review_id LIMIT 5"""

CLASS_DISTRIBUTION = f"""
SELECT {CLASS_NAME} AS class_name, (sentiment = 2)::INTEGER AS label, count(*) AS n,
    n / sum(n) OVER () AS share
FROM reviews WHERE {IS_COMPLETE} GROUP BY 1, 2"""

BALANCED_SAMPLE = """
WITH rated AS (SELECT DISTINCT review_id, sentiment, title, text FROM reviews WHERE sentiment IN (1, 2))
SELECT * FROM rated
QUALIFY row_number() OVER (PARTITION BY sentiment ORDER BY md5('sample:' || review_id), review_id)
    <= (SELECT least(count(*) // 20, count(*) FILTER (sentiment = 1), count(*) FILTER (sentiment = 2))
        FROM rated)"""

TOKENIZE_REVIEWS = f"""
WITH {tokenized(f"reviews WHERE {IS_COMPLETE}")}
SELECT review_id,
    coalesce(array_to_string(title_tokens, ' '), '') AS title_tokens,
    coalesce(array_to_string(text_tokens, ' '), '') AS text_tokens,
    coalesce(array_to_string(title_tokens || text_tokens, ' '), '') AS combined
FROM tokenized"""

CLEANING_FUNNEL = f"WITH {tokenized(f'reviews WHERE {IS_COMPLETE}')}" + "\nUNION ALL".join(
    rf"""
SELECT '{field}' AS field_name, count(*) AS n_reviews,
    coalesce(sum(len(regexp_extract_all({field}, '[^ ]+'))), 0)::BIGINT AS n_raw,
    coalesce(sum(len(regexp_extract_all({field}, '[a-zA-Z0-9\t-\r][^ ]*'))), 0)::BIGINT AS n_cleaned,
    coalesce(sum(len({field}_tokens)), 0)::BIGINT AS n_kept,
    (SELECT count(DISTINCT token) FROM (SELECT unnest({field}_tokens) AS token FROM tokenized))
        AS n_distinct,
    count(*) FILTER (len({field}_tokens) = 0) AS n_emptied
FROM tokenized""" for field in ("title", "text")
)

KEYED_SPLIT = f"""
SELECT review_id, (sentiment = 2)::INTEGER AS label, {REVIEW_SPLIT} AS split
FROM reviews WHERE {IS_COMPLETE}"""
