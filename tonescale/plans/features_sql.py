"""DuckDB reference queries for the feature jobs."""

from tonescale.plans.common_sql import WHITESPACE_TOKENS, hashed_cte

HASHED_CTE = hashed_cte("prepared_reviews")
HASHED_TRAIN_CTE = hashed_cte("prepared_reviews WHERE split = 'train'")
TRAIN_ROW_COUNT = "(SELECT count(*) FROM prepared_reviews WHERE split = 'train')"

IDF_WEIGHTS = f"""
WITH {HASHED_TRAIN_CTE}
SELECT bucket, count(DISTINCT row_id) AS doc_freq, ln(({TRAIN_ROW_COUNT} + 1) / (doc_freq + 1)) AS idf
FROM (SELECT range::INTEGER AS bucket FROM range(50000)) LEFT JOIN hashed USING (bucket)
GROUP BY bucket"""

TFIDF_FEATURES = f"""
WITH {HASHED_CTE}
SELECT *,
    tf * ln(({TRAIN_ROW_COUNT} + 1) / (count(*) FILTER (split = 'train') OVER (PARTITION BY bucket) + 1))
        AS tfidf
FROM (SELECT row_id, bucket, split, label::DOUBLE AS label, count(*)::INTEGER AS tf
      FROM hashed GROUP BY ALL)"""

BUCKET_DICTIONARY = f"""
WITH {HASHED_TRAIN_CTE}
SELECT bucket, count(*) AS n_tokens, sum(uses)::BIGINT AS n,
    first(token ORDER BY uses DESC, token) AS top_token, max(uses) / sum(uses) AS top_share
FROM (SELECT bucket, token, count(*) AS uses FROM hashed GROUP BY ALL) GROUP BY bucket"""

UNSEEN_TOKEN_RATES = f"""
WITH {HASHED_CTE},
marked AS (
    SELECT row_id, token,
        token NOT IN (SELECT token FROM hashed WHERE split = 'train') AS new_token,
        bucket NOT IN (SELECT bucket FROM hashed WHERE split = 'train') AS new_bucket
    FROM hashed)
SELECT split, count(DISTINCT row_id) AS n_rows, count(token) AS n_tokens,
    count(*) FILTER (new_token) AS n_unseen, count(*) FILTER (new_bucket) AS n_unseen_bucket,
    count(DISTINCT row_id) FILTER (new_token) AS n_rows_unseen,
    n_unseen / nullif(n_tokens, 0) AS unseen_rate
FROM prepared_reviews LEFT JOIN marked USING (row_id) WHERE split <> 'train' GROUP BY split"""

REVIEW_KEYWORDS = f"""
WITH terms AS (
    SELECT row_id, split, token, count(*) AS tf
    FROM (SELECT row_id, split, unnest({WHITESPACE_TOKENS}) AS token FROM prepared_reviews) GROUP BY ALL),
weighted AS (
    SELECT row_id, token,
        tf * ln(({TRAIN_ROW_COUNT} + 1) / (count(*) FILTER (split = 'train') OVER (PARTITION BY token) + 1))
            AS tfidf
    FROM terms)
SELECT row_id,
    (row_number() OVER (PARTITION BY row_id ORDER BY round(tfidf, 9) DESC, token))::INTEGER AS token_rank,
    token, tfidf
FROM weighted QUALIFY token_rank <= 3"""
