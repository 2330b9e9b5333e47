"""DuckDB reference queries for the ingestion jobs."""

from tonescale.plans.common_sql import (
    CLASS_NAME,
    IS_COMPLETE,
    RECORDS_CTE,
    REVIEW_SPLIT,
    stemmed_cte,
)

CSV_REJECT_REPORT = f"""
WITH {RECORDS_CTE}
SELECT file_id, count(found) AS n_records,
    count(found) FILTER ({IS_COMPLETE}) AS n_complete,
    count(found) FILTER (sentiment IS NULL) AS n_no_sentiment,
    count(found) FILTER (title IS NULL) AS n_no_title,
    count(found) FILTER (text IS NULL) AS n_no_text,
    count(found) FILTER ({IS_COMPLETE} AND sentiment NOT IN (1, 2)) AS n_odd_code
FROM (SELECT DISTINCT file_id FROM review_lines)
    LEFT JOIN (SELECT *, true AS found FROM records) USING (file_id)
GROUP BY file_id"""

PREPARED_CORPUS = f"""
WITH {stemmed_cte(f"(SELECT DISTINCT review_id, sentiment, title, text FROM reviews) WHERE {IS_COMPLETE}")}
SELECT review_id AS row_id, text, (sentiment = 2)::INTEGER AS label, sentiment,
    {CLASS_NAME} AS labeled_sentiment, {REVIEW_SPLIT} AS split
FROM stemmed"""

STORED_SPLIT_SIZES = """
SELECT split, label::DOUBLE AS label, count(*) AS n, n / sum(n) OVER (PARTITION BY split) AS share,
    count(*) - count(labeled_sentiment) AS n_unnamed, sum(length(text))::BIGINT AS n_chars
FROM prepared_reviews GROUP BY 1, 2"""
