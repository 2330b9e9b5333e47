"""DuckDB reference queries for the scoring jobs."""

from tonescale.plans.common_sql import hashed_cte, stemmed_cte

_SCORABLE_REVIEWS = """
(SELECT DISTINCT review_id, title, text FROM reviews) WHERE title IS NOT NULL AND text IS NOT NULL"""

SCORE_REVIEWS = f"""
WITH {stemmed_cte(_SCORABLE_REVIEWS)}, {hashed_cte("(SELECT review_id, text FROM stemmed)")}
SELECT review_id, coalesce(sum(idf * weight), 0) AS score, (score > 0)::INTEGER AS prediction
FROM stemmed LEFT JOIN hashed USING (review_id) LEFT JOIN linear_model USING (bucket)
GROUP BY review_id"""

EXPLAIN_SCORES = f"""
WITH {hashed_cte("prepared_reviews")}
SELECT row_id,
    (row_number() OVER (PARTITION BY row_id ORDER BY abs(contribution) DESC, token))::INTEGER
        AS token_rank,
    token, contribution, sum(contribution) OVER (PARTITION BY row_id) AS score
FROM (SELECT row_id, token, count(*) * idf * weight AS contribution
      FROM hashed JOIN linear_model USING (bucket) GROUP BY row_id, token, idf, weight)
QUALIFY token_rank <= 3"""
