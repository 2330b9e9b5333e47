"""DuckDB reference queries for the naive Bayes jobs."""

from tonescale.plans.common_sql import NAIVE_BAYES_SCORES_CTE
from tonescale.plans.features_sql import HASHED_CTE, TFIDF_FEATURES

NAIVE_BAYES_VALIDATION = f"""
WITH {HASHED_CTE},
cases AS (
    SELECT 0 AS trial, 50000 AS width, row_id, label, split = 'train' AS is_train
    FROM prepared_reviews WHERE split <> 'test'),
{NAIVE_BAYES_SCORES_CTE}
SELECT row_id, label, raw_neg, raw_pos, prediction FROM bayes_scores"""

NAIVE_BAYES_PARAMETERS = f"""
WITH priors AS (
    SELECT label, ln((count(*) + 1) / (sum(count(*)) OVER () + count(*) OVER ())) AS log_prior
    FROM prepared_reviews WHERE split = 'train' GROUP BY label),
sums AS (
    SELECT label::INTEGER AS label, bucket, sum(tfidf) AS total
    FROM ({TFIDF_FEATURES}) WHERE split = 'train' GROUP BY ALL)
SELECT label, bucket, coalesce(total, 0) AS feature_sum,
    ln((feature_sum + 1) / (sum(feature_sum) OVER (PARTITION BY label) + 50000)) AS log_theta, log_prior
FROM (SELECT *, unnest(range(50000))::INTEGER AS bucket FROM priors)
    LEFT JOIN sums USING (label, bucket)"""
