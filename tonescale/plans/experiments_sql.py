"""DuckDB reference queries for the naive Bayes experiments."""

from tonescale.plans.common_sql import NAIVE_BAYES_SCORES_CTE
from tonescale.plans.features_sql import HASHED_CTE

NAIVE_BAYES_CROSS_VALIDATION = f"""
WITH {HASHED_CTE},
cases AS (
    SELECT trial, 50000 AS width, row_id, label, (row_id % 5 + 5) % 5 <> trial AS is_train
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS trial FROM prepared_reviews WHERE split <> 'test')),
{NAIVE_BAYES_SCORES_CTE}
SELECT trial AS fold, m AS n_train, count(*) AS n_held_out,
    count(*) FILTER (prediction = label) AS n_correct
FROM bayes_scores GROUP BY ALL"""

FEATURE_WIDTH_SWEEP = f"""
WITH {HASHED_CTE},
cases AS (
    SELECT width AS trial, width, row_id, label, split = 'train' AS is_train
    FROM (SELECT *, unnest([1000, 10000, 50000, 250000]) AS width
          FROM prepared_reviews WHERE split <> 'test')),
{NAIVE_BAYES_SCORES_CTE}
SELECT width,
    (SELECT count(DISTINCT slot) FROM terms WHERE is_train AND trial = width) AS n_buckets,
    (SELECT count(*) FROM bayes_scores WHERE trial = width) AS n_valid,
    (SELECT count(*) FROM bayes_scores WHERE trial = width AND prediction = label) AS n_correct
FROM (SELECT unnest([1000, 10000, 50000, 250000]) AS width)"""
