"""DuckDB reference queries for the error analysis jobs."""

from tonescale.plans.common_sql import curve, tokenized
from tonescale.plans.evaluation_sql import PREDICTED_CTE

METRICS_BY_PRODUCT = f"""
WITH {PREDICTED_CTE},
matched AS (
    FROM predicted JOIN (SELECT DISTINCT review_id, product_id FROM reviews) USING (review_id)
    WHERE raw_pos IS NOT NULL AND product_id IS NOT NULL),
{curve("matched", "run_id, product_id")}
SELECT run_id, product_id, count(*) AS n, count(*) FILTER (label = 1) AS n_positive,
    avg((label = prediction)::INTEGER) AS accuracy, auc_roc
FROM matched JOIN areas USING (run_id, product_id) GROUP BY ALL"""

ACCURACY_BY_LENGTH = f"""
WITH {PREDICTED_CTE},
lengths AS (
    SELECT DISTINCT review_id,
        if(length(text) > 0, 2 ** floor(log2(length(text) + 0.5)), 0)::INTEGER AS min_chars
    FROM reviews)
SELECT run_id, min_chars, count(*) AS n, count(*) FILTER (label = 1) AS n_positive,
    count(*) FILTER (prediction = 1) AS n_predicted_positive,
    avg((label = prediction)::INTEGER) AS accuracy
FROM predicted JOIN lengths USING (review_id) GROUP BY ALL"""

WORST_MISTAKES = """
SELECT run_id, label,
    (row_number() OVER (PARTITION BY run_id, label ORDER BY confidence DESC, review_id))::INTEGER
        AS mistake_rank,
    review_id, confidence, title, text
FROM (SELECT DISTINCT run_id, label, review_id, abs(raw_pos - raw_neg) AS confidence
      FROM scored_reviews WHERE label <> prediction AND confidence IS NOT NULL)
    LEFT JOIN (SELECT DISTINCT review_id, title, text FROM reviews) USING (review_id)
QUALIFY mistake_rank <= 10"""

MISTAKE_WORDS = f"""
WITH {PREDICTED_CTE}, {tokenized("reviews")},
counts AS (
    SELECT run_id, word, count(*) AS n_reviews, count(*) FILTER (label <> prediction) AS n_wrong
    FROM (SELECT DISTINCT run_id, review_id, label, prediction FROM predicted)
        JOIN (SELECT DISTINCT review_id, unnest(words) AS word FROM tokenized) USING (review_id)
    GROUP BY ALL HAVING n_reviews >= 10)
SELECT run_id,
    (row_number() OVER (
        PARTITION BY run_id ORDER BY n_wrong / n_reviews DESC, n_reviews DESC, word))::INTEGER
        AS word_rank,
    word, n_reviews, n_wrong
FROM counts QUALIFY word_rank <= 10"""

MODEL_DISAGREEMENT = f"""
WITH {PREDICTED_CTE},
outcomes AS (
    SELECT DISTINCT experiment_id, run_id, review_id, label = prediction AS ok
    FROM predicted JOIN model_runs USING (run_id))
SELECT a.run_id AS run_a, b.run_id AS run_b, experiment_id,
    count(*) FILTER (a.ok AND b.ok) AS n_both, count(*) FILTER (a.ok AND NOT b.ok) AS n_only_a,
    count(*) FILTER (b.ok AND NOT a.ok) AS n_only_b, count(*) FILTER (NOT (a.ok OR b.ok)) AS n_neither
FROM outcomes a JOIN outcomes b USING (experiment_id, review_id)
WHERE a.run_id < b.run_id GROUP BY ALL"""
