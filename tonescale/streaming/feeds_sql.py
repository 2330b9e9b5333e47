"""DuckDB reference SQL for the final output of each streaming job, computed over the full input."""

from tonescale.plans.common_sql import CLASS_NAME, IS_COMPLETE
from tonescale.plans.features_sql import HASHED_TRAIN_CTE, TRAIN_ROW_COUNT
from tonescale.plans.ingestion_sql import PREPARED_CORPUS
from tonescale.plans.scoring_sql import SCORE_REVIEWS
from tonescale.plans.words_sql import TOP_WORDS

STREAM_DAILY_CLASS_COUNTS = f"""
SELECT posted_at::DATE AS posted_day, {CLASS_NAME} AS class_name, count(DISTINCT review_id) AS n,
    count(DISTINCT review_id) FILTER (received_at > posted_at + INTERVAL 24 HOURS) AS n_late
FROM reviews WHERE {IS_COMPLETE} AND posted_at IS NOT NULL GROUP BY ALL"""

STREAM_TOP_WORDS = TOP_WORDS

STREAM_PREPARE_SPLITS = (
    f"SELECT row_id AS review_id, text, label, split FROM ({PREPARED_CORPUS})"
)

STREAM_FEATURE_STATISTICS = f"""
WITH {HASHED_TRAIN_CTE}
SELECT bucket, count(DISTINCT row_id) AS doc_freq, ln(({TRAIN_ROW_COUNT} + 1) / (doc_freq + 1)) AS idf,
    count(*) FILTER (label = 0) AS tf_negative, count(*) FILTER (label = 1) AS tf_positive
FROM hashed GROUP BY bucket"""

STREAM_PRODUCT_SENTIMENT = f"""
SELECT product_id, count(*) AS n_reviews, count(*) FILTER (score > 0) AS n_predicted_positive
FROM ({SCORE_REVIEWS}) JOIN (SELECT DISTINCT review_id, product_id FROM reviews) USING (review_id)
WHERE product_id IS NOT NULL GROUP BY product_id"""

STREAM_DAILY_ACCURACY = """
SELECT run_id, scored_at::DATE AS scored_day,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) - count(label + prediction) AS n_unjudged,
    avg((label = prediction)::INTEGER) AS accuracy
FROM (SELECT DISTINCT * FROM scored_reviews) GROUP BY ALL"""
