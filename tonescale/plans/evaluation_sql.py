"""DuckDB reference queries for the exact evaluation jobs."""

from tonescale.plans.common_sql import curve

PREDICTED_CTE = "predicted AS (FROM scored_reviews WHERE label IS NOT NULL AND prediction IS NOT NULL)"

_CLASSES_CTE = """
classes AS (
    SELECT run_id, class, count(*) FILTER (label = class) AS n_true,
        count(*) FILTER (prediction = class) AS n_predicted,
        count(*) FILTER (label = prediction) AS hits
    FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class FROM predicted) GROUP BY ALL)"""

_PREDICTED_WITH_SCORE_CTE = """
predicted AS (
    FROM scored_reviews WHERE label IS NOT NULL AND prediction IS NOT NULL AND raw_pos IS NOT NULL)"""

METRICS_REPORT = f"""
WITH {_PREDICTED_WITH_SCORE_CTE}, {_CLASSES_CTE}, {curve("predicted")}
SELECT run_id, sum(n_true)::BIGINT AS n, auc_pr, auc_roc,
    sum(n_true * 2 * hits / (n_true + n_predicted)) / n AS f1, sum(hits) / n AS accuracy
FROM classes JOIN areas USING (run_id) GROUP BY run_id, auc_pr, auc_roc"""

ROC_CURVE = f"""
WITH {curve("scored_reviews")}
SELECT run_id, threshold, tp, fp, tp / nullif(all_pos, 0) AS tpr, fp / nullif(all_neg, 0) AS fpr
FROM curve"""

PRECISION_RECALL_CURVE = f"""
WITH {curve("scored_reviews")}
SELECT run_id, threshold, tp + fp AS n_flagged, tp / (tp + fp) AS precision_rate,
    tp / all_pos AS recall_rate
FROM curve WHERE all_pos > 0"""

CONFUSION_MATRIX = f"""
WITH {PREDICTED_CTE}, {_CLASSES_CTE},
cells AS (
    SELECT run_id, class AS label, unnest(list(class) OVER (PARTITION BY run_id)) AS prediction
    FROM classes)
SELECT run_id, label, prediction, count(review_id) AS n
FROM cells LEFT JOIN predicted USING (run_id, label, prediction) GROUP BY ALL"""

PER_CLASS_REPORT = f"""
WITH {PREDICTED_CTE}, {_CLASSES_CTE}
SELECT run_id, class AS label, n_true, n_predicted,
    hits / greatest(n_predicted, 1) AS precision_rate, hits / greatest(n_true, 1) AS recall_rate,
    2 * hits / (n_true + n_predicted) AS f1
FROM classes"""

AUC_BY_SCORE_CHOICE = f"""
WITH choices AS (
    SELECT run_id, model, label, unnest(['pos', 'neg', 'both']) AS choice,
        unnest([raw_pos, -raw_neg, CASE
            WHEN model NOT IN ('decision_tree', 'random_forest') THEN raw_pos - raw_neg
            WHEN raw_pos + raw_neg = 0 THEN 0.5 ELSE raw_pos / (raw_pos + raw_neg) END]) AS score
    FROM scored_reviews JOIN model_runs USING (run_id)
    WHERE raw_neg IS NOT NULL AND raw_pos IS NOT NULL),
{curve("choices", "run_id, model, choice", "score")}
SELECT run_id, model, max(auc_roc) FILTER (choice = 'pos') AS auc_raw_pos,
    max(auc_roc) FILTER (choice = 'neg') AS auc_raw_neg,
    max(auc_roc) FILTER (choice = 'both') AS auc_both
FROM areas WHERE auc_roc IS NOT NULL GROUP BY ALL"""

BEST_THRESHOLD = f"""
WITH {_PREDICTED_WITH_SCORE_CTE}, {curve("predicted")}
SELECT run_id, threshold, all_pos + all_neg AS n, tp + all_neg - fp AS n_correct, n_correct_logged,
    n_correct / n AS accuracy
FROM curve JOIN (
    SELECT run_id, count(*) FILTER (label = prediction) AS n_correct_logged FROM predicted GROUP BY ALL
) USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY n_correct DESC, threshold DESC) = 1"""

AUC_CONFIDENCE_INTERVAL = f"""
WITH {curve("scored_reviews")},
placements AS (
    SELECT curve.run_id, label, all_pos, all_neg,
        if(label = 1, (all_neg - fp + neg / 2) / all_neg, (tp - pos / 2) / all_pos) AS placement
    FROM scored_reviews JOIN curve ON scored_reviews.run_id = curve.run_id AND raw_pos = threshold
    WHERE all_pos >= 2 AND all_neg >= 2)
SELECT run_id, avg(placement) FILTER (label = 1) AS auc_roc,
    sqrt(var_samp(placement) FILTER (label = 1) / all_pos
        + var_samp(placement) FILTER (label = 0) / all_neg) AS std_error,
    greatest(auc_roc - 1.96 * std_error, 0) AS auc_low, least(auc_roc + 1.96 * std_error, 1) AS auc_high
FROM placements GROUP BY run_id, all_pos, all_neg"""
