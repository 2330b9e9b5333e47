"""DuckDB reference query for the best trial of each logged hyperparameter search."""

from tonescale.plans.common_sql import curve

BEST_TRIAL = f"""
WITH {curve("scored_reviews")}
SELECT experiment_id, run_id, trial, reg_param, max_iter, tol, fit_intercept, standardization,
    auc_roc, count(*) OVER (PARTITION BY experiment_id) AS n_trials
FROM model_runs JOIN areas USING (run_id) WHERE trial IS NOT NULL AND auc_roc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY auc_roc DESC, trial, run_id) = 1"""
