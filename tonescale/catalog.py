"""Registry of the jobs that run on a directory of tables, keyed by name."""

from tonescale.plans import (
    error_analysis,
    evaluation,
    experiments,
    exploration,
    features,
    ingestion,
    scoring,
    training,
    tuning,
    words,
)
from tonescale.streaming import deliveries, feeds

_JOBS = (
    ingestion.csv_reject_report,
    ingestion.prepared_corpus,
    ingestion.stored_split_sizes,
    exploration.review_preview,
    exploration.class_distribution,
    exploration.balanced_sample,
    exploration.tokenize_reviews,
    exploration.cleaning_funnel,
    exploration.approx_length_quantiles,
    exploration.keyed_split,
    words.top_words,
    words.ranked_word_counts,
    words.word_polarity,
    words.top_words_by_field,
    words.top_words_by_product,
    words.approx_frequent_words,
    words.top_stems,
    words.stem_vocabulary,
    features.idf_weights,
    features.tfidf_features,
    features.bucket_dictionary,
    features.unseen_token_rates,
    features.review_keywords,
    features.approx_vocabulary_size,
    training.svm_validation,
    training.tree_validation,
    training.forest_validation,
    training.naive_bayes_validation,
    training.compare_models,
    training.svm_weights,
    training.naive_bayes_parameters,
    training.tree_rules,
    training.forest_word_importance,
    tuning.svm_random_search,
    tuning.best_trial,
    tuning.tuned_svm_holdout,
    experiments.naive_bayes_cross_validation,
    experiments.feature_width_sweep,
    experiments.svm_learning_curve,
    experiments.cleaning_ablation,
    evaluation.metrics_report,
    evaluation.roc_curve,
    evaluation.precision_recall_curve,
    evaluation.confusion_matrix,
    evaluation.per_class_report,
    evaluation.auc_by_score_choice,
    evaluation.best_threshold,
    evaluation.auc_confidence_interval,
    evaluation.binned_auc,
    evaluation.roc_plot_points,
    evaluation.score_calibration,
    error_analysis.metrics_by_product,
    error_analysis.accuracy_by_length,
    error_analysis.worst_mistakes,
    error_analysis.mistake_words,
    error_analysis.model_disagreement,
    scoring.score_reviews,
    scoring.explain_scores,
    scoring.label_unrated_reviews,
    feeds.stream_daily_class_counts,
    feeds.stream_top_words,
    feeds.stream_prepare_splits,
    feeds.stream_feature_statistics,
    feeds.stream_product_sentiment,
    feeds.stream_daily_accuracy,
    deliveries.incremental_word_counts,
)

JOBS = {job.__name__: job for job in _JOBS}
