"""Classifiers over hashed TF-IDF features.

Every model is fitted on a `TrainingSet` and has a `predict` method, which takes rows with a `tf`
vector and adds `raw_neg`, `raw_pos` and `prediction`. The IDF weights are folded into the model, so
scoring is a narrow transformation that works on both batch and streaming DataFrames.
"""
