"""Estimators and model helpers that extend Spark ML for hyperparameter search."""
