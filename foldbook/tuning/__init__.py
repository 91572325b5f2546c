"""Hyperparameter searches in which every fit is a tracked run."""
