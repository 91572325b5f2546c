"""Experiment tracking: runs, configs, metrics and models stored as Spark tables."""
