"""Histogram-based boosted trees on Spark, with fold assignment, cross-validation, grid search and metrics."""
