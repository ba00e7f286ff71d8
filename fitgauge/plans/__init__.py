"""Workflows for model evaluation, model comparison and running experiment suites."""
