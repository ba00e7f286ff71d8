"""Model selection, training, persistence and inference.

Models are trained with MLlib. The estimators defined here add what its DataFrame API lacks: exact
least squares on collinear features, isotonic regression curves of any length, clustering with
custom initialization, and hyperparameter sweeps whose candidates share passes over the data.
"""
