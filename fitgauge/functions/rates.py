"""Rates derived from a binary confusion matrix."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTS = ("tp", "fp", "fn", "tn")

# Numerator and denominator of each rate, as SQL expressions over the confusion matrix counts.
RATES = {
    "specificity": ("tn", "tn + fp"),
    "precision": ("tp", "tp + fp"),
    "npv": ("tn", "tn + fn"),
    "fpr": ("fp", "fp + tn"),
    "fdr": ("fp", "fp + tp"),
    "fnr": ("fn", "fn + tp"),
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}


def rate(name: str) -> Column:
    """Compute a rate from columns ``tp``, ``fp``, ``fn`` and ``tn``; null on a zero denominator."""
    numerator, denominator = RATES[name]
    return F.expr(f"try_divide({numerator}, {denominator})")


def rate_columns(names: Iterable[str] = RATES) -> list[Column]:
    return [rate(name).alias(name) for name in names]
