"""Predicates and conversions for numeric columns."""

import operator
import sys
from collections.abc import Iterable
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST_DOUBLE = sys.float_info.max

# Probabilities are clipped to this minimum so a fully confident wrong prediction has finite loss.
MIN_PROBABILITY = 1e-16


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_double(value: str | Column) -> Column:
    return (quoted_col(value) if isinstance(value, str) else value).cast("double")


def as_array(df: DataFrame, name: str) -> Column:
    """Convert an MLlib vector column or a numeric array column to ``array<double>``."""
    if isinstance(df.schema[name].dataType, VectorUDT):
        return F.when(quoted_col(name).isNotNull(), vector_to_array(quoted_col(name)))
    return quoted_col(name).cast("array<double>")


def is_finite(value: str | Column, at_least: float = -LARGEST_DOUBLE) -> Column:
    """Return true for finite values >= ``at_least``, null for null, and false otherwise.

    Spark orders NaN above every number, so a range predicate is enough and can be pushed down to
    a Parquet scan.
    """
    return as_double(value).between(at_least, LARGEST_DOUBLE)


def finite_or_null(value: str | Column) -> Column:
    return F.when(is_finite(value), as_double(value))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def is_false_or_null(condition: Column) -> Column:
    """Return true for exactly the rows that a filter on ``condition`` drops."""
    return ~condition.eqNullSafe(True)


def log_loss(is_positive: Column, probability: Column) -> Column:
    """Return the negative log of the probability predicted for the true class."""
    true_class_probability = F.when(is_positive, probability).otherwise(1 - probability)
    return -F.log(F.greatest(true_class_probability, F.lit(MIN_PROBABILITY)))


def softplus(value: Column) -> Column:
    """Compute ln(1 + e^value) without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))
