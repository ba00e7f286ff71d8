"""Profile a training table: its shape, class distribution and invalid values."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitgauge.functions.numeric import as_double, is_false_or_null, is_finite
from fitgauge.operators.curves import curve_points
from fitgauge.operators.features import Inputs


def union_tables(tables: Mapping[str | float, DataFrame], source_col: str) -> DataFrame:
    """Union tables with the same columns, prepending each row's table name as ``source_col``."""
    tagged = (
        table.select(F.lit(name).alias(source_col), "*")
        for name, table in tables.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), tagged)


def shape(table: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_cols``."""
    return table.agg(
        F.count("*").alias("n_rows"), F.lit(len(table.columns)).alias("n_cols")
    )


def label_counts(
    table: DataFrame, by: Sequence[str] = (), label: str = "label"
) -> DataFrame:
    """Return ``label`` and ``n_rows`` for each distinct finite label."""
    labelled = table.where(is_finite(label))
    return labelled.groupBy(*by, as_double(label).alias("label")).agg(
        F.count("*").alias("n_rows")
    )


def classes(
    table: DataFrame, by: Sequence[str] = (), label: str = "label"
) -> DataFrame:
    """Index the labels in ascending order. With exactly two, flag the larger as ``is_positive``.

    Indexing reuses ``curve_points``, since the column may contain millions of distinct labels.
    """
    counts = label_counts(table, by, label)
    ranking_input = counts.selectExpr("*", "0 - label AS score", "true AS is_positive")
    points = curve_points(ranking_input, by, numbered=True, weight="n_rows")
    return points.where("point_index > 0").select(
        *by,
        F.expr("int(point_index - 1) AS class_index"),
        F.expr("0 - threshold AS label"),
        F.expr("positives AS n_rows"),
        F.expr("point_index = 2 AND tp = n_positive AS is_positive"),
    )


def rejected_rows(table: DataFrame, inputs: Inputs) -> DataFrame:
    """Return rows that fail validation, with a (column_name, reason) per error in ``faults``.

    The reason is the first match among ``null``, ``nan``, ``infinite``, then ``negative`` for a
    feature or ``bad_class`` for a label. Arrays and vectors always report ``bad_vector``.
    """
    errors = []
    for name, length in inputs.features:
        is_valid = Inputs(((name, length),), non_negative=inputs.non_negative).scorable(
            table
        )
        reason = (
            _rejection_reason(name, "negative")
            if length is None
            else F.lit("bad_vector")
        )
        errors.append(_validation_error(name, is_valid, reason))
    is_valid_row = inputs.scorable(table)
    if inputs.label:
        is_valid = inputs.valid_label()
        errors.append(
            _validation_error(
                inputs.label, is_valid, _rejection_reason(inputs.label, "bad_class")
            )
        )
        is_valid_row &= is_valid
    return table.where(is_false_or_null(is_valid_row)).withColumn(
        "faults", F.array_compact(F.array(*errors))
    )


def _validation_error(name: str, is_valid: Column, reason: Column) -> Column:
    return F.when(
        is_false_or_null(is_valid),
        F.struct(F.lit(name).alias("column_name"), reason.alias("reason")),
    )


def _rejection_reason(name: str, default_reason: str) -> Column:
    value = as_double(name)
    return (
        F.when(value.isNull(), "null")
        .when(F.isnan(value), "nan")
        .when(~is_finite(value), "infinite")
        .otherwise(default_reason)
    )
