"""Feature column selection and row validation for model inputs."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import islice

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, NumericType

from fitgauge.errors import MissingColumnError, RequestError
from fitgauge.functions.numeric import (
    LARGEST_DOUBLE,
    all_of,
    as_array,
    as_double,
    is_false_or_null,
    is_finite,
)

FEATURE_PREFIX = "col_"
MAX_NAMES_IN_ERROR = 20

# Label constraints: any finite number, non-negative integers, or only 0 and 1.
ANY_LABELS = "any"
WHOLE_LABELS = "whole"
BINARY_LABELS = "binary"

# A feature count, or column names. An array or vector column is given as (name, length).
FeatureChoice = int | Sequence[str | tuple[str, int]]


def numbered_features(
    df: DataFrame, n_features: int, prefix: str = FEATURE_PREFIX
) -> list[str]:
    """Return the column names ``col_0`` to ``col_<n_features - 1>``, in schema order."""
    if n_features < 1:
        raise RequestError(f"at least one feature is needed, got {n_features}")
    columns = df.columns
    all_missing = (
        name for i in range(n_features) if (name := f"{prefix}{i}") not in columns
    )
    if missing := list(islice(all_missing, MAX_NAMES_IN_ERROR)):
        raise MissingColumnError(f"missing column: {', '.join(missing)}")
    return sorted((f"{prefix}{i}" for i in range(n_features)), key=columns.index)


def count_numbered_features(df: DataFrame, prefix: str = FEATURE_PREFIX) -> int:
    """Return the largest feature count that :func:`numbered_features` accepts for ``df``."""
    columns = set(df.columns)
    return next(i for i in range(len(columns) + 1) if f"{prefix}{i}" not in columns)


@dataclass(frozen=True)
class Inputs:
    """A model's input columns and the constraints on their values.

    ``features`` pairs each column name with its length, or with None for a scalar column.
    """

    features: tuple[tuple[str, int | None], ...]
    label: str | None = None
    labels: str = ANY_LABELS
    non_negative: bool = False

    def __post_init__(self):
        if not self.features:
            raise RequestError("at least one feature is needed")
        if self.labels not in (ANY_LABELS, WHOLE_LABELS, BINARY_LABELS):
            raise RequestError(f"unknown kind of labels: {self.labels!r}")

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: FeatureChoice,
        label: str | None = None,
        labels: str = ANY_LABELS,
        non_negative: bool = False,
    ) -> "Inputs":
        """Resolve and validate the selected features against the DataFrame's schema."""
        selected = (
            numbered_features(df, features) if isinstance(features, int) else features
        )
        selected = [selected] if isinstance(selected, str) else selected
        specs = tuple(
            (item, None) if isinstance(item, str) else tuple(item) for item in selected
        )
        inputs = cls(specs, label, labels, non_negative)
        inputs.check(df)
        return inputs

    @property
    def columns(self) -> list[str]:
        """All input column names, including the label."""
        return [name for name, _ in self.features] + (
            [self.label] if self.label else []
        )

    @property
    def terms(self) -> list[str]:
        """The name of each element of the feature vector."""
        terms = []
        for name, length in self.features:
            terms += (
                [name] if length is None else [f"{name}[{i}]" for i in range(length)]
            )
        return terms

    def without_label(self) -> "Inputs":
        return replace(self, label=None)

    def check(self, df: DataFrame) -> None:
        """Raise an error naming any feature or label column that is missing or not numeric."""
        self.check_features(df)
        if self.label:
            _check_column(df, self.label, is_vector=False)

    def check_features(self, df: DataFrame) -> None:
        for name, length in self.features:
            _check_column(df, name, is_vector=length is not None)

    def vector(self, df: DataFrame) -> Column:
        """Combine the features into one ``array<double>``, casting true to 1 and false to 0."""
        if all(length is None for _, length in self.features):
            return F.array(*(as_double(name) for name, _ in self.features))
        arrays = (
            F.array(as_double(name)) if length is None else as_array(df, name)
            for name, length in self.features
        )
        return F.concat(*arrays)

    def scorable(self, df: DataFrame) -> Column:
        """Return a predicate that is true for rows whose features are all valid."""
        return all_of(self._feature_checks(df).values())

    def valid_label(self) -> Column:
        label = as_double(self.label)
        if self.labels == BINARY_LABELS:
            return (label == 0) | (label == 1)
        if self.labels == WHOLE_LABELS:
            return is_finite(label, at_least=-0.0) & (label == F.rint(label))
        return is_finite(label)

    def usable_rows(self, df: DataFrame, on_invalid: str = "skip") -> DataFrame:
        """Filter to rows with valid features and a valid label.

        With ``on_invalid="error"``, an invalid row fails the job with an error naming the column.
        """
        checks = self._feature_checks(df)
        if self.label:
            checks[self.label] = self.valid_label()
        if on_invalid == "skip":
            return df.where(all_of(checks.values()))
        if on_invalid != "error":
            raise RequestError(
                f"on_invalid must be 'error' or 'skip', got {on_invalid!r}"
            )
        invalid_col = F.coalesce(
            *(F.when(is_false_or_null(check), name) for name, check in checks.items())
        )
        # Including the partition ID also stops Spark pushing the check below the caller's joins.
        template = (
            "invalid value in %s (partition %d); on_invalid='skip' drops such rows"
        )
        message = F.format_string(template, invalid_col, F.spark_partition_id())
        return df.where(F.assert_true(invalid_col.isNull(), message).isNull())

    def _feature_checks(self, df: DataFrame) -> dict[str, Column]:
        # Parquet orders -0.0 below 0.0, so a pushed-down lower bound of 0.0 could filter it out.
        lower_bound = -0.0 if self.non_negative else -LARGEST_DOUBLE
        checks = {}
        for name, length in self.features:
            if length is None:
                checks[name] = is_finite(name, lower_bound)
            else:
                values = as_array(df, name)
                all_valid = F.forall(
                    values, lambda value: is_finite(value, lower_bound)
                )
                checks[name] = (F.size(values) == length) & all_valid
        return checks


def assemble(
    df: DataFrame,
    features: FeatureChoice,
    on_invalid: str = "error",
    output: str = "features",
    as_vector: bool = False,
) -> DataFrame:
    """Append the features as one ``array<double>`` column, keeping all other columns.

    A null, NaN or infinite feature fails the job, or drops its row with ``on_invalid="skip"``.
    ``as_vector`` produces an MLlib vector instead, for use with any ``pyspark.ml`` estimator.
    """
    inputs = Inputs.of(df, features)
    values = array_to_vector(inputs.vector(df)) if as_vector else inputs.vector(df)
    return inputs.usable_rows(df, on_invalid).withColumn(output, values)


def _is_number(data_type: DataType) -> bool:
    return isinstance(data_type, (NumericType, BooleanType))


def _is_vector(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_number(data_type.elementType)
    return isinstance(data_type, VectorUDT)


def _check_column(df: DataFrame, name: str, is_vector: bool) -> None:
    if name not in df.columns:
        raise MissingColumnError(f"missing column: {name}")
    data_type = df.schema[name].dataType
    if not (_is_vector if is_vector else _is_number)(data_type):
        expected = "a numeric array or vector" if is_vector else "a number"
        raise RequestError(
            f"column {name} is {data_type.simpleString()}, not {expected}"
        )
