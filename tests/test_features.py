from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import Vectors

from fitgauge import MissingColumnError, RequestError
from fitgauge.operators import profile
from fitgauge.operators.features import Inputs, assemble, numbered_features
from fitgauge.sources.small import small_frame
from tests.made_up import INF, NAN
from tests.support import physical_plan


def test_numbered_features_keep_schema_order_and_ignore_similar_names(spark):
    df = small_frame(
        spark, "col_2 int, col_01 int, col_0 int, col_1_old int, col_1 int", []
    )
    assert numbered_features(df, 3) == ["col_2", "col_0", "col_1"]


def test_invalid_columns_raise_descriptive_errors(spark):
    df = small_frame(spark, "col_0 double, col_2 double, note string", [])
    with pytest.raises(MissingColumnError, match="col_1, col_3"):
        Inputs.of(df, 4)
    with pytest.raises(MissingColumnError, match="outcome"):
        Inputs.of(df, 1, label="outcome")
    with pytest.raises(RequestError, match="note is string"):
        Inputs.of(df, ["note"])
    with pytest.raises(RequestError, match="at least one feature"):
        Inputs.of(df, 0)


def test_numbers_arrays_and_vectors_assemble_into_one_array(spark):
    row = Decimal("0.10"), True, [2, 3], Vectors.sparse(2, {1: 4.0})
    rows = [row, (*row[:3], None), (*row[:2], [2], row[3])]
    df = spark.createDataFrame(rows, ["unit.price", "is `new`", "sizes", "topic"])
    features = ["unit.price", "is `new`", ("sizes", 2), ("topic", 2)]
    (assembled,) = assemble(df, features, on_invalid="skip").collect()
    assert assembled.features == [0.1, 1, 2, 3, 0, 4]


def test_assembled_vector_is_compatible_with_mllib(spark):
    df = small_frame(
        spark, "col_0 int, col_1 boolean, label int", [(1, True, 0), (5, False, 1)]
    )
    assert NaiveBayes().fit(assemble(df, 2, as_vector=True)).numFeatures == 2


@pytest.mark.parametrize("bad", [None, NAN, -INF])
def test_invalid_feature_raises_unless_skipped(spark, bad):
    df = small_frame(spark, "col_0 double, col_1 double", [(1.0, 2.0), (1.0, bad)])
    assert assemble(df, 2, on_invalid="skip").count() == 1
    with pytest.raises(SparkRuntimeException, match="invalid value in col_1"):
        assemble(df, 2).collect()


def test_invalid_row_filtered_upstream_does_not_raise(spark, tmp_path):
    df = small_frame(
        spark, "id bigint, col_0 double, note string", [(0, 1.0, ""), (1, NAN, "")]
    )
    df.write.parquet(str(tmp_path / "rows"))
    filtered_df = spark.read.parquet(str(tmp_path / "rows")).join(
        spark.range(1), "id", "left_semi"
    )
    features_df = assemble(filtered_df, 1).select("features")
    assert features_df.collect() == [([1.0],)]
    assert "note" not in physical_plan(features_df)


def test_rejected_row_lists_all_validation_errors(spark):
    rows = [(-1.0, [NAN], 0.5), (0.0, [1.0], 1.0)]
    df = small_frame(spark, "a double, b array<double>, label double", rows)
    inputs = Inputs.of(df, ["a", ("b", 1)], "label", "whole", non_negative=True)
    (rejected,) = profile.rejected_rows(df, inputs).collect()
    assert rejected.faults == [
        ("a", "negative"),
        ("b", "bad_vector"),
        ("label", "bad_class"),
    ]


def test_shape_of_empty_dataframe(spark):
    assert profile.shape(small_frame(spark, "a int, b int", [])).first() == (0, 2)
