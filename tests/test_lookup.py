import pytest
from pyspark.sql import functions as F

from fitgauge.operators.lookup import GroupLookup
from tests.support import collect_by_key, physical_plan


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half of the rows have a null group key."""
    ids_df = spark.range(0, 800, numPartitions=8)
    return ids_df.selectExpr("if(id % 2 = 0, null, id % 10) AS g", "id")


@pytest.mark.parametrize(
    "max_rows, join", [(6, "BroadcastHashJoin"), (5, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(rows, max_rows, join):
    lookup_df = rows.groupBy("g").agg(F.max("id").alias("largest"))
    joined_df = GroupLookup(lookup_df, ["g"], max_rows).attach(rows)
    assert join in physical_plan(joined_df)
    assert joined_df.columns == ["g", "id", "largest"] and joined_df.count() == 800
    assert collect_by_key(
        joined_df.select("g", "largest").distinct()
    ) == collect_by_key(lookup_df)


def test_skewed_key_spans_partitions_when_lookup_exceeds_broadcast_limit(
    rows, no_coalescing
):
    joined_df = GroupLookup(rows.groupBy("g").count(), ["g"], max_rows=1).attach(rows)
    rows_with_partition_id = joined_df.withColumn(
        "task", F.spark_partition_id()
    ).collect()
    assert len({row.task for row in rows_with_partition_id if row.g is None}) >= 4
