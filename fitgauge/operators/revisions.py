"""Deduplicate tables in which later revisions supersede earlier ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    table: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key.

    Uses an aggregation instead of a window, so heavily duplicated keys are reduced before the
    shuffle and unused columns are still pruned from the scan.
    """
    value_cols = [name for name in table.columns if name not in keys]
    return table.groupBy(*keys).agg(
        *(F.max_by(name, version_col).alias(name) for name in value_cols)
    )
