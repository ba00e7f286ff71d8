"""Calendar periods for grouping metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_day(table: DataFrame, time_col: str) -> DataFrame:
    """Add the calendar date of ``time_col`` as ``day``, dropping rows where it is null.

    A timestamp without a time zone keeps its stored date, regardless of the session time zone.
    """
    return table.where(F.col(time_col).isNotNull()).withColumn(
        "day", F.col(time_col).cast("date")
    )
