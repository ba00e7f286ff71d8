"""SparkSession helpers with recommended settings. The library also works with any other session."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Expressions over many features generate methods too large for JIT compilation, which run up to
# eight times slower. This limit makes Spark split them.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SETTINGS = {
    **CODEGEN_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources are configured by ``spark-submit``."""
    builder = SparkSession.builder.appName("fitgauge")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def build_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Clone ``spark`` and apply ``settings`` without affecting the original session."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )


@contextmanager
def under_settings(
    table: DataFrame, settings: Mapping[str, str]
) -> Iterator[DataFrame]:
    """Yield ``table`` bound to a session with ``settings``, for actions run inside the block."""
    spark = table.sparkSession
    view_name = f"fitgauge_{uuid.uuid4().hex}"
    if all(spark.conf.get(name, None) == value for name, value in settings.items()):
        yield table
        return
    # Dropping a view uncaches its plan, so add a no-op filter to give the view a distinct plan.
    table.where("true").createGlobalTempView(view_name)
    try:
        database = spark.conf.get("spark.sql.globalTempDatabase")
        yield build_isolated_session(spark, settings).table(f"{database}.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)
