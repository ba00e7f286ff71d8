"""Write intermediate tables to shared storage to truncate lineage and survive executor loss."""

import posixpath
import uuid
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from fitgauge.session import under_settings
from fitgauge.sources import files

# Shuffle files are not needed once a table is written, so delete them immediately to free disk.
WRITE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

MAX_IDLE_HEAP_SHARE = 0.6

JVM_COMMANDS = "com.sun.management:type=DiagnosticCommand"
TRIM_COMMAND = "systemTrimNativeHeap"


class Scratch:
    """A new folder under ``spark.checkpoint.dir``, removed when the application ends.

    As a context manager it is removed when the block ends instead, which suits tables that no
    result refers to.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = files.new_work_folder(spark, "scratch")
        self._filesystem, self._location = files.hadoop_path(spark, self._folder)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._filesystem.cancelDeleteOnExit(self._location)
        self._filesystem.delete(self._location, True)

    def new_path(self) -> str:
        return posixpath.join(self._folder, uuid.uuid4().hex)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, giving the planner accurate size statistics."""
        path = self.new_path()
        with under_settings(df, WRITE_SETTINGS) as configured_df:
            configured_df.write.parquet(path)
        # In local mode, tasks share the driver JVM and need its memory again immediately.
        if not files.is_single_machine(self.spark):
            _collect_driver_garbage(self.spark)
            _trim_native_memory(self.spark)
        return self.spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and persist it on shared storage until the application exits."""
    return Scratch(df.sparkSession).store(df)


def _collect_driver_garbage(spark: SparkSession) -> None:
    """Trigger garbage collection in the driver JVM if its heap size exceeds the threshold.

    Spark cleans up a completed query's broadcasts only after a GC, which it triggers every 30
    minutes by default. A long sequence of short queries would hit the heap limit well before that.
    """
    runtime = spark._jvm.java.lang.Runtime.getRuntime()
    if runtime.totalMemory() > MAX_IDLE_HEAP_SHARE * runtime.maxMemory():
        runtime.gc()


def _trim_native_memory(spark: SparkSession) -> None:
    """Release the driver JVM's freed native memory to the operating system.

    Compilation and GC allocate native memory in bursts, and glibc retains it afterwards. Over many
    steps this adds up to hundreds of megabytes that the heap limit does not cover. Equivalent to
    ``jcmd System.trim_native_heap``; a no-op if the JVM does not support or allow the command.
    """
    jvm = spark._jvm
    with suppress(Py4JError):
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        # Py4J cannot access the MBean server's class, so invoke it by reflection on its interface.
        interface = jvm.java.lang.Class.forName(
            "javax.management.MBeanServerConnection"
        )
        invoke = next(
            method for method in interface.getMethods() if method.getName() == "invoke"
        )
        arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
        arguments[0], arguments[1] = (
            jvm.javax.management.ObjectName(JVM_COMMANDS),
            TRIM_COMMAND,
        )
        invoke.invoke(mbean_server, arguments)
