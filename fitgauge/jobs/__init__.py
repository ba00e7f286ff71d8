"""Built-in jobs that run on a directory of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. For jobs that evaluate a model, pass
that DataFrame to :func:`evaluation_of` to get the fitted model, scored rows, full report and
timings. Results are also logged, and saved if ``output_dir`` is set.
Jobs that maintain their own tables take a ``work_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.

The ``sql`` directory contains independent DuckDB reference queries used to test many of the jobs.
"""

from fitgauge.jobs.common import evaluation_of

__all__ = ["evaluation_of"]
