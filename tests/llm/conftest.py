import re

import pytest

from fitgauge.sources.scratch import Scratch
from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_table(spark):
    return corpus.with_conflicting_columns(corpus.table(spark, corpus.edge_case_docs()))


@pytest.fixture(scope="session")
def empty_table(spark):
    return corpus.table(spark, [])


@pytest.fixture
def small_batches(configure, no_coalescing):
    """Simulate a large table by running many tasks with many Arrow batches each."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")


@pytest.fixture
def built_ins_only(monkeypatch):
    """Return a plan check that rejects Python execution and cross joins, and run it on scratch writes."""
    original_store = Scratch.store

    def check_plan(df):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not re.search(
            "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan
        )
        return df

    monkeypatch.setattr(
        Scratch, "store", lambda self, df: original_store(self, check_plan(df))
    )
    return check_plan
