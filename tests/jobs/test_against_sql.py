import pytest

from fitgauge.cli import find_jobs
from fitgauge.jobs import sql
from tests.conftest import SYNTHETIC
from tests.support import assert_matches_sql


@pytest.fixture(params=["chosen", "other"])
def tables(request, data_dir, tables_named):
    """Parametrize over the selected dataset and a second one to cover synthetic and stored data."""
    if request.param == "chosen":
        return data_dir
    return tables_named("sf0.01" if data_dir == tables_named(SYNTHETIC) else SYNTHETIC)


@pytest.mark.parametrize("name", sql.statements())
def test_job_matches_reference_sql(spark, tables, name):
    assert_matches_sql(find_jobs()[name](spark, tables), name, tables)
