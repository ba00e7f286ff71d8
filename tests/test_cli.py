import re
from pathlib import Path

import pytest

from fitgauge.cli import find_jobs, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(find_jobs()) <= set(capsys.readouterr().out.split())


def test_catalog_lists_every_job():
    catalog = (Path(__file__).parents[1] / "JOBS.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", catalog, re.MULTILINE)) == list(
        find_jobs()
    )


def test_job_receives_arguments_and_writes_output(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(["feature_select", data_dir, "--set", "n_features=2", "--write", output_path])
    assert set(spark.read.parquet(output_path).columns) == {"row_id", "col_0", "col_1"}


@pytest.mark.parametrize(
    "arguments", [["no_such_job", "."], ["kmeans", ".", "--set", "hue=red"]]
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
