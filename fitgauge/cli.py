"""Run a built-in job from the command line: ``python -m fitgauge <job> <data_dir>``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fitgauge import jobs
from fitgauge.session import build_session
from fitgauge.sources.files import set_local_work_folder

HELPER_MODULES = ("common", "sql")
MAX_DISPLAY_ROWS = 100


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__):
        if module_info.name not in HELPER_MODULES:
            module = importlib.import_module(f"{jobs.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def main(
    argv: Sequence[str] | None = None, known: dict[str, Callable] | None = None
) -> None:
    known = known or find_jobs()
    parser = _build_parser(known)
    args = parser.parse_args(argv)
    if args.job not in known:
        parser.error(f"no job named {args.job}; --help lists them")
    job, job_kwargs = known[args.job], dict(args.set)
    try:
        inspect.signature(job).bind(None, args.data_dir, **job_kwargs)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    set_local_work_folder(args.local_work_dir)
    result_df = job(
        SparkSession.getActiveSession() or build_session(), args.data_dir, **job_kwargs
    )
    if args.write:
        result_df.write.parquet(args.write)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=40)


def _build_parser(known: dict[str, Callable]) -> argparse.ArgumentParser:
    job_help = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in known.items()
    )
    parser = argparse.ArgumentParser(
        prog="fitgauge",
        description="Train, score, evaluate and compare models on Parquet tables.",
        epilog="\n".join(["jobs:", *job_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", help="one of the jobs below")
    parser.add_argument(
        "data_dir", help="the folder that holds the tables as <name>.parquet"
    )
    parser.add_argument(
        "--write", metavar="PATH", help="store the result instead of showing it"
    )
    parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        type=_setting,
        action="append",
        default=[],
        help="pass an argument to the job, such as work_dir=/data/monitor or depths=[2,4]",
    )
    parser.add_argument(
        "--local-work-dir",
        metavar="PATH",
        default="fitgauge-work",
        help="where a single-machine session without spark.checkpoint.dir keeps its work",
    )
    return parser


def _setting(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
