"""DuckDB reference queries for the jobs, each in a file named after its job.

The queries read each table through a view of the same name. Tests compare job output against them.
"""

from importlib.resources import files


def statements() -> dict[str, str]:
    """Return the SQL text keyed by job name."""
    sql_files = (
        file for file in files(__package__).iterdir() if file.name.endswith(".sql")
    )
    return dict(
        sorted((file.name.removesuffix(".sql"), file.read_text()) for file in sql_files)
    )
