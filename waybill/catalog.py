"""Job discovery for the CLI and other callers that need to list or run all jobs."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from waybill import plans, streaming

Job = Callable[..., DataFrame]

_JOB_PARAMETERS = (["spark", "source"], ["spark", "data_dir"])


def jobs() -> dict[str, Job]:
    """Return all jobs under `plans` and `streaming`, keyed by name.

    A job is a public function whose first two parameters are `spark` and either `source` or `data_dir`.
    """
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_job_signature = (
                    list(inspect.signature(function).parameters)[:2] in _JOB_PARAMETERS
                )
                if (
                    has_job_signature
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs_by_name[name] = function
    return jobs_by_name


def load_sql_definition(job: Job) -> str | None:
    """Return the job's DuckDB reference query from `<job>.sql` next to its module, or None if absent."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
