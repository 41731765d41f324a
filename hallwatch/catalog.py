"""Registry of jobs that run on a directory of site tables, and the reference SQL for their expected output."""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = ("plans", "streaming", "learning")
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a `(spark, data_dir)` function as a CLI job under its function name."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))


def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_expected_sql(name: str) -> bool:
    return name in _sql_files()


def expected_sql(name: str) -> str:
    """Load the DuckDB query in `sql/<name>.sql`, inlining the file named by each `${other}` as a subquery."""
    template = _sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{expected_sql(match[1])})", template)
