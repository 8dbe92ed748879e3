"""Discovery of the package's jobs and the reference SQL that defines their expected results."""

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGE_DIR = Path(__file__).parent
_JOB_PACKAGES = (
    "analytics",
    "incremental",
    "models",
    "plans",
    "quality",
    "reports",
    "sources",
    "streaming",
)
_JOB_PREFIX = "run_"
_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


def jobs() -> dict[str, Job]:
    """Return all warehouse `run_<name>(spark, source_dir)` functions, keyed by job name."""
    modules = [
        importlib.import_module(f"{__package__}.{package}.{module_info.name}")
        for package in _JOB_PACKAGES
        for module_info in pkgutil.iter_modules([str(_PACKAGE_DIR / package)])
    ]
    job_funcs = {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if name.startswith(_JOB_PREFIX)
    }
    return {
        name.removeprefix(_JOB_PREFIX): job_funcs[name] for name in sorted(job_funcs)
    }


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of each subpackage's `sql/<name>.sql` files, keyed by name."""
    return {path.stem: path for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def sql_definition(name: str) -> str:
    """Return the reference DuckDB query for job `name`, which produces the same rows from views of the extracts.

    The queries are deliberately naive. They document the expected results, and the tests compare
    job output against them.
    """
    return prepend_dependencies(sql_files()[name].read_text())


def prepend_dependencies(sql: str) -> str:
    """Prepend a query's direct and transitive `-- needs:` dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in (
            name
            for line in _DEPENDENCY_PATTERN.findall(query)
            for name in line.split(", ")
        ):
            if name not in ctes:
                cte_sql = sql_files()[name].read_text()
                collect_dependencies(cte_sql)
                ctes[name] = cte_sql

    collect_dependencies(sql)
    if not ctes:
        return sql
    cte_definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{sql})"
