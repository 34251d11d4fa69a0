"""All jobs by name, and the DuckDB SQL that states what each should return."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from string import Template

from pyspark.sql import DataFrame

AREAS = (
    "sources",
    "models",
    "plans",
    "quality",
    "reports",
    "baskets",
    "incremental",
    "streaming",
    "learning",
)


def get_area_jobs(area: str) -> dict[str, Callable[..., DataFrame]]:
    """The public functions of an area's `jobs` module. Each takes a session and a data folder."""
    module = import_module(f"tillhouse.{area}.jobs")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The jobs of all areas."""
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}


def load_reference_queries() -> dict[str, str]:
    """For each job that has one, an independent DuckDB query over the input tables that gives the same rows.

    The queries lie in each area's `sql` folder. In them, `$name` stands for the query in `name.sql`.
    """
    templates = {
        file.name.removesuffix(".sql"): Template(file.read_text(encoding="utf-8"))
        for area in AREAS
        for file in (resources.files(f"tillhouse.{area}") / "sql").iterdir()
    }

    def expand(name: str) -> str:
        template = templates[name]
        return template.safe_substitute(
            {used: f"(\n{expand(used)})" for used in template.get_identifiers()}
        )

    return {name: expand(name) for name in get_all_jobs() if name in templates}
