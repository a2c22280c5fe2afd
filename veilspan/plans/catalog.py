"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import resources
from string import Template

from pyspark.sql import DataFrame

from veilspan.plans import (
    audits,
    buildings,
    devices,
    indexing,
    learning,
    loading,
    mobility,
    privacy,
    producer,
    ranges,
    sealed_layout,
    streams,
    upkeep,
    viewer,
)

MODULES = (
    producer,
    loading,
    streams,
    viewer,
    ranges,
    devices,
    buildings,
    indexing,
    sealed_layout,
    upkeep,
    audits,
    privacy,
    mobility,
    learning,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def load_sql_statements() -> dict[str, str]:
    """Load the equivalent DuckDB query over the input tables for each plan that has one.

    A statement may reference another file in the ``sql`` directory as ``$name`` to use it as a subquery.
    """
    files = (resources.files(__package__) / "sql").iterdir()
    templates = {file.name.removesuffix(".sql"): file.read_text() for file in files}
    return {
        name: Template(templates[name]).substitute(templates)
        for name in PLANS
        if name in templates
    }
