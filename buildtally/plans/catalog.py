"""All queries by name, for the command line and other tools."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from buildtally.plans import (
    audits,
    changes,
    collection,
    collection_steps,
    estimates,
    fleet,
    histories,
    predictions,
    reliability,
    report_steps,
    reports,
    runs,
    statistics,
    streams,
)

_MODULES = (
    runs,
    collection,
    statistics,
    reports,
    histories,
    audits,
    reliability,
    changes,
    fleet,
    estimates,
    predictions,
    streams,
    collection_steps,
    report_steps,
)


class Query(NamedTuple):
    """A query's function, and the DuckDB statement of its result if there is one."""

    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        """What the query is for, in one line."""
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def options(self) -> list[inspect.Parameter]:
        """The parameters that follow the session and the input folder. All have defaults."""
        return list(inspect.signature(self.run).parameters.values())[2:]


QUERIES = {
    name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
