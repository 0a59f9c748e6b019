"""Registry of entry points, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wickwork.plans import (
    analytics,
    audits,
    history,
    ingest,
    monitoring,
    reports,
    streaming,
    warehouse,
)

PLAN_MODULES = (
    ingest,
    streaming,
    warehouse,
    reports,
    history,
    audits,
    monitoring,
    analytics,
)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all plan modules by name, in definition order."""
    return {
        name: member
        for module in PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
