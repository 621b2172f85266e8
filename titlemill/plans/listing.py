"""Plan registry for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from titlemill.plans import (
    business,
    deliveries,
    insights,
    inspection,
    models,
    preparation,
    storage,
    streams,
    workflow,
)

_MODULES = (
    workflow,
    storage,
    business,
    inspection,
    preparation,
    deliveries,
    insights,
    models,
    streams,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
