"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from skyledger.jobs import (
    analyses,
    checks,
    dashboards,
    ingest,
    maintenance,
    models,
    streams,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (ingest, dashboards, checks, maintenance, analyses, models, streams)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
