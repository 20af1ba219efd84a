"""Registry of the built-in jobs."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from driftline.plans import (
    audits,
    documents,
    loads,
    maintenance,
    models,
    reports,
    schemas,
    streams,
    transforms,
    trip_quality,
)

_JOB_MODULES = (
    loads,
    transforms,
    schemas,
    audits,
    documents,
    maintenance,
    reports,
    trip_quality,
    streams,
    models,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
