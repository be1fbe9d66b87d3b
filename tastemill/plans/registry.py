"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tastemill.plans import (
    catalogue,
    crawl,
    evaluation,
    features,
    ratings,
    recommendations,
    reports,
)

JOB_MODULES = (
    catalogue,
    crawl,
    ratings,
    features,
    recommendations,
    evaluation,
    reports,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
