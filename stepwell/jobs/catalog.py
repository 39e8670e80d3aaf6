"""Registry of job functions, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stepwell.jobs import (
    archives,
    change_feed,
    daily_counter,
    dashboards,
    definitions,
    event_table,
    flushing,
    maintenance,
    repairs,
)

_JOB_MODULES = (
    archives,
    definitions,
    maintenance,
    change_feed,
    daily_counter,
    flushing,
    repairs,
    event_table,
    dashboards,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member) and member.__module__ == module.__name__
    if not name.startswith("_")
}
