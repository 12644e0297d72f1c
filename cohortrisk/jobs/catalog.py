"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortrisk.jobs import (
    cohort,
    drugs,
    files,
    models,
    profiling,
    reports,
    resumable,
    risk,
    streams,
    training,
)

_MODULES = (
    reports,
    drugs,
    cohort,
    risk,
    training,
    profiling,
    models,
    files,
    resumable,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
