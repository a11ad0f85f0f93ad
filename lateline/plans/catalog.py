"""Registry of all built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lateline.plans import (
    delays,
    models,
    network,
    punctuality,
    reporting,
    steps,
    streams,
    timetables,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: member
    for module in (
        reporting,
        timetables,
        delays,
        punctuality,
        network,
        models,
        streams,
        steps,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
