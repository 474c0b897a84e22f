"""Job catalog, with reference SQL that defines the expected results of most jobs."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from keyrelay.jobs import (
    audits,
    broker,
    capacity,
    channels,
    command_log,
    records,
    recovery,
    registrations,
    rekeying,
    retention,
    steps,
    streams,
    translation,
)

MODULES = (
    translation,
    broker,
    streams,
    steps,
    records,
    recovery,
    registrations,
    channels,
    rekeying,
    command_log,
    retention,
    audits,
    capacity,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def result_sql(name: str) -> str:
    """Load the DuckDB reference query ``sql/NAME.sql``, which reads the input tables by name.

    Reference queries favour simplicity over scalability. They may use the common table
    expressions in ``sql/_common.sql``.
    """
    sql_dir = resources.files("keyrelay.jobs") / "sql"
    common_ctes, query = (
        (sql_dir / f"{stem}.sql").read_text("utf-8") for stem in ("_common", name)
    )
    return f"{common_ctes}SELECT * FROM (\n{query})"
