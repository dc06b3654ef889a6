"""Step results, logging and problem reporting for jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from siltflow.storage.table import Table

log = logging.getLogger("siltflow")

READ = "read"
WRITTEN = "written"
SKIPPED = "skipped"


@dataclass(frozen=True)
class Step:
    """A table that a job read, wrote or skipped, with its row count."""

    layer: str
    table: str
    status: str
    row_count: int = 0


def step(layer: str, table: str, status: str, row_count: int) -> Step:
    """Log a step and return it."""
    log.info("%s: %s %s, %d rows", layer, table, status, row_count)
    return Step(layer, table, status, row_count)


def log_skipped_step(layer: str, table: str, reason: str) -> Step:
    """Log a warning that a table was skipped, and return that step."""
    log.warning("%s: %s skipped, %s", layer, table, reason)
    return Step(layer, table, SKIPPED)


def report_problems(table: Table, rows: DataFrame, description: str) -> int:
    """Append ``rows`` to a report table, warn if there are any, and return the row count."""
    count = table.append(rows).row_count
    if count:
        log.warning("%d %s, see %s", count, description, table.path)
    return count
