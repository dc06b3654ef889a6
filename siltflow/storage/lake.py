"""The data lake layout, and the audit trail that controls which loads are visible to readers.

::

    raw/<dataset>/<table>                    source records, flattened
    staging/<table>                          cleaned and typed
    marts/<table>                            aggregated
    control/<dataset>/loads                  the audit trail
    control/<dataset>/of/<owner>/<table>     cursors, schemas, reports and stream progress

Everything a load writes is tagged with its load ID and stays hidden until that ID is committed to
the audit trail. An interrupted load therefore needs no cleanup: the next run retries under a new ID.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from siltflow.functions.naming import NESTING_SEPARATOR
from siltflow.operators.audit import (
    STATUS_COMPLETED,
    completed_loads,
    filter_by_completed_loads,
)
from siltflow.operators.combine import union_by_name
from siltflow.session import create_scratch_folder, create_small_dataframe
from siltflow.storage import folders
from siltflow.storage.folders import name_of, parent_of
from siltflow.storage.table import Table

LAYERS = ("raw", "staging", "marts")

AUDIT_SCHEMA = (
    "load_id string, schema_name string, status bigint, inserted_at timestamp,"
    " schema_version_hash string"
)

_TICKS_PER_SECOND = 10**7


@dataclass(frozen=True)
class Load:
    """Audit metadata for a load whose files have been written."""

    load_id: str
    schema_name: str
    schema_version_hash: str | None = None


def generate_load_ids(count: int) -> list[str]:
    """Generate ascending load IDs: epoch seconds to seven decimal places, sortable as strings."""
    now_ticks = time.time_ns() * _TICKS_PER_SECOND // 10**9
    return [
        "{:010d}.{:07d}".format(*divmod(now_ticks + i, _TICKS_PER_SECOND))
        for i in range(count)
    ]


@dataclass(frozen=True)
class Lake:
    """A stateless handle to the data lake at ``root``. All state is read from storage."""

    spark: SparkSession
    root: str
    dataset: str = "main"

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake on shared storage that is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark))

    def layer_folder(self, layer: str) -> str:
        """Return the root folder of a layer."""
        return f"{self.root}/{layer}"

    def raw(self, name: str) -> Table:
        """Return a raw table, including uncommitted loads. Use ``visible`` to filter those out."""
        return Table(
            self.spark, f"{self.root}/raw/{self.dataset}/{name}", self.is_recorded
        )

    def child_tables(self, name: str) -> list[str]:
        """Return the names of the child tables that hold the nested arrays of raw table ``name``."""
        child_folders = folders.matching(
            self.spark, f"{self.raw(name).path}{NESTING_SEPARATOR}*"
        )
        return [folder.rpartition("/")[2] for folder in child_folders]

    def staging(self, name: str) -> Table:
        """Return a staging table."""
        return Table(self.spark, f"{self.root}/staging/{name}")

    def mart(self, name: str) -> Table:
        """Return a mart table."""
        return Table(self.spark, f"{self.root}/marts/{name}")

    def control(self, owner: str, name: str) -> Table:
        """Return a control table for the state or reports of the job that populates ``owner``."""
        path = f"{self.root}/control/{self.dataset}/of/{owner}/{name}"
        return Table(self.spark, path, self.is_recorded)

    @property
    def audit(self) -> Table:
        """The audit table, with one row per finished load."""
        return Table(self.spark, f"{self.root}/control/{self.dataset}/loads")

    def superseded(self) -> list[str]:
        """List all tables' superseded folders for a retention job to delete. New readers never open them."""
        table_paths = {_resolve_table_path(path) for path in self._in_each_area("*")}
        return [
            folder
            for path in sorted(table_paths)
            for folder in Table(self.spark, path, self.is_recorded).superseded()
        ]

    def visible(
        self, table: Table, schema: str | StructType | None = None
    ) -> DataFrame:
        """Read the rows of ``table`` from committed loads. If given, ``schema`` must include the load ID."""
        # Snapshot the audit table first, so every load in it is fully written before data files are listed.
        audit = self.audit.read(AUDIT_SCHEMA)
        return filter_by_completed_loads(table.read(schema), audit)

    def is_recorded(self, load_id: str) -> bool:
        """Return whether the audit trail marks the load as completed."""
        completed = completed_loads(
            self.audit.read(AUDIT_SCHEMA).filter(col("load_id") == load_id)
        )
        return not completed.isEmpty()

    def record(self, loads: Sequence[Load], history: DataFrame | None = None) -> None:
        """Commit ``loads`` with a single audit write that makes all of their data visible.

        ``history`` holds external audit rows to import in the same write.
        """
        if not loads:
            return
        completion_fields = {
            "status": STATUS_COMPLETED,
            "inserted_at": datetime.now(UTC),
        }
        audit_rows = create_small_dataframe(
            self.spark,
            [asdict(load) | completion_fields for load in loads],
            AUDIT_SCHEMA,
        )
        self.audit.append(
            (
                audit_rows if history is None else union_by_name([audit_rows, history])
            ).coalesce(1)
        )
        committed_ids = {load.load_id for load in loads}
        for pending_path in self._in_each_area("_*/*-replace-*"):
            if pending_path.rpartition("-replace-")[2] in committed_ids:
                Table(
                    self.spark,
                    _resolve_table_path(parent_of(pending_path)),
                    committed_ids.__contains__,
                ).publish()

    def _in_each_area(self, pattern: str) -> list[str]:
        """Return the paths matching the glob ``pattern`` in every folder that contains tables."""
        prefixes = (
            f"raw/{self.dataset}",
            "staging",
            "marts",
            f"control/{self.dataset}/of/*",
        )
        matches = [
            path
            for prefix in prefixes
            for path in folders.matching(self.spark, f"{self.root}/{prefix}/{pattern}")
        ]
        return matches + folders.matching(
            self.spark, f"{parent_of(self.audit.path)}/{pattern}"
        )


def _resolve_table_path(folder: str) -> str:
    """Return the table path for either a table folder or its sidecar folder."""
    return f"{parent_of(folder)}/{name_of(folder).removeprefix('_')}"
