"""Schema versioning and evolution for a raw table and its child tables.

A column's type is set by the first run that populates it. Evolution is additive: columns are never
retyped or dropped, so files written under any schema version can be read together.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import Row

# JSON value kinds accepted by each column type, ordered from narrowest type to widest.
ACCEPTED_KINDS = {
    "bool": {"bool"},
    "bigint": {"bigint"},
    "double": {"bigint", "double"},
    "timestamp": {"timestamp"},
    "text": {"timestamp", "text"},
}

# Default fraction of mismatched values allowed when inferring a new column's type.
TYPE_MISMATCH_TOLERANCE = 0.25

VERSIONS_SCHEMA = """
    version int,
    version_hash string,
    previous_hashes array<string>,
    columns array<struct<
        table_name: string, column_name: string, data_type: string,
        is_nullable: boolean, since_version: int, first_run: int>>
"""

# A (table name, column name) pair.
ColumnId = tuple[str, str]


def infer_type(kind_counts: Counter[str], tolerance: float = 0.0) -> str:
    """Infer the narrowest type whose fraction of mismatched values is at most ``tolerance``."""
    for data_type, accepted_kinds in ACCEPTED_KINDS.items():
        mismatch_count = sum(
            count for kind, count in kind_counts.items() if kind not in accepted_kinds
        )
        if mismatch_count <= tolerance * kind_counts.total():
            return data_type
    return "text"


@dataclass(frozen=True)
class StoredColumn:
    """Metadata for a data column. ``data_type`` is None until a non-null value is seen."""

    table_name: str
    column_name: str
    data_type: str | None
    is_nullable: bool = True
    since_version: int = 1
    first_run: int | None = None


@dataclass(frozen=True)
class Schema:
    """One version of the stored schema. Version 0 is the empty schema before the first load."""

    version: int = 0
    columns: Mapping[ColumnId, StoredColumn] = field(default_factory=dict)
    previous_hashes: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, columns: Iterable[StoredColumn], previous_hashes: Iterable[str] = ()
    ) -> Schema:
        """Build a schema from ``columns``, using their highest ``since_version`` as its version."""
        columns_by_id = {
            (column.table_name, column.column_name): column for column in columns
        }
        version = max(
            (column.since_version for column in columns_by_id.values()), default=0
        )
        return cls(version, columns_by_id, tuple(previous_hashes))

    @classmethod
    def from_row(cls, row: Row) -> Schema:
        """Deserialize a schema from a row in the ``as_row`` format."""
        return cls.of(
            (StoredColumn(**c.asDict()) for c in row["columns"]), row["previous_hashes"]
        )

    def as_row(self) -> dict[str, Any]:
        """Serialize this schema as a row matching ``VERSIONS_SCHEMA``."""
        return {
            "version": self.version,
            "version_hash": self.version_hash,
            "previous_hashes": list(self.previous_hashes),
            "columns": [asdict(column) for column in self.columns.values()],
        }

    @cached_property
    def version_hash(self) -> str:
        """An order-independent hash of the column names, types and nullability."""
        content = [
            (*column_id, c.data_type, c.is_nullable)
            for column_id, c in sorted(self.columns.items())
        ]
        return hashlib.sha256(json.dumps(content).encode()).hexdigest()

    def types(self, table: str) -> dict[str, str]:
        """Return the column types of ``table`` by name, omitting untyped columns."""
        return {
            column.column_name: column.data_type
            for column in self.columns.values()
            if column.table_name == table and column.data_type
        }

    def evolve(self, run: int | None, types: Mapping[ColumnId, str]) -> Schema:
        """Return the next version if ``types`` has new or previously untyped columns, else ``self``."""
        new_columns = {
            column_id: StoredColumn(
                *column_id, data_type, since_version=self.version + 1, first_run=run
            )
            for column_id, data_type in types.items()
            if column_id not in self.columns
            or self.columns[column_id].data_type is None
        }
        if not new_columns:
            return self
        previous_hashes = (
            (*self.previous_hashes, self.version_hash) if self.columns else ()
        )
        return Schema(
            self.version + 1, {**self.columns, **new_columns}, previous_hashes
        )

    def evolve_by_run(
        self, types_by_run: Mapping[int, Mapping[ColumnId, str]]
    ) -> dict[int, Schema]:
        """Apply each run's column types in run order and return the schema after each run."""
        schemas, schema = {}, self
        for run in sorted(types_by_run):
            schemas[run] = schema = schema.evolve(run, types_by_run[run])
        return schemas
