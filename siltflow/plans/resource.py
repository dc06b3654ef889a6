"""Resource definition and readers. A resource is one record type in the raw layer."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame

from siltflow.functions.lineage import LOAD_ID, ROW_ID
from siltflow.functions.naming import column_name
from siltflow.functions.variants import SPARK_TYPES
from siltflow.operators.cursors import CURSOR_VALUE, Cursor
from siltflow.operators.schema import TYPE_MISMATCH_TOLERANCE
from siltflow.operators.versions import (
    get_applicable_rank_terms,
    latest_by_key,
    ranked_column,
)
from siltflow.storage.lake import Lake

CURSORS = "cursors"


@dataclass(frozen=True)
class Resource:
    """Configuration for loading one record type into the raw table ``name`` and its child tables.

    ``types`` declares raw types for the columns that models rely on; all others are inferred. Key
    columns default to ``bigint``. ``prefer`` ranks duplicates of a version within a batch, and
    ``precedence`` breaks ties between ingested versions with the same key and timestamp, ignoring
    columns the table lacks. ``on_unusable`` sets whether a record missing its key or timestamp
    causes its whole batch to be rejected or is quarantined individually.

    An inferred column gets the narrowest type that fits the values in its first run, allowing a
    mismatch rate of up to ``misfit_tolerance``. That type never changes, and mismatched values are
    stored separately as text. With a tolerance of 0, a single mismatch makes the whole column text.

    All names are raw column names. If the key or timestamp has a different JSON path, such as
    ``meta.updatedAt`` for ``meta__updated_at``, list those dotted paths in ``spellings``.
    """

    name: str
    cursor: Cursor
    types: Mapping[str, str] = field(default_factory=dict)
    prefer: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()
    on_unusable: Literal["reject_batch", "quarantine"] = "reject_batch"
    spellings: tuple[str, ...] = ()
    misfit_tolerance: float = TYPE_MISMATCH_TOLERANCE

    def __post_init__(self) -> None:
        if invalid_names := [
            name for name in self.cursor.version if not re.fullmatch("[a-z0-9_]+", name)
        ]:
            raise ValueError(
                f"{invalid_names} must be given as raw column names, which are in snake case"
            )

    @property
    def key(self) -> tuple[str, ...]:
        """The columns that identify a record across its versions."""
        return self.cursor.key

    @property
    def declared_types(self) -> dict[str, str]:
        """``types`` plus the types of the key and cursor columns."""
        return {
            **dict.fromkeys(self.key, "bigint"),
            **self.types,
            self.cursor.column: "timestamp",
        }

    def json_path(self, column: str) -> str:
        """Return the dotted JSON path of a key or timestamp column."""
        return next(
            (path for path in self.spellings if column_name(path.split(".")) == column),
            column,
        )

    def version_order(self, df: DataFrame) -> list[str]:
        """Return the sort terms that rank the versions in ``df``: timestamp first, lineage last."""
        return get_applicable_rank_terms(
            (self.cursor.column, *self.precedence, LOAD_ID, ROW_ID), df
        )

    def current(
        self, df: DataFrame, columns: Sequence[str] | None = None, **aggregates: Column
    ) -> DataFrame:
        """Return the latest version of each record, with its key, ranking columns and ``columns``."""
        order_by = self.version_order(df)
        if columns is not None:
            df = df.select(
                *dict.fromkeys([*self.key, *map(ranked_column, order_by), *columns])
            )
        return latest_by_key(df, self.key, order_by, **aggregates)


def read_raw(lake: Lake, name: str) -> DataFrame | None:
    """Read a raw table's rows from completed loads, or return None if it has no files yet."""
    table = lake.raw(name)
    return lake.visible(table) if table.exists() else None


def read_saved_cursors(lake: Lake, resource: Resource) -> DataFrame:
    """Read the cursor state saved by completed loads."""
    key_ddl = ", ".join(
        f"{k} {SPARK_TYPES[resource.declared_types[k]]}" for k in resource.key
    )
    schema = f"{resource.cursor.source} string, {CURSOR_VALUE} timestamp, {key_ddl}, {LOAD_ID} string"
    return lake.visible(lake.control(resource.name, CURSORS), schema).drop(LOAD_ID)
