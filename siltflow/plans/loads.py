"""Shared ingestion helpers for assigning load IDs and tracking schema versions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from siltflow.functions.lineage import LOAD_ID, RUN_NO
from siltflow.operators.schema import VERSIONS_SCHEMA, ColumnId, Schema
from siltflow.plans.reports import WRITTEN, Step, step
from siltflow.session import create_small_dataframe
from siltflow.storage.lake import Lake, Load, generate_load_ids

SCHEMAS = "schemas"
QUARANTINE = "quarantine"

_STORED_VERSIONS_SCHEMA = f"{VERSIONS_SCHEMA}, {LOAD_ID} string"


@dataclass(frozen=True)
class IngestReport:
    """The loads created by an ingestion job, oldest first, and the raw tables it wrote."""

    loads: tuple[Load, ...] = ()
    steps: tuple[Step, ...] = ()


@dataclass(frozen=True)
class RunLoads:
    """Maps each polling run of a delivery to a new load ID."""

    ids: Mapping[int, str]

    @classmethod
    def of(cls, runs: Iterable[int]) -> RunLoads:
        """Assign load IDs to ``runs`` in ascending run order."""
        runs = sorted(runs)
        return cls(dict(zip(runs, generate_load_ids(len(runs)), strict=True)))

    @property
    def last_id(self) -> str:
        """The load ID of the latest run."""
        return max(self.ids.values())

    def stamp(self, rows: DataFrame) -> DataFrame:
        """Add a ``_load_id`` column to ``rows`` based on each row's run number."""
        load_id_by_run = expr(
            "map({})".format(
                ", ".join(f"{run:d}, '{load}'" for run, load in self.ids.items())
            )
        )
        return rows.withColumn(LOAD_ID, load_id_by_run[col(RUN_NO)])

    def schemas(
        self, stored: Schema, types: Mapping[int, Mapping[ColumnId, str]]
    ) -> dict[str, Schema]:
        """Return the evolved schema for each load ID, given the column types observed in each run."""
        schema_by_run = stored.evolve_by_run(
            {run: types.get(run, {}) for run in self.ids}
        )
        return {self.ids[run]: schema for run, schema in schema_by_run.items()}


def build_audit_entries(name: str, schemas: Mapping[str, Schema]) -> tuple[Load, ...]:
    """Build an audit entry for each load of the raw table ``name``."""
    return tuple(
        Load(load_id, name, schema.version_hash) for load_id, schema in schemas.items()
    )


def land(lake: Lake, loads: RunLoads, name: str, rows: DataFrame) -> Step:
    """Append the rows of ``loads`` to a raw table as new files."""
    table = lake.raw(name)
    write_result = (
        table.write_loads(rows)
        if len(loads.ids) > 1
        else table.write_load(rows, loads.last_id)
    )
    return step("raw", name, WRITTEN, write_result.row_count)


def read_schema_versions(lake: Lake, name: str) -> DataFrame:
    """Read every schema version of the raw table ``name``, with its hash and the previous hashes."""
    return lake.visible(lake.control(name, SCHEMAS), _STORED_VERSIONS_SCHEMA)


def stored_schema(lake: Lake, name: str) -> Schema:
    """Return the latest schema from ``read_schema_versions``, or an empty schema if there is none."""
    if not lake.control(name, SCHEMAS).exists():
        return Schema()
    latest_row = read_schema_versions(lake, name).orderBy(desc("version")).first()
    return Schema.from_row(latest_row) if latest_row else Schema()


def save_schemas(
    lake: Lake, name: str, stored: Schema, schemas: Mapping[str, Schema]
) -> None:
    """Save each schema version newer than ``stored`` with the ID of the load that introduced it."""
    rows, latest_version = [], stored.version
    for load_id, schema in schemas.items():
        if schema.version > latest_version:
            rows.append(schema.as_row() | {LOAD_ID: load_id})
            latest_version = schema.version
    if rows:
        versions_df = create_small_dataframe(lake.spark, rows, _STORED_VERSIONS_SCHEMA)
        lake.control(name, SCHEMAS).append(versions_df.coalesce(1))
