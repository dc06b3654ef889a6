"""A Parquet table whose writes can be safely interrupted at any point.

Spark's ``overwrite`` clears the directory before writing, so a failed job destroys the existing table.
Here every write goes to a new directory and is committed once Spark writes its ``_SUCCESS`` marker.
A committed replacement is then published by renaming it to the table path::

    repos/part-*.parquet                                  the latest replacement
    repos/<write>-loads/of-load=1712030405.0000001/...    load partitions written since
    repos/<write>-append/part-*.parquet                   rows appended since
    _repos/<write>-replace/part-*.parquet                 an unpublished replacement

A table that is only ever replaced, such as a staging table or mart, is thus a plain Parquet directory.
Several jobs may add rows concurrently, but ``replace`` requires exclusive access. Each write stores its
schema in a small metadata file, so reads never have to merge Parquet footers.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from siltflow.functions.lineage import LOAD_ID
from siltflow.session import create_small_dataframe
from siltflow.storage import folders
from siltflow.storage.folders import name_of, parent_of
from siltflow.storage.retention import (
    COLUMNS,
    SUCCESS_MARKER_CONF,
    SUCCESS,
    SUPERSEDED,
    register_owned_files,
    generate_folder_name,
    retire_folder,
    sidecar_folder,
)

_REPLACE = "replace"
_APPEND = "append"
_LOADS = "loads"
_WRITE_DIR_GLOB = "[0-9]*-*-*-*"
# Partition by a copy of the load id so the original stays in the files as a string. Partition
# type inference would read an id such as 17.10 back as the number 17.1.
_LOAD_DIR = "of-load"


class MissingTableError(LookupError):
    """Raised when the table has no files, so its schema is unknown."""


@dataclass(frozen=True)
class WriteResult:
    """The location, schema and row count of a single write."""

    spark: SparkSession
    folder: str
    schema: StructType
    row_count: int

    def read(self) -> DataFrame:
        """Read back the rows of this write. Call before the table is written again."""
        return self.spark.read.schema(self.schema).parquet(
            self.folder, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class _FileGroup:
    """A path to data files, the write directory they belong to, and a hash of their schema."""

    files: str
    write: str
    columns: str = ""

    @classmethod
    def of(cls, files: str, write_dir: str) -> _FileGroup:
        return cls(files, write_dir, name_of(write_dir).split("-")[2])


@dataclass(frozen=True)
class Table:
    """A Parquet table stored at ``path``. ``is_recorded`` checks whether a load has completed."""

    spark: SparkSession
    path: str
    is_recorded: Callable[[str], bool] = lambda load_id: False

    def replace(self, df: DataFrame, *, with_load: str | None = None) -> WriteResult:
        """Overwrite the table with ``df``, which may be derived from this table.

        If ``with_load`` is given, the change takes effect only once that load is recorded. This lets a
        root table and its child tables be committed atomically.
        """
        result = self._write(df, f"{_REPLACE}-{with_load}" if with_load else _REPLACE)
        register_owned_files(folders.matching(self.spark, f"{result.folder}/*.parquet"))
        if with_load:
            return result
        self.publish()
        return dataclasses.replace(result, folder=self.path)

    def publish(self) -> None:
        """Move the latest committed replacement to ``path`` and retire the data it supersedes."""
        latest_dir = self._home()
        if latest_dir == self.path:
            return
        for folder in folders.matching(
            self.spark, f"{sidecar_folder(self.path)}/{_WRITE_DIR_GLOB}"
        ):
            if folder < latest_dir:
                retire_folder(self.spark, folder, self.path)
        if folders.exists(self.spark, self.path):
            retire_folder(self.spark, self.path, self.path)
        folders.move(self.spark, latest_dir, self.path)

    def append(self, df: DataFrame) -> WriteResult:
        """Append ``df``. Its columns may differ from the table's."""
        return self._write(df, _APPEND)

    def write_loads(self, df: DataFrame) -> WriteResult:
        """Write ``df`` partitioned by load, replacing any existing rows of those loads.

        Rebalancing groups rows by load and splits large loads, which produces few, well-sized files.
        """
        result = self._write(df.hint("rebalance", LOAD_ID), _LOADS)
        register_owned_files(
            folders.matching(self.spark, f"{result.folder}/*/*.parquet")
        )
        return result

    def write_load(self, df: DataFrame, load_id: str) -> WriteResult:
        """Write ``df`` as a single load. Like ``write_loads``, but without a shuffle."""
        return self._write(df.withColumn(LOAD_ID, lit(load_id)), _LOADS)

    def merge_appends(self) -> None:
        """Compact and deduplicate appended rows into one write. Other jobs may append concurrently.

        An interruption can leave duplicate rows, so use this only where duplicates are harmless.
        """
        groups = self._appends(self._home())
        if len(groups) > 1:
            self.append(
                self._scan(groups, self._columns(groups)).distinct().hint("rebalance")
            )
            for group in groups:
                retire_folder(self.spark, group.write, self.path)

    def retire_retried_loads(self) -> None:
        """Retire the superseded partitions of rewritten loads. Readers already skip them."""
        for folder in self._loads(self._home())[1]:
            retire_folder(self.spark, folder, self.path)

    def exists(self) -> bool:
        """Return whether the table has any committed files."""
        root = self._home()
        return bool(self._whole(root) or self._loads(root)[0])

    def read(
        self,
        schema: str | StructType | None = None,
        *,
        loads: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the current table contents, aligning columns by name.

        With a ``schema``, missing columns are null and a missing table reads as empty. With
        ``loads``, only those loads are read, and the partitions of other loads are pruned.
        """
        root = self._home()
        unpartitioned = self._whole(root)
        by_load = self._loads(root)[0]
        if schema is None:
            schema = self._columns([*unpartitioned, *by_load.values()])
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

        if loads is None:
            partitions = list(by_load.values())
            load_filter = None
            if unpartitioned and partitions:
                load_filter = col(LOAD_ID).isNull() | ~col(LOAD_ID).isin(list(by_load))
        else:
            partitions = [by_load[load_id] for load_id in loads if load_id in by_load]
            remaining_ids = [load_id for load_id in loads if load_id not in by_load]
            unpartitioned = unpartitioned if remaining_ids else []
            load_filter = col(LOAD_ID).isin(remaining_ids)
        if unpartitioned and partitions:
            return self._scan(unpartitioned, schema, load_filter).union(
                self._scan(partitions, schema)
            )
        return (
            self._scan(unpartitioned, schema, load_filter)
            if unpartitioned
            else self._scan(partitions, schema)
        )

    def read_appended(self, schema: StructType) -> DataFrame:
        """Read the rows appended since the latest replacement."""
        return self._scan(self._appends(self._home()), schema)

    def superseded(self) -> list[str]:
        """List superseded and uncommitted write directories. Call only while no job is writing the table."""
        root = self._home()
        sidecar = sidecar_folder(self.path)
        stale = (
            folders.matching(self.spark, f"{sidecar}/{SUPERSEDED}-*")
            + self._loads(root)[1]
        )
        for parent in (root, sidecar):
            committed = set(self._finished(parent, "*"))
            stale += [
                d
                for d in folders.matching(self.spark, f"{parent}/{_WRITE_DIR_GLOB}")
                if d not in committed
            ]
        return stale

    def _write(self, df: DataFrame, kind: str) -> WriteResult:
        schema_json = df.schema.json()
        parent = (
            sidecar_folder(self.path) if kind.startswith(_REPLACE) else self._home()
        )
        folder = f"{parent}/{generate_folder_name()}-{hashlib.sha256(schema_json.encode()).hexdigest()[:12]}-{kind}"
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        if kind == _LOADS:
            writer = observed_df.withColumn(_LOAD_DIR, col(LOAD_ID)).write.partitionBy(
                _LOAD_DIR
            )
        else:
            writer = observed_df.write
        folders.write_line(self.spark, f"{folder}/{COLUMNS}", schema_json)
        try:
            writer.option(SUCCESS_MARKER_CONF, True).parquet(folder, "append")
        except Exception:
            retire_folder(self.spark, folder, self.path)
            raise
        return WriteResult(self.spark, folder, df.schema, observation.get["rows"])

    def _finished(self, parent: str, kind: str) -> list[str]:
        return list(
            map(
                parent_of,
                folders.matching(self.spark, f"{parent}/[0-9]*-{kind}/{SUCCESS}"),
            )
        )

    def _home(self) -> str:
        """Return the table root: the latest committed but unpublished replacement, or else ``path``."""
        for folder in reversed(
            self._finished(sidecar_folder(self.path), f"{_REPLACE}*")
        ):
            required_load_id = name_of(folder).partition(f"-{_REPLACE}-")[2]
            if not required_load_id or self.is_recorded(required_load_id):
                return folder
        return self.path

    def _appends(self, root: str) -> list[_FileGroup]:
        return [
            _FileGroup.of(write_dir, write_dir)
            for write_dir in self._finished(root, _APPEND)
        ]

    def _whole(self, root: str) -> list[_FileGroup]:
        """Return the unpartitioned file groups: the latest replacement and subsequent appends."""
        groups = self._appends(root)
        if folders.exists(self.spark, f"{root}/{SUCCESS}"):
            is_flat = not folders.matching(self.spark, f"{root}/{_WRITE_DIR_GLOB}")
            groups.insert(0, _FileGroup(root if is_flat else f"{root}/*.parquet", root))
        return groups

    def _loads(self, root: str) -> tuple[dict[str, _FileGroup], list[str]]:
        """Return the latest partition for each load id, and the directories of superseded partitions."""
        committed = set(self._finished(root, _LOADS))
        latest = {}
        superseded_dirs = []
        for folder in (
            folders.matching(self.spark, f"{root}/*-{_LOADS}/{_LOAD_DIR}=*")
            if committed
            else ()
        ):
            if parent_of(folder) in committed:
                load_id = unquote(folder.rpartition("=")[2])
                if load_id in latest:
                    superseded_dirs.append(latest[load_id].files)
                latest[load_id] = _FileGroup.of(folder, parent_of(folder))
        return latest, superseded_dirs

    def _columns(self, groups: list[_FileGroup]) -> StructType:
        if not groups:
            raise MissingTableError(self.path)
        fields = {}
        for write_dir in {group.columns: group.write for group in groups}.values():
            schema = StructType.fromJson(
                json.loads(folders.read_line(self.spark, f"{write_dir}/{COLUMNS}"))
            )
            fields |= {field.name: field for field in schema}
        return StructType(list(fields.values()))

    def _scan(
        self,
        groups: Iterable[_FileGroup],
        schema: StructType,
        load_filter: Column | None = None,
    ) -> DataFrame:
        paths = [group.files for group in groups]
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        if load_filter is None:
            return self.spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
        if LOAD_ID in schema.names:
            return self._scan(groups, schema).filter(load_filter)
        return self._scan(
            groups, StructType(list(schema)).add(LOAD_ID, "string"), load_filter
        ).drop(LOAD_ID)
