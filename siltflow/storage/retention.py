"""Retention of superseded files. This is the only module in the library that deletes stored data.

A process deletes only the files it wrote, which it identifies by their unique names. Other
superseded data, such as the output of an earlier process, is archived intact in a folder that
Parquet readers ignore, and is retained until the lake's owner removes it.
"""

from __future__ import annotations

import secrets
import time
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import SparkSession

from siltflow.storage import folders
from siltflow.storage.folders import name_of, parent_of

SUCCESS, COLUMNS = "_SUCCESS", "_columns.json"
# Writer option that enables the _SUCCESS marker, which some clusters disable.
SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
SUPERSEDED = "superseded"

# Folders created by this process have this token in their names. Spark generates file names,
# so files are tracked separately.
_own_mark = secrets.token_hex(6)
_own_files: Counter[str] = Counter()


def sidecar_folder(table: str) -> str:
    """Return the folder for a table's pending and superseded data. Its ``_`` prefix hides it from readers."""
    return f"{parent_of(table)}/_{name_of(table)}"


def generate_folder_name() -> str:
    """Generate a unique, chronologically sortable name for a folder owned by this process."""
    return f"{time.time_ns():020d}-{_own_mark}{secrets.token_hex(2)}"


def register_owned_files(files: Iterable[str]) -> None:
    """Register files as written by this process. Their names contain the unique ID of the write job."""
    _own_files.update(map(name_of, files))


def retire_folder(spark: SparkSession, folder: str, table: str) -> None:
    """Archive a folder of ``table`` and delete any contents written by this process."""
    archive_path = f"{sidecar_folder(table)}/{SUPERSEDED}-{generate_folder_name()}"
    folders.move(spark, folder, archive_path)
    data_paths = [
        path
        for path in folders.matching(spark, f"{archive_path}/*")
        if name_of(path) not in (SUCCESS, COLUMNS)
    ]
    owned_paths = list(filter(_is_managed_path, data_paths))
    for path in (
        [archive_path]
        if _is_managed_path(folder) or 0 < len(owned_paths) == len(data_paths)
        else owned_paths
    ):
        fs, hadoop_path = folders.resolve(spark, path)
        fs.delete(hadoop_path, True)
    for name in map(name_of, owned_paths):
        _own_files[name] -= 1
        if _own_files[name] <= 0:
            del _own_files[name]


def _is_managed_path(path: str) -> bool:
    return _own_mark in name_of(path) or name_of(path) in _own_files
