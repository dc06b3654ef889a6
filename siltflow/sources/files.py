"""Parquet and JSON Lines file I/O, and storage statistics."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, regexp_replace

from siltflow.functions.lineage import RUN_NO
from siltflow.operators.combine import union_by_name
from siltflow.session import create_small_dataframe
from siltflow.storage import folders

# Column holding each row's source file path.
FILE = "_file"

_RECURSIVE_PARQUET_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.parquet",
}
# Requesting a nonexistent column lets Spark list files and count rows without schema inference.
_PLACEHOLDER_SCHEMA = "_absent int"
_MIB = 1024 * 1024


class StoredSize(NamedTuple):
    """The count and total size of the Parquet files under a folder."""

    file_count: int = 0
    size_mib: float = 0.0


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` in ``folder``, either a single file or a folder of files."""
    return spark.read.parquet(table_path(folder, name))


def table_path(folder: str, name: str) -> str:
    """Return the table path used by ``read_table``."""
    return f"{folder}/{name}.parquet"


def read_parquet_recursive(spark: SparkSession, root: str) -> DataFrame | None:
    """Recursively read all Parquet files under ``root``, or return None if there are none.

    File schemas are merged by column name. Columns missing from a file are null for its rows.
    """
    if not get_stored_size(spark, root).file_count:
        return None
    return spark.read.options(**_RECURSIVE_PARQUET_OPTIONS).parquet(
        root, mergeSchema=True
    )


def get_stored_size(spark: SparkSession, folder: str) -> StoredSize:
    """Return a folder's Parquet file count and size, or zeros if the folder does not exist.

    Uses Spark's file index without opening any files.
    """
    if not folders.exists(spark, folder):
        return StoredSize()
    file_index = (
        _read_without_columns(spark, folder)
        ._jdf.queryExecution()
        .analyzed()
        .relation()
        .location()
    )
    return StoredSize(len(file_index.inputFiles()), file_index.sizeInBytes() / _MIB)


def build_inventory(spark: SparkSession, layer_folders: Mapping[str, str]) -> DataFrame:
    """Return the Parquet file count, total size and row count of each layer.

    Sizes come from the file index and row counts from Parquet footers. Missing folders report zeros.
    """

    def compute_layer_stats(layer: str, folder: str) -> DataFrame:
        size = get_stored_size(spark, folder)
        df = (
            _read_without_columns(spark, folder)
            if size.file_count
            else create_small_dataframe(spark, [], _PLACEHOLDER_SCHEMA)
        )
        return df.agg(
            lit(layer).alias("layer"),
            lit(size.file_count).cast("bigint").alias("file_count"),
            lit(size.size_mib).alias("size_mib"),
            count("*").alias("row_count"),
        )

    return union_by_name(
        compute_layer_stats(layer, folder) for layer, folder in layer_folders.items()
    )


def _read_without_columns(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.schema(_PLACEHOLDER_SCHEMA)
        .options(**_RECURSIVE_PARQUET_OPTIONS)
        .parquet(folder)
    )


def read_json_lines(
    spark: SparkSession, folder: str, skip: DataFrame | None = None
) -> DataFrame:
    """Read each line of the files under ``folder`` as a row of ``run_no``, ``_file`` and ``body``.

    Run numbers come from ``run_no=<n>`` partitions and default to 1 for unpartitioned data. Files
    listed in the ``_file`` column of ``skip`` are not opened.
    """
    paths = [folder]
    if skip is not None:
        source_files = with_source_file(spark.read.format("binaryFile").load(folder))
        paths = [
            row.path
            for row in source_files.join(skip, FILE, "left_anti")
            .select("path")
            .collect()
        ]
        if not paths:
            return create_small_dataframe(
                spark, [], f"{RUN_NO} int, {FILE} string, body string"
            )
    lines = spark.read.option("basePath", folder).text(paths)
    run_no_column = col(RUN_NO) if RUN_NO in lines.columns else lit(1)
    return with_source_file(lines).select(
        run_no_column.cast("int").alias(RUN_NO), FILE, col("value").alias("body")
    )


def write_json_lines(lines: DataFrame, folder: str) -> None:
    """Append each row's ``body`` to ``folder`` as one line, partitioned as ``read_json_lines`` expects.

    Line breaks are replaced with tabs, which JSON also allows between tokens and forbids in strings.
    """
    single_line_body = regexp_replace(coalesce("body", lit("")), r"[\r\n]", "\t")
    lines.select(RUN_NO, single_line_body).write.mode("append").partitionBy(
        RUN_NO
    ).text(folder)


def with_source_file(df: DataFrame) -> DataFrame:
    """Add a ``_file`` column with each row's source path to a batch or streaming file scan."""
    return df.withColumn(FILE, col("_metadata.file_path"))
