"""Lineage columns and row id generation for the raw layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, md5, struct, to_json

LOAD_ID = "_load_id"
ROW_ID = "_row_id"
PARENT_ID = "_parent_id"
LIST_INDEX = "_list_idx"
# Sequence number of a polling run within an extract. Each run becomes one load.
RUN_NO = "run_no"

# Options that let timestamps round-trip through JSON without loss.
JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def root_row_id(table: str, key_columns: Sequence[str]) -> Column:
    """Build a 128-bit row id from the table name, the load id and ``key_columns``.

    ``key_columns`` identify a row within its load. Ids are deterministic hashes, so they are stable
    across task or load retries and match between root and child tables written by separate jobs.
    """
    key_json = to_json(struct(LOAD_ID, *key_columns), JSON_TIMESTAMP_OPTIONS)
    return md5(concat(lit(table), key_json))


def child_row_id(list_name: str) -> Column:
    """Build a 128-bit id for a list element from its parent id, list name and index."""
    return md5(concat_ws("/", PARENT_ID, lit(list_name), LIST_INDEX))
