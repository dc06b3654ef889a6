"""Normalization of nested record keys into column and table names."""

from __future__ import annotations

import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import array_join, regexp_replace, transform, translate

from siltflow.functions.columns import ColumnLike

NESTING_SEPARATOR = "__"
# Column name for list elements that are not objects.
ELEMENT_COLUMN = "value"
# Suffix of the fallback column for values with a type mismatch. Normalized keys never contain "$".
TEXT_FALLBACK_MARKER = "$text"
# Suffix of the column that keeps all values when a record's keys normalize to the same name.
COLLISION_MARKER = "$collided"

_WORD_BOUNDARY_PATTERN = "(?<=[a-z0-9])(?=[A-Z])|[^A-Za-z0-9]+"


def snake_case(key: str) -> str:
    """Convert a key to snake case, e.g. ``docsURL`` to ``docs_url`` or ``SLA-Tier`` to ``sla_tier``."""
    return re.sub(_WORD_BOUNDARY_PATTERN, "_", key).lower()


def column_name(keys: Iterable[str]) -> str:
    """Flatten a key path to a column name, e.g. ``owner``, ``siteAdmin`` to ``owner__site_admin``."""
    return NESTING_SEPARATOR.join(snake_case(key) for key in keys)


def column_name_expr(keys: ColumnLike) -> Column:
    """Apply the ``column_name`` rules to a column of key paths stored as arrays."""
    normalized_keys = transform(
        keys, lambda key: regexp_replace(key, _WORD_BOUNDARY_PATTERN, "_")
    )
    return translate(
        array_join(normalized_keys, NESTING_SEPARATOR), ascii_uppercase, ascii_lowercase
    )
