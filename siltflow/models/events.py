"""Events: a source of another shape, added by declaring its key, cursor, staging table and mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from siltflow.functions.means import exact_sum
from siltflow.functions.variants import field, parse_object, as_typed_value
from siltflow.operators.cursors import Cursor
from siltflow.operators.staging import StagedColumn, StagingModel
from siltflow.plans.marts import Mart
from siltflow.plans.resource import Resource

EVENTS = Resource(
    "events",
    Cursor("ts", key=("event_id",)),
    prefer=("event_type", "value", "props"),
    on_unusable="quarantine",
)


def _parse_integer_k(props: Column) -> Column:
    return as_typed_value(field(parse_object(props), "k"), "bigint")


STAGED_EVENTS = StagingModel(
    "events",
    columns=(
        StagedColumn("event_id", "bigint"),
        StagedColumn("ts", "timestamp_ntz"),
        StagedColumn("user_id", "bigint"),
        StagedColumn("event_type", "string", default="Unknown"),
        StagedColumn("value", "double"),
        StagedColumn("k", "bigint", source="props", derive=_parse_integer_k),
    ),
    key=("event_id",),
    time_column="ts",
)


def events_per_type(recent: DataFrame) -> DataFrame:
    """Per event type: the number of events, the mean of their finite values and the sum of ``k``."""
    # NaN ranks above infinity, so this one comparison leaves out both.
    finite = when(F.abs("value") < float("inf"), col("value"))
    return recent.groupBy("event_type").agg(
        count("*").alias("event_count"),
        avg(finite).alias("avg_value"),
        coalesce(exact_sum("k"), lit(0)).cast("bigint").alias("total_k"),
    )


EVENTS_PER_TYPE = Mart("events_per_type", events_per_type, STAGED_EVENTS)
