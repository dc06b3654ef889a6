"""Historical snapshots of the language mart, built in one pass over the versions instead of once per date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from siltflow.functions.lineage import LOAD_ID, ROW_ID
from siltflow.functions.times import timestamp_to_utc_ntz
from siltflow.models.repo_reports import has_name, with_mart_columns
from siltflow.models.repos import LANGUAGE_TOTALS, REPOS, language_means
from siltflow.operators.audit import completed_loads, filter_by_completed_loads
from siltflow.operators.combine import broadcast_if_small, salted_join
from siltflow.operators.history import transitions
from siltflow.operators.lookback import Lookback
from siltflow.operators.totals import ROW_COUNT, Totals, total_of, to_weighted_changes
from siltflow.session import materialize


def language_totals_by_load(raw: DataFrame, audit: DataFrame) -> DataFrame:
    """Return repository counts and total stars per language as of each non-empty completed load.

    A new version retracts its repository's previous contribution and adds its own. The totals are
    running sums of these deltas, over window partitions with one row per load.
    """
    versions = with_mart_columns(filter_by_completed_loads(raw, audit))
    contribution = when(has_name(), struct("language", "stars"))
    changes = transitions(
        versions, REPOS.key, LOAD_ID, REPOS.version_order(versions), contribution
    )
    load_deltas = Totals((LOAD_ID, "language"), ("stars",)).of(
        to_weighted_changes(changes, [LOAD_ID])
    )

    numbered_loads = materialize(
        versions.select(LOAD_ID)
        .distinct()
        .select(
            LOAD_ID,
            row_number().over(Window.orderBy(LOAD_ID)).alias("load_no"),
            count("*").over(Window.partitionBy()).cast("int").alias("last_no"),
        )
    )
    language_window = Window.partitionBy("language").orderBy("load_no")
    valid_to_load = coalesce(lead("load_no").over(language_window) - 1, "last_no")
    return (
        load_deltas.join(numbered_loads, LOAD_ID)
        .select(
            "language",
            F.sum(ROW_COUNT).over(language_window).alias("repo_count"),
            F.sum(total_of("stars")).over(language_window).alias("total_stars"),
            sequence("load_no", valid_to_load).alias("holds_for"),
        )
        .filter(col("repo_count") > 0)
        .withColumn("load_no", explode("holds_for"))
        .join(numbered_loads, "load_no")
        .select(LOAD_ID, "language", "repo_count", "total_stars")
    )


def language_mart_by_day(
    raw: DataFrame,
    audit: DataFrame,
    start_date: date,
    end_date: date,
    lookback_days: int = 7,
) -> DataFrame:
    """Return the merge-mode language mart as of each UTC midnight from ``start_date`` through ``end_date``.

    A version is valid from the first midnight at or after its load completes, until it is superseded or
    leaves the lookback window. Versions are aggregated by validity interval before exploding into days.
    """
    before_completion = timestamp_to_utc_ntz(F.min("completed_at")) - expr(
        "INTERVAL 1 MICROSECOND"
    )
    valid_from = greatest(date_add(before_completion.cast("date"), 1), lit(start_date))
    loads = (
        completed_loads(broadcast_if_small(audit))
        .groupBy(LOAD_ID)
        .agg(valid_from.alias("from_day"))
    )
    versions = salted_join(
        with_mart_columns(Lookback(lookback_days, str(start_date)).filter(raw)),
        loads.filter(col("from_day") <= end_date),
        [LOAD_ID],
        spread_by=[ROW_ID],
    )

    lookback_end = date_add(
        timestamp_to_utc_ntz("updated_at").cast("date"), lookback_days
    )
    payload = struct("language", "stars", "forks", lookback_end.alias("last_recent"))
    intervals = (
        transitions(
            versions,
            REPOS.key,
            "from_day",
            REPOS.version_order(versions),
            when(has_name(), payload),
        )
        .filter(col("after").isNotNull())
        .select("from_day", "until", "after.*")
        .withColumn("to_day", least("last_recent", date_sub("until", 1), lit(end_date)))
        .filter(col("from_day") <= col("to_day"))
    )
    interval_totals = LANGUAGE_TOTALS.per("from_day", "to_day").of(intervals)
    daily_subtotals = interval_totals.withColumn(
        "as_of_date", explode(sequence("from_day", "to_day"))
    )
    return language_means(
        LANGUAGE_TOTALS.per("as_of_date").add_up(daily_subtotals), ["as_of_date"]
    )
