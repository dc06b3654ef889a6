"""Reports that need raw repository data that staging drops: owners, topics or lineage.

Reports on current versions apply the lookback filter before the merge. Both steps use ``updated_at``,
so the result is the same, and only recent rows are read and shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
)

from siltflow.functions.lineage import PARENT_ID, ROW_ID
from siltflow.functions.means import (
    Rounding,
    exact_sum,
    rolling_mean_over_rows,
    rounded_mean,
)
from siltflow.functions.times import (
    clock_literal,
    instant_literal,
    timestamp_to_utc_ntz,
)
from siltflow.models.repos import (
    LANGUAGE_TOTALS,
    PUSH_TOTALS,
    REPOS,
    language_means,
    language_or_unknown,
    push_means,
)
from siltflow.operators.combine import union_by_name
from siltflow.operators.lookback import Lookback
from siltflow.operators.nested import join_parent

# 2**15 HyperLogLog registers give a standard error of about 0.6 percent.
_SKETCH_PRECISION = 15
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def has_name() -> Column:
    """Return whether a raw row has a non-null name, which staging requires."""
    return col("name").isNotNull()


def with_mart_columns(raw: DataFrame) -> DataFrame:
    """Add the columns that marts use to raw rows. Counts remain 64-bit integers."""
    return raw.withColumns(
        {
            "org": col("owner__login"),
            "language": language_or_unknown(),
            "stars": col("stargazers_count"),
            "forks": col("forks_count"),
            "push_date": timestamp_to_utc_ntz("pushed_at").cast("date"),
        }
    )


def all_versions(raw: DataFrame) -> DataFrame:
    """Return all raw rows that have a name, with mart columns added."""
    return with_mart_columns(raw).filter(has_name())


def current_versions(raw: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each repository's latest version, if that version has a name."""
    return REPOS.current(with_mart_columns(raw), ["name", *columns]).filter(has_name())


def activity_per_org(raw: DataFrame, lookback: Lookback) -> DataFrame:
    """Build the activity mart per organisation, adding a rolling mean that requires a full seven rows."""
    totals = PUSH_TOTALS.per("org").of(all_versions(lookback.filter(raw)))
    full_window_mean = rolling_mean_over_rows(
        "push_count", "push_date", min_rows=7, series=["org"]
    )
    return push_means(totals, ["org"]).withColumn("rolling_full_avg", full_window_mean)


def languages_per_org(
    raw: DataFrame, lookback: Lookback, rounding: Rounding
) -> DataFrame:
    """Build the language mart per organisation, attributing each repository to its current owner."""
    repos = current_versions(lookback.filter(raw), "org", "language", "stars", "forks")
    return language_means(LANGUAGE_TOTALS.per("org").of(repos), ["org"], rounding)


def repos_per_topic(raw: DataFrame, topics: DataFrame, lookback: Lookback) -> DataFrame:
    """Return the count, total stars and mean stars of current repositories for each topic."""
    repos = current_versions(lookback.filter(raw), "stars").select(ROW_ID, "stars")
    repo_topics = (
        topics.select(PARENT_ID, col("value").alias("topic")).dropna().distinct()
    )
    return (
        join_parent(repo_topics, repos, spread_by="topic")
        .groupBy("topic")
        .agg(
            F.count("*").alias("repo_count"),
            coalesce(exact_sum("stars"), lit(0)).cast("bigint").alias("total_stars"),
            rounded_mean("stars").alias("avg_stars"),
        )
    )


def _append_and_merge_rows(raw: DataFrame, *columns: str) -> DataFrame:
    """Union ``columns`` of the append-mode and merge-mode input rows, tagged with a ``mode`` column."""
    versions = with_mart_columns(raw)
    inputs_by_mode = {"append": versions, "merge": REPOS.current(versions, columns)}
    return union_by_name(
        df.select(lit(mode).alias("mode"), *columns)
        for mode, df in inputs_by_mode.items()
    )


def append_merge_drift(raw: DataFrame, lookback: Lookback) -> DataFrame:
    """Compare the mart's count and mean stars per language between append and merge modes."""
    is_append = col("mode") == "append"
    is_merge = col("mode") == "merge"
    return (
        _append_and_merge_rows(lookback.filter(raw), "name", "language", "stars")
        .filter(has_name())
        .groupBy("language")
        .agg(
            count_if(is_append).alias("append_count"),
            count_if(is_merge).alias("merge_count"),
            (count_if(is_append) - count_if(is_merge)).alias("excess"),
            rounded_mean(when(is_append, col("stars"))).alias("append_avg_stars"),
            rounded_mean(when(is_merge, col("stars"))).alias("merge_avg_stars"),
        )
    )


def stage_counts(raw: DataFrame, lookback: Lookback) -> DataFrame:
    """Return dry-run row counts for each pipeline stage in append and merge modes."""
    versions = _append_and_merge_rows(
        raw, "name", "updated_at", "language", "push_date"
    )
    is_recent = has_name() & lookback.covers(versions)
    group_counts = versions.groupBy(
        "mode",
        has_name().alias("staged"),
        # Recent rows always have a language. Wrap the date in a struct so that null dates are counted too.
        when(is_recent, col("language")).alias("language"),
        when(is_recent, struct("push_date")).alias("day"),
    ).count()

    def build_count_exprs(mode: str) -> dict[str, Column]:
        in_mode = col("mode") == mode
        count = col("count")
        return {
            "raw": F.sum(when(in_mode, count)),
            "staged": F.sum(when(in_mode & col("staged"), count)),
            "lookback": F.sum(when(in_mode & col("language").isNotNull(), count)),
            "repos_per_language": count_distinct(when(in_mode, col("language"))),
            "daily_activity": count_distinct(when(in_mode, col("day"))),
        }

    report_rows = [
        struct(lit(mode), lit(stage), coalesce(count, lit(0)))
        for mode in ("append", "merge")
        for stage, count in build_count_exprs(mode).items()
    ]
    report = group_counts.agg(array(*report_rows).alias("lines"))
    return report.select(inline("lines")).toDF("mode", "stage", "row_count")


def lookback_sweep(raw: DataFrame, lookbacks: Sequence[Lookback]) -> DataFrame:
    """Count the rows, repositories and languages that each lookback window would pass to the marts.

    Grouping sets count the rows per repository and per language for all windows in a single scan.
    """
    versions = all_versions(
        min(lookbacks, key=lambda lookback: lookback.cutoff).filter(raw)
    )
    group_counts = versions.groupingSets([["id"], ["language"]], "id", "language").agg(
        (grouping("id") == 0).alias("is_repo"),
        *[
            count_if(lookback.covers(versions)).alias(f"rows_{i}")
            for i, lookback in enumerate(lookbacks)
        ],
    )
    is_repo = col("is_repo")
    report_rows = []
    for i, lookback in enumerate(lookbacks):
        count = col(f"rows_{i}")
        report_rows.append(
            struct(
                lit(lookback.days).alias("lookback_days"),
                clock_literal(lookback.cutoff).alias("cutoff"),
                coalesce(F.sum(when(is_repo, count)), lit(0)).alias("row_count"),
                count_if(is_repo & (count > 0)).alias("repo_count"),
                count_if(~is_repo & (count > 0)).alias("language_count"),
            )
        )
    return group_counts.agg(array(*report_rows).alias("lines")).select(inline("lines"))


def active_repos(
    raw: DataFrame, start_date: date, end_date: date, window_days: int = 7
) -> DataFrame:
    """Count rows and approximate distinct repositories per language over each date's trailing window.

    HyperLogLog sketches are built once per day and merged per window, so input rows are not duplicated.
    """
    scan_start = start_date - timedelta(window_days - 1)
    scan_end = end_date + timedelta(1)
    updated_at = col("updated_at")
    day = col("day")
    return (
        all_versions(raw)
        .filter(
            (updated_at >= instant_literal(str(scan_start)))
            & (updated_at < instant_literal(str(scan_end)))
        )
        .groupBy("language", timestamp_to_utc_ntz(updated_at).cast("date").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            hll_sketch_agg("id", _SKETCH_PRECISION).alias("repos"),
        )
        .withColumn(
            "window_end", explode(sequence(day, date_add(day, window_days - 1)))
        )
        .filter(col("window_end").between(start_date, end_date))
        .groupBy("window_end", "language")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("repos")).alias("approx_repos"),
        )
    )


def star_quantiles(raw: DataFrame, percents: Sequence[int] = (50, 90, 99)) -> DataFrame:
    """Return approximate quantiles and the exact maximum of current repositories' stars per language."""
    probabilities = [percent / 100 for percent in percents]
    quantiles = percentile_approx("stars", probabilities, _QUANTILE_ACCURACY)
    return (
        current_versions(raw, "language", "stars")
        .filter(col("stars").isNotNull())
        .groupBy("language")
        .agg(
            F.count("*").alias("repo_count"),
            *[
                quantiles[i].alias(f"p{percent}_stars")
                for i, percent in enumerate(percents)
            ],
            F.max("stars").alias("max_stars"),
        )
    )
