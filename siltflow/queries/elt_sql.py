"""DuckDB SQL that computes the expected results of the queries in ``elt``."""

from siltflow.queries.common_sql import (
    FEED,
    LISTED_ISSUES,
    LISTED_REPOS,
    EMPTY_CURSORS,
    RAW_REPOS,
    SAVED_CURSORS,
    union_marts,
    filter_completed_loads,
    current,
    json_integer,
    select_ingested_records,
    language_mart,
    mean,
    filter_named_repos,
    to_utc,
)


def _latest_versions_sql(records: str) -> str:
    return f"""(
        FROM {select_ingested_records(records, EMPTY_CURSORS, "fetch_id, page, pos")}
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY updated_at DESC, run_no, fetch_id, page, pos) = 1)"""


def _raw_as_of_sql(day: str) -> str:
    return f"""(
        FROM {RAW_REPOS} WHERE _load_id IN (
            SELECT load_id FROM load_log WHERE status = 0 AND {to_utc("inserted_at")} <= TIMESTAMP '{day}'))"""


def _publish_summary_sql(step: int, day: str) -> str:
    return f"""
        SELECT {step} AS step, count(*) AS repos, coalesce(sum(stargazers_count), 0) AS stars,
               count(*) FILTER (recent) AS counted,
               count(DISTINCT language) FILTER (recent) AS languages,
               count(DISTINCT [pushed_at::DATE]) FILTER (recent) AS dates
        FROM (SELECT *, updated_at >= DATE '{day}' - 7 AS recent FROM {filter_named_repos(current(_raw_as_of_sql(day)))})"""


def _refreshed_mart_sql(day: str) -> str:
    return f"""
        SELECT updated_at::DATE AS update_date, language, count(*) AS row_count,
               {mean("stargazers_count")} AS avg_stars, DATE '{day}' AS refreshed_on
        FROM {filter_named_repos(_raw_as_of_sql(day))} WHERE updated_at IS NOT NULL GROUP BY 1, 2"""


ELT_END_TO_END = f"""
    WITH recent AS MATERIALIZED {filter_named_repos(_latest_versions_sql(LISTED_REPOS), "2024-04-01")} {union_marts("recent")}
"""

_APPENDED = f"(FROM {RAW_REPOS} UNION ALL BY NAME FROM {select_ingested_records(FEED, SAVED_CURSORS, 'record_id')})"

ELT_DAILY_RUN = language_mart(filter_named_repos(_APPENDED, "2024-03-25"))

ELT_SKIP_INGEST = union_marts(
    filter_named_repos(current(filter_completed_loads(RAW_REPOS)), "2024-03-01")
)

ELT_TWO_SOURCES = f"""
    SELECT coalesce(r.language, 'Unknown') AS language, count(*) AS issue_count,
           count(*) FILTER (state = 'open') AS open_count, count(*) - count(r.id) AS unmatched_count,
           count(DISTINCT r.id) AS repo_count, {mean("comments")} AS avg_comments
    FROM {current(filter_completed_loads("raw_issues"))} i
    LEFT JOIN {filter_named_repos(current(filter_completed_loads(RAW_REPOS)))} r ON r.id = i.repo_id
    WHERE title IS NOT NULL AND {to_utc("i.updated_at")} >= TIMESTAMP '2024-03-24'
    GROUP BY 1
"""

ELT_ADDED_SOURCE = f"""
    SELECT coalesce(event_type, 'Unknown') AS event_type, count(*) AS event_count,
           avg(value) FILTER (isfinite(value)) AS avg_value,
           coalesce(sum({json_integer("TRY_CAST(props AS JSON) -> 'k'")}), 0)::BIGINT AS total_k
    FROM (FROM events WHERE ts IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY event_id
              ORDER BY ts DESC, event_type DESC NULLS LAST, value DESC NULLS LAST,
                       props DESC NULLS LAST) = 1)
    WHERE ts >= TIMESTAMP '2024-01-01'
    GROUP BY 1
"""

ELT_SECOND_RESOURCE = f"""
    SELECT repo_id, r.name AS repo_name, r.language, count(*) AS issue_count,
           count(*) FILTER (state = 'open') AS open_count,
           coalesce(sum(comments), 0)::BIGINT AS total_comments, sum(label_rows)::BIGINT AS label_rows
    FROM {_latest_versions_sql(LISTED_ISSUES)} i LEFT JOIN {filter_named_repos(_latest_versions_sql(LISTED_REPOS))} r ON r.id = i.repo_id
    WHERE title IS NOT NULL AND i.updated_at >= TIMESTAMP '2024-04-01'
    GROUP BY 1, 2, 3
"""

PUBLISH_TABLES = f"""
    WITH runs AS MATERIALIZED (
        {_publish_summary_sql(1, "2024-03-01")} UNION ALL {_publish_summary_sql(2, "2024-04-02")}
        UNION ALL {_publish_summary_sql(3, "2024-04-02")}),
    marts AS (
        SELECT r.step, coalesce(w.counted, 0) AS counted, coalesce(w.languages, 0) AS languages,
               coalesce(w.dates, 0) AS dates
        FROM runs r LEFT JOIN runs w
        ON w.step = (SELECT max(step) FROM runs WHERE step <= r.step AND counted > 0))
    SELECT step, 'repos' AS table_name, repos AS stored_rows, stars::BIGINT AS total FROM runs
    UNION ALL SELECT step, 'repos_per_language', languages, counted FROM marts
    UNION ALL SELECT step, 'daily_activity', dates, counted FROM marts
"""

LOOKBACK_REFRESH = f"""
    WITH runs AS MATERIALIZED (
        {" UNION ALL ".join(map(_refreshed_mart_sql, ("2024-03-21", "2024-03-25", "2024-03-29", "2024-04-02")))})
    FROM runs
    WHERE update_date >= refreshed_on - 7 OR refreshed_on = (SELECT min(refreshed_on) FROM runs)
    QUALIFY refreshed_on = max(refreshed_on) OVER (PARTITION BY update_date)
"""
