"""DuckDB SQL that computes the expected results of the queries in ``streams``."""

from siltflow.queries.common_sql import (
    ACCEPTED_JSON_VALUES,
    FEED,
    EMPTY_CURSORS,
    JSON_OBJECTS,
    VALID_FEED,
    activity_mart,
    json_integer,
    json_text,
    json_time,
    select_ingested_records,
    language_mart,
    filter_named_repos,
)

STREAM_INGEST = f"""
    SELECT org, id, updated_at, record_id, run_no, name, stargazers_count,
           owner.login AS owner__login, coalesce(len(topics), 0) AS topic_rows
    FROM {select_ingested_records(FEED, EMPTY_CURSORS, "record_id")}
"""

STREAM_EVOLVING_JSON = f"""
    WITH scalars AS MATERIALIZED (
        SELECT run_no, line_id, array_to_string(words, '__') AS column_name
        FROM {ACCEPTED_JSON_VALUES} WHERE outside_lists AND kind NOT IN ('object', 'list')),
    expected AS (
        SELECT run_no, unnest((SELECT list(DISTINCT column_name) FROM scalars)) AS column_name,
               row_count
        FROM (SELECT run_no, count(DISTINCT line_id) AS row_count FROM scalars GROUP BY run_no))
    SELECT run_no, column_name, row_count, count(DISTINCT line_id) AS filled
    FROM expected LEFT JOIN scalars USING (run_no, column_name) GROUP BY ALL
"""

STREAM_JSON_STAGING = f"""
    WITH typed AS (
        SELECT line_id, doc,
               {json_integer("doc -> 'id'")} AS repo_id,
               {json_text("doc -> 'name'")} AS repo_name,
               {json_text("doc -> 'full_name'")} AS repo_full_name,
               {json_text("doc -> 'description'")} AS description,
               TRY_CAST({json_integer("doc -> 'stargazers_count'")} AS INTEGER) AS stars,
               TRY_CAST({json_integer("doc -> 'forks_count'")} AS INTEGER) AS forks,
               {json_text("doc -> 'language'")} AS language,
               {json_time("doc -> 'created_at'")} AS created_at,
               {json_time("doc -> 'updated_at'")} AS updated_at,
               {json_time("doc -> 'pushed_at'")} AS pushed_at
        FROM {JSON_OBJECTS})
    SELECT * EXCLUDE (doc)
           REPLACE (coalesce(description, '') AS description, coalesce(language, 'Unknown') AS language)
    FROM typed
    WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL
      AND (repo_full_name IS NULL) = ((doc ->> 'full_name') IS NULL)
      AND (description IS NULL) = ((doc ->> 'description') IS NULL)
      AND (stars IS NULL) = ((doc ->> 'stargazers_count') IS NULL)
      AND (forks IS NULL) = ((doc ->> 'forks_count') IS NULL)
      AND (language IS NULL) = ((doc ->> 'language') IS NULL)
      AND (created_at IS NULL) = ((doc ->> 'created_at') IS NULL)
      AND (updated_at IS NULL) = ((doc ->> 'updated_at') IS NULL)
      AND (pushed_at IS NULL) = ((doc ->> 'pushed_at') IS NULL)
"""

# Each version must be emitted exactly once; any of its candidate rows is acceptable.
VERSION_CANDIDATES = (
    f"SELECT id, updated_at, record_id, name, stargazers_count FROM {VALID_FEED}"
)

_LATEST_RECORDS = f"""(
    FROM {VALID_FEED}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, record_id DESC) = 1)"""

_DEDUPLICATED_VERSIONS = f"""(
    FROM {VALID_FEED} QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY record_id) = 1)"""

STREAM_UPSERT_LATEST = f"""
    SELECT id, updated_at, record_id, org, name, language, stargazers_count, forks_count
    FROM {_LATEST_RECORDS}
"""

STREAM_REPOS_PER_LANGUAGE = language_mart(
    filter_named_repos(_LATEST_RECORDS, "2024-04-01")
)

STREAM_DAILY_ACTIVITY = activity_mart(
    filter_named_repos(_DEDUPLICATED_VERSIONS, "2024-04-01")
)
