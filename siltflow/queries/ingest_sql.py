"""DuckDB SQL that computes the expected results of the queries in ``ingest``."""

from siltflow.queries.common_sql import (
    ACCEPTED_JSON_VALUES,
    FEED,
    INITIAL_CURSOR,
    LISTED_REPOS,
    EMPTY_CURSORS,
    RAW_REPOS,
    SAVED_CURSORS,
    filter_completed_loads,
    select_ingested_records,
)

INGEST_API_PAGES = f"""
    SELECT org, id, updated_at, run_no, name, language, stargazers_count, owner__login,
           license__key, has_discussions, pushed_at, topic_rows
    FROM {select_ingested_records(LISTED_REPOS, EMPTY_CURSORS, "fetch_id, page, pos")}
"""

INGEST_RESUME_MERGE = f"""
    SELECT id, updated_at, name, language, stargazers_count, owner__login, archived, record_id,
           topic_rows
    FROM (SELECT *, (SELECT count(*) FROM raw_repo_topics WHERE _parent_id = r._row_id) AS topic_rows
          FROM {filter_completed_loads(RAW_REPOS)} r
          UNION ALL BY NAME
          SELECT *, owner.login AS owner__login, coalesce(len(topics), 0) AS topic_rows
          FROM {select_ingested_records(FEED, SAVED_CURSORS, "record_id")})
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY updated_at DESC NULLS LAST, record_id DESC NULLS LAST, _load_id DESC, _row_id DESC) = 1
"""

INGEST_RESTART = f"""
    WITH landed AS MATERIALIZED {select_ingested_records(FEED, EMPTY_CURSORS, "record_id")}
    SELECT *,
           (SELECT count(*) FROM landed l WHERE l.org = b.org AND l.run_no = b.run_no) AS rows_landed,
           (SELECT coalesce(max(updated_at), {INITIAL_CURSOR}) FROM landed l
            WHERE l.org = b.org AND l.run_no <= b.run_no) AS cursor_after
    FROM (SELECT org, run_no,
                 if(bool_or(id IS NULL OR updated_at IS NULL), 'rejected', 'loaded') AS status,
                 count(*) AS records
          FROM {FEED} GROUP BY org, run_no) b
"""

INGEST_JSON_FILES = f"""
    WITH located AS MATERIALIZED (
        SELECT kind, keys[-1] IS NULL AS is_element,
               array_to_string(['repos'] || parts[:-2], '__') AS table_name, parts[-1] AS column_name,
               line_id
        FROM (SELECT *, list_transform(
                  string_split(array_to_string(
                      list_transform(words, lambda w: coalesce('__' || w, '/')), ''), '/'),
                  lambda part: if(part = '', 'value', part[3:])) AS parts
              FROM {ACCEPTED_JSON_VALUES})),
    sizes AS (
        SELECT table_name, count(*) AS table_rows FROM located WHERE is_element GROUP BY 1
        UNION ALL
        SELECT 'repos', count(DISTINCT line_id) FROM located)
    SELECT table_name, column_name, table_rows, count(*) AS filled
    FROM located JOIN sizes USING (table_name)
    WHERE kind NOT IN ('object', 'list')
    GROUP BY ALL
"""
