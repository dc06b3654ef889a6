"""DuckDB SQL that computes the expected results of the queries in ``upkeep``."""

from siltflow.queries.common_sql import (
    RAW_REPOS,
    union_marts,
    filter_completed_loads,
    current,
    filter_named_repos,
    to_utc,
)

LAND_RAW_LOADS = f"""
    SELECT _load_id, count(*) AS row_count, count(DISTINCT id) AS repo_count,
           max(updated_at) AS max_updated_at
    FROM {RAW_REPOS} GROUP BY _load_id
"""

# Omits file and byte counts, which depend on the storage layout.
LAYER_ROWS = f"""
    SELECT 'raw' AS layer,
           (SELECT count(*) FROM raw_repos) + (SELECT count(*) FROM raw_repo_topics) AS row_count
    UNION ALL SELECT 'staging', count(name) FROM raw_repos
    UNION ALL SELECT 'marts', count(*) FROM ({union_marts(filter_named_repos(RAW_REPOS, "2024-03-24"))})
    UNION ALL SELECT 'archive', 0
"""

COMPACT_RAW = f"""
    SELECT id, _row_id, _load_id, updated_at,
           (SELECT count(*) FROM raw_repo_topics WHERE _parent_id = kept._row_id) AS topic_rows,
           (SELECT count(*) FROM raw_repos r WHERE r.id = kept.id AND r._row_id <> kept._row_id)
               AS rows_removed
    FROM {current(filter_completed_loads(RAW_REPOS))} kept
"""

LOAD_AUDIT = f"""
    SELECT load_id,
           CASE WHEN completed_at IS NOT NULL THEN 'completed' WHEN log_rows > 0 THEN 'failed'
                ELSE 'unlogged' END AS outcome,
           completed_at, coalesce(log_rows, 0) AS log_rows,
           (SELECT count(*) FROM raw_repos WHERE _load_id = l.load_id) AS repo_rows,
           (SELECT count(*) FROM raw_repos r JOIN raw_repo_topics ON _parent_id = r._row_id
            WHERE _load_id = l.load_id) AS topic_rows,
           (SELECT count(*) FROM raw_issues WHERE _load_id = l.load_id) AS issue_rows
    FROM (SELECT load_id FROM load_log UNION SELECT _load_id FROM raw_repos
          UNION SELECT _load_id FROM raw_issues) l
    LEFT JOIN (SELECT load_id, count(*) AS log_rows,
                      {to_utc("min(inserted_at) FILTER (status = 0)")} AS completed_at
               FROM load_log GROUP BY load_id) USING (load_id)
"""

KEY_VIOLATIONS = """
    WITH landed AS (
        SELECT 'raw_repos' AS table_name, _load_id, id FROM raw_repos
        UNION ALL SELECT 'raw_issues', _load_id, id FROM raw_issues)
    SELECT 'repo_feed' AS table_name, 'null_id' AS rule, org AS key_value, count(*) AS row_count
    FROM repo_feed WHERE id IS NULL GROUP BY org
    UNION ALL
    SELECT 'repo_feed', 'null_cursor', org, count(*) FROM repo_feed WHERE updated_at IS NULL GROUP BY org
    UNION ALL
    SELECT table_name, 'repeated_id', id::VARCHAR, count(*)
    FROM landed GROUP BY table_name, id HAVING count(*) > 1
    UNION ALL
    SELECT table_name, 'repeated_id_in_load', _load_id || '/' || id, count(*)
    FROM landed GROUP BY table_name, _load_id, id HAVING count(*) > 1
"""

CHILD_INTEGRITY = """
    FROM (SELECT _parent_id, _parent_id NOT IN (SELECT _row_id FROM raw_repos) AS orphan,
                 len(positions) AS child_rows,
                 len(positions) - len(list_distinct(positions)) AS repeated_positions,
                 len(list_filter(range(list_max(positions) + 1),
                                 lambda i: NOT list_contains(positions, i))) AS missing_positions
          FROM (SELECT _parent_id, list(_list_idx) AS positions FROM raw_repo_topics GROUP BY 1))
    WHERE orphan OR repeated_positions > 0 OR missing_positions > 0
"""

RAW_COLUMN_PROFILE = """
    SELECT *, bool_or(null_count < row_count) OVER (PARTITION BY column_name ORDER BY _load_id)
                  AS seen_so_far
    FROM (SELECT _load_id, column_name, count(*) AS row_count, count(*) FILTER (is_null) AS null_count
          FROM (UNPIVOT (SELECT _load_id, COLUMNS(* EXCLUDE (_row_id, _load_id)) IS NULL FROM raw_repos)
                ON COLUMNS(* EXCLUDE (_load_id)) INTO NAME column_name VALUE is_null)
          GROUP BY 1, 2)
"""
