"""DuckDB SQL that computes the expected results of the queries in ``staging``."""

from siltflow.queries.common_sql import (
    RAW_REPOS,
    filter_completed_loads,
    current,
    filter_named_repos,
)

_STAGED_COLUMNS = """
    id AS repo_id, name AS repo_name, full_name AS repo_full_name,
    coalesce(description, '') AS description, stargazers_count::INTEGER AS stars,
    forks_count::INTEGER AS forks, language, created_at, updated_at, pushed_at"""

_MERGED = filter_named_repos(current(filter_completed_loads(RAW_REPOS)))
_MERGED_EARLIER = filter_named_repos(
    current(filter_completed_loads(f"(FROM {RAW_REPOS} WHERE _load_id < '1711324800')"))
)

STG_REPOS = f"SELECT {_STAGED_COLUMNS} FROM {filter_named_repos(RAW_REPOS)}"

STG_REPOS_MERGED = f"SELECT {_STAGED_COLUMNS} FROM {_MERGED}"

INCREMENTAL_STAGING = f"""
    SELECT id AS repo_id,
           CASE WHEN o._row_id IS NULL THEN 'insert' WHEN n._row_id IS NULL THEN 'delete'
                ELSE 'update' END AS action,
           n.name AS repo_name, n.language, n.stargazers_count::INTEGER AS stars, n.updated_at
    FROM {_MERGED_EARLIER} o FULL JOIN {_MERGED} n USING (id)
    WHERE o._row_id IS DISTINCT FROM n._row_id
"""
