"""DuckDB SQL that computes the expected results of the queries in ``history``."""

from siltflow.queries.common_sql import (
    LATEST_FIRST_ORDER,
    RAW_REPOS,
    filter_completed_loads,
    mean,
    filter_named_repos,
    to_utc,
)

RAW_SNAPSHOT_AS_OF = f"""
    SELECT id, _row_id, _load_id, updated_at, name, language, stargazers_count,
           count(*) OVER (PARTITION BY id) AS visible_rows
    FROM {RAW_REPOS}
    WHERE _load_id IN (SELECT load_id FROM load_log
                       WHERE status = 0 AND {to_utc("inserted_at")} <= TIMESTAMP '2024-03-13 03:30:00')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_FIRST_ORDER}) = 1
"""

LOAD_CHANGE_SUMMARY = f"""
    WITH per_load AS MATERIALIZED (
        SELECT _load_id, id, count(*) AS copies, coalesce(max(updated_at), '-infinity') AS newest
        FROM {filter_completed_loads(RAW_REPOS)} GROUP BY 1, 2)
    SELECT _load_id, sum(copies)::BIGINT AS row_count,
           count(*) FILTER (known IS NULL) AS new_repos,
           count(*) FILTER (newest > known) AS changed_repos,
           count(*) FILTER (newest = known) AS unchanged_repos,
           count(*) FILTER (newest < known) AS stale_repos,
           sum(copies - 1)::BIGINT AS repeated_rows
    FROM (SELECT *, (SELECT max(newest) FROM per_load e WHERE e.id = l.id AND e._load_id < l._load_id)
                        AS known
          FROM per_load l)
    GROUP BY _load_id
"""

REPO_VERSION_HISTORY = f"""
    WITH versions AS (
        FROM {filter_completed_loads(RAW_REPOS)} WHERE updated_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY {LATEST_FIRST_ORDER}) = 1),
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at)
                  - row_number() OVER (PARTITION BY id, full_name, language, archived ORDER BY updated_at)
                  AS stretch
        FROM versions)
    SELECT id, min(updated_at) AS valid_from,
           lead(min(updated_at)) OVER (PARTITION BY id ORDER BY min(updated_at)) AS valid_to,
           full_name, language, archived, count(*) AS versions
    FROM numbered GROUP BY id, full_name, language, archived, stretch
"""

_CURRENT_AFTER_EACH_LOAD = f"""(
    FROM (SELECT DISTINCT _load_id AS after_load FROM {filter_completed_loads("raw_repos")})
    JOIN {filter_completed_loads(RAW_REPOS)} ON _load_id <= after_load
    QUALIFY row_number() OVER (PARTITION BY after_load, id ORDER BY {LATEST_FIRST_ORDER}) = 1)"""

INCREMENTAL_LANGUAGE_MART = f"""
    SELECT after_load AS _load_id, language, count(*) AS repo_count,
           coalesce(sum(stargazers_count), 0)::BIGINT AS total_stars
    FROM {filter_named_repos(_CURRENT_AFTER_EACH_LOAD)} GROUP BY after_load, language
"""

_CURRENT_ON_EACH_DAY = f"""(
    FROM (SELECT DISTINCT as_of_date, load_id AS _load_id
          FROM (SELECT DATE '2024-02-02' + unnest(range(61))::INTEGER AS as_of_date)
          JOIN load_log ON status = 0 AND {to_utc("inserted_at")} <= as_of_date)
    JOIN {RAW_REPOS} USING (_load_id)
    QUALIFY row_number() OVER (PARTITION BY as_of_date, id ORDER BY {LATEST_FIRST_ORDER}) = 1)"""

MARTS_BACKFILL = f"""
    SELECT as_of_date, language, count(*) AS repo_count,
           {mean("stargazers_count")} AS avg_stars, {mean("forks_count")} AS avg_forks
    FROM {filter_named_repos(_CURRENT_ON_EACH_DAY)} WHERE updated_at >= as_of_date - 7 GROUP BY 1, 2
"""

REPO_IDENTITY_GROUPS = """
    WITH RECURSIVE names AS MATERIALIZED (SELECT DISTINCT id, full_name FROM raw_repos),
    reach(id, other) AS (
        SELECT DISTINCT id, id FROM names
        UNION
        SELECT reach.id, b.id
        FROM reach JOIN names a ON a.id = reach.other JOIN names b ON b.full_name = a.full_name)
    SELECT id, min(other) AS group_id, count(*) AS group_size,
           (SELECT count(full_name) FROM names WHERE names.id = reach.id) AS name_count
    FROM reach GROUP BY id
"""
