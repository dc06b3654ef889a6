"""DuckDB SQL that computes the expected results of the queries in ``incremental``."""

from siltflow.queries.common_sql import (
    FEED,
    INITIAL_CURSOR,
    RAW_REPOS,
    SAVED_CURSORS,
    VALID_FEED,
    filter_completed_loads,
    current,
)

CURSOR_FILTER = f"""
    SELECT record_id, org, id, updated_at, coalesce(cursor_value, {INITIAL_CURSOR}) AS cursor_value
    FROM {FEED} LEFT JOIN {SAVED_CURSORS} USING (org)
    WHERE updated_at >= coalesce(cursor_value, {INITIAL_CURSOR})
"""

BOUNDARY_DEDUP = f"""
    SELECT org, id, updated_at, min(record_id) AS record_id, count(*) AS copies,
           bool_and(updated_at = resume_at) AS on_cursor
    FROM (SELECT *, coalesce(cursor_value, {INITIAL_CURSOR}) AS resume_at
          FROM {VALID_FEED} LEFT JOIN {SAVED_CURSORS} USING (org))
    WHERE updated_at > resume_at
       OR updated_at = resume_at AND NOT coalesce(list_contains(seen_ids, id), false)
    GROUP BY org, id, updated_at
"""

CURSOR_ADVANCE = f"""
    WITH records AS MATERIALIZED {VALID_FEED},
    orgs AS (
        SELECT org, coalesce(cursor_value, {INITIAL_CURSOR}) AS old, coalesce(seen_ids, []) AS old_ids,
               greatest(old, (SELECT max(updated_at) FROM records r WHERE r.org = o.org)) AS reached
        FROM (SELECT org FROM repo_feed UNION SELECT org FROM cursor_state) o
        LEFT JOIN {SAVED_CURSORS} USING (org))
    SELECT org, reached AS cursor_value,
           list_sort(list_distinct(list_concat(
               if(reached = old, old_ids, []),
               (SELECT coalesce(list(id), []) FROM records r
                WHERE r.org = orgs.org AND updated_at = reached)))) AS seen_ids,
           reached > old AS moved
    FROM orgs
"""

CURSOR_RECONCILE = f"""
    SELECT org,
           CASE WHEN cursor_value IS NULL THEN 'no_cursor' WHEN landed_max IS NULL THEN 'no_data'
                WHEN cursor_value > landed_max THEN 'ahead' ELSE 'behind' END AS verdict,
           cursor_value AS saved_cursor, landed_max
    FROM {SAVED_CURSORS}
    FULL JOIN (SELECT owner__login AS org, max(updated_at) AS landed_max
               FROM {filter_completed_loads(RAW_REPOS)} WHERE owner__login IS NOT NULL GROUP BY 1) USING (org)
    WHERE cursor_value IS DISTINCT FROM landed_max
"""

CURSOR_REPAIR = f"""
    SELECT owner__login AS org, updated_at AS cursor_value, list_sort(list(DISTINCT id)) AS seen_ids
    FROM (FROM {filter_completed_loads(RAW_REPOS)} WHERE owner__login IS NOT NULL
          QUALIFY updated_at = max(updated_at) OVER (PARTITION BY owner__login))
    GROUP BY 1, 2
"""

LATE_VERSIONS_MISSED = f"""
    SELECT DISTINCT org, id, updated_at, landed_at,
           (epoch_us(cursor_value) - epoch_us(updated_at)) // 1000000 AS lag_seconds
    FROM {VALID_FEED} JOIN {SAVED_CURSORS} USING (org)
    LEFT JOIN (SELECT id, max(updated_at) AS landed_at FROM {filter_completed_loads(RAW_REPOS)} GROUP BY id)
        USING (id)
    WHERE updated_at < cursor_value AND (landed_at IS NULL OR landed_at < updated_at)
"""

_UPSERT_WINNERS = f"""(
    SELECT *, bool_or(_row_id IS NOT NULL) OVER (PARTITION BY id) AS was_stored
    FROM (FROM {current(RAW_REPOS)}
          UNION ALL BY NAME
          SELECT *, owner.login AS owner__login, license.key AS license__key FROM {VALID_FEED})
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC NULLS LAST, record_id DESC NULLS LAST) = 1)"""

UPSERT_REPOS = f"""
    SELECT id,
           CASE WHEN record_id IS NULL THEN 'kept' WHEN was_stored THEN 'replaced'
                ELSE 'inserted' END AS action,
           updated_at, name, language, stargazers_count, forks_count, owner__login, license__key,
           mirror_url, archived
    FROM {_UPSERT_WINNERS}
"""

UPSERT_TOPICS = f"""
    WITH winners AS MATERIALIZED {_UPSERT_WINNERS}
    SELECT id, _list_idx, value, 'kept' AS origin
    FROM winners JOIN raw_repo_topics t ON t._parent_id = winners._row_id
    UNION ALL
    SELECT id, generate_subscripts(topics, 1) - 1, unnest(topics), 'new' FROM winners
"""
