"""DuckDB SQL that computes the expected results of the queries in ``paging``."""

from siltflow.queries.common_sql import (
    COMPLETE_FETCHES,
    INITIAL_CURSOR,
    LISTED_REPOS,
    PAGE_RECORDS,
    PAGES,
    SAVED_CURSORS,
    json_integer,
    json_text,
    to_utc,
)

# Omits the record's JSON text, since equivalent JSON can be serialized in different ways.
PAGE_RECORD_FIELDS = f"""
    SELECT fetch_id, page, pos, org, run_no, {json_integer("doc -> 'id'")} AS id,
           {json_text("doc -> 'name'")} AS name, {json_text("doc -> 'updated_at'")} AS updated_at
    FROM {PAGE_RECORDS}
"""

FETCH_OUTCOMES = f"""
    WITH expected AS (
        SELECT fetch_id, org, run_no, unnest(range(1, count(*) + 2))::INTEGER AS page
        FROM api_pages GROUP BY fetch_id, org, run_no),
    marked AS (
        SELECT fetch_id, org, run_no, page, http_status,
               CASE WHEN fetched_at IS NULL THEN 'missing_page'
                    WHEN http_status IS NULL THEN 'timeout'
                    WHEN http_status <> 200 THEN 'http_error'
                    WHEN items IS NULL THEN 'bad_body'
                    WHEN len(items) = 0 THEN 'complete' END AS outcome,
               coalesce(sum(len(items)) OVER earlier, 0)::BIGINT AS records
        FROM expected LEFT JOIN {PAGES} USING (fetch_id, org, run_no, page)
        WINDOW earlier AS (
            PARTITION BY fetch_id ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT fetch_id, org, run_no, outcome, page AS stop_page, http_status, records
    FROM marked WHERE outcome IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY page) = 1
"""

PAGING_EARLY_STOP = f"""
    WITH wanted AS (
        SELECT fetch_id, page, count(*) AS wanted
        FROM {LISTED_REPOS} LEFT JOIN {SAVED_CURSORS} USING (org)
        WHERE updated_at IS NULL OR updated_at >= coalesce(cursor_value, {INITIAL_CURSOR})
        GROUP BY ALL),
    requests AS (
        SELECT *, min(page) FILTER (wanted IS NULL) OVER (PARTITION BY fetch_id) AS needed
        FROM (SELECT *, unnest(range(1, last_page + 1)) AS page FROM {COMPLETE_FETCHES})
        LEFT JOIN wanted USING (fetch_id, page))
    SELECT fetch_id, org, run_no, last_page AS requests_full, needed::INTEGER AS requests_needed,
           coalesce(sum(wanted) FILTER (page < needed), 0)::BIGINT AS wanted_read,
           coalesce(sum(wanted) FILTER (page > needed), 0)::BIGINT AS wanted_missed
    FROM requests GROUP BY fetch_id, org, run_no, last_page, needed
"""

VANISHED_REPOS = f"""
    SELECT org, id, max(run_no) AS last_seen_run, checked_run
    FROM {LISTED_REPOS}
    JOIN (SELECT org, max(run_no) AS checked_run FROM {COMPLETE_FETCHES} GROUP BY org) USING (org)
    WHERE id IS NOT NULL
    GROUP BY org, id, checked_run HAVING NOT bool_or(run_no = checked_run)
"""

API_REQUEST_BUDGET = f"""
    SELECT date_trunc('hour', {to_utc("fetched_at")}) AS hour, count(*) AS requests,
           count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_requests,
           greatest(count(*) - 5000, 0) AS over_budget
    FROM {PAGES} GROUP BY 1
"""
