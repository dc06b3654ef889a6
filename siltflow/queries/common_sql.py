"""Shared DuckDB SQL fragments for the expected-result queries.

These queries favor simplicity over scalability so that they serve as an independent check of the
Spark plans.
"""

from __future__ import annotations

INITIAL_CURSOR = "TIMESTAMP '2000-01-01'"
LATEST_FIRST_ORDER = "updated_at DESC NULLS LAST, _load_id DESC, _row_id DESC"

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-][01]\d:[0-5]\d)"
)


def to_utc(timestamp: str) -> str:
    """Convert a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 string as a naive UTC timestamp, or NULL if it is invalid."""
    parsed = to_utc(f"TRY_CAST({text} AS TIMESTAMPTZ)")
    return f"CASE WHEN regexp_full_match({text}, '{_ISO_TIMESTAMP_PATTERN}') THEN {parsed} END"


def json_integer(value: str) -> str:
    """Extract a 64-bit integer from a JSON value, or NULL if it is not one."""
    return f"CASE WHEN json_type({value}) LIKE '%BIGINT' THEN TRY_CAST(({value})::VARCHAR AS BIGINT) END"


def json_text(value: str) -> str:
    """Extract a string from a JSON value, or NULL for any other type."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN ({value}) ->> '$' END"


def json_boolean(value: str) -> str:
    """Extract a boolean from a JSON value, or NULL for any other type."""
    return (
        f"CASE WHEN json_type({value}) = 'BOOLEAN' THEN ({value})::VARCHAR = 'true' END"
    )


def json_time(value: str) -> str:
    """Parse a JSON value as an ISO 8601 timestamp, or NULL if it is invalid."""
    return parse_iso_timestamp(f"(({value}) ->> '$')")


def rounded_ratio(
    numerator: str, denominator: str, digits: int, half_even: bool = True
) -> str:
    """Round ``numerator / denominator`` to ``digits`` decimal places using integer arithmetic."""
    scaled = f"(abs({numerator})::HUGEINT * {10**digits})"
    divisor = f"nullif({denominator}, 0)"
    quotient = f"({scaled} // {divisor})"
    twice_remainder = f"(2 * ({scaled} % {divisor}))"
    round_up_on_tie = f"{quotient} % 2 = 1" if half_even else "true"
    increment = f"({twice_remainder} > {divisor} OR {twice_remainder} = {divisor} AND {round_up_on_tie})::INTEGER"
    return f"(sign({numerator}) * ({quotient} + {increment}))::DOUBLE / {10**digits}"


def mean(value: str, half_even: bool = True) -> str:
    """Build an aggregate expression for the mean, rounded to one decimal place."""
    return rounded_ratio(f"sum({value})", f"count({value})", 1, half_even)


def snake_case(key: str) -> str:
    """Convert a key to snake case."""
    separated = f"regexp_replace({key}, '([a-z0-9])([A-Z])', '\\1_\\2', 'g')"
    return f"lower(regexp_replace({separated}, '[^A-Za-z0-9]+', '_', 'g'))"


def filter_completed_loads(relation: str) -> str:
    """Keep only rows from completed loads."""
    return f"(FROM {relation} WHERE _load_id IN (SELECT load_id FROM load_log WHERE status = 0))"


def current(relation: str) -> str:
    """Select the latest row for each id."""
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_FIRST_ORDER}) = 1)"


def filter_named_repos(relation: str, since: str | None = None) -> str:
    """Keep rows with a name, optionally updated on or after ``since``, defaulting language to 'Unknown'."""
    since_filter = f"AND updated_at >= TIMESTAMP '{since}'" if since else ""
    return f"""(
        SELECT * REPLACE (coalesce(language, 'Unknown') AS language)
        FROM {relation} WHERE name IS NOT NULL {since_filter})"""


def language_mart(relation: str) -> str:
    """Build the language mart from the output of ``filter_named_repos``."""
    return f"""
        SELECT language, count(*) AS repo_count,
               {mean("stargazers_count")} AS avg_stars, {mean("forks_count")} AS avg_forks
        FROM {relation} GROUP BY language"""


def activity_mart(relation: str) -> str:
    """Build the activity mart from the output of ``filter_named_repos``."""
    return f"""
        SELECT *, {rounded_ratio("sum(push_count) OVER w", "count(*) OVER w", 2)} AS rolling_7d_avg
        FROM (SELECT pushed_at::DATE AS push_date, count(*) AS push_count FROM {relation} GROUP BY 1)
        WINDOW w AS (ORDER BY push_date NULLS FIRST ROWS 6 PRECEDING)"""


def union_marts(relation: str) -> str:
    """Union the language and activity marts built from the output of ``filter_named_repos``."""
    return f"""
        SELECT 'repos_per_language' AS mart, language AS group_key, repo_count AS row_count,
               avg_stars, avg_forks
        FROM ({language_mart(relation)})
        UNION ALL BY NAME
        SELECT 'daily_activity' AS mart, coalesce(push_date::VARCHAR, 'none') AS group_key,
               push_count AS row_count, rolling_7d_avg
        FROM ({activity_mart(relation)})"""


def select_ingested_records(records: str, cursors: str, dedup_order: str) -> str:
    """Select the records that an ingest loads when it starts from ``cursors``."""
    return f"""(
        WITH accepted AS MATERIALIZED (
            FROM {records}
            QUALIFY bool_and(id IS NOT NULL AND updated_at IS NOT NULL) OVER (PARTITION BY org, run_no))
        SELECT r.* FROM accepted r LEFT JOIN {cursors} c USING (org)
        WHERE r.updated_at >= coalesce(c.cursor_value, {INITIAL_CURSOR})
          AND NOT coalesce(r.updated_at = c.cursor_value AND list_contains(c.seen_ids, r.id), false)
          AND NOT EXISTS (
              FROM accepted e WHERE e.org = r.org AND e.run_no < r.run_no
              AND (e.updated_at > r.updated_at OR e.updated_at = r.updated_at AND e.id = r.id))
        QUALIFY row_number() OVER (PARTITION BY org, id, updated_at ORDER BY {dedup_order}) = 1)"""


RAW_REPOS = f"""(
    SELECT * REPLACE ({to_utc("created_at")} AS created_at, {to_utc("updated_at")} AS updated_at,
                      {to_utc("pushed_at")} AS pushed_at)
    FROM raw_repos)"""

FEED = f"""(
    SELECT DISTINCT ON (record_id) * REPLACE (
        {parse_iso_timestamp("created_at")} AS created_at, {parse_iso_timestamp("updated_at")} AS updated_at,
        {parse_iso_timestamp("pushed_at")} AS pushed_at)
    FROM repo_feed)"""

VALID_FEED = f"(FROM {FEED} WHERE id IS NOT NULL AND updated_at IS NOT NULL)"

SAVED_CURSORS = f"""(
    SELECT org, {to_utc("cursor_value")} AS cursor_value, coalesce(seen_ids, []) AS seen_ids
    FROM cursor_state WHERE cursor_value IS NOT NULL)"""

EMPTY_CURSORS = "(SELECT '' AS org, NULL::TIMESTAMP AS cursor_value, []::BIGINT[] AS seen_ids LIMIT 0)"

PAGES = """(
    SELECT DISTINCT ON (fetch_id, page) *,
           CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
                THEN json_extract(TRY_CAST(body AS JSON), '$[*]') END AS items
    FROM api_pages)"""

COMPLETE_FETCHES = f"""(
    WITH good AS MATERIALIZED (FROM {PAGES} WHERE http_status = 200 AND items IS NOT NULL)
    FROM (SELECT fetch_id, org, run_no, min(page) AS last_page FROM good WHERE len(items) = 0
          GROUP BY ALL) f
    WHERE last_page = (SELECT count(*) FROM good g WHERE g.fetch_id = f.fetch_id AND page <= last_page))"""

PAGE_RECORDS = f"""(
    SELECT fetch_id, page, (generate_subscripts(items, 1) - 1)::INTEGER AS pos, org, run_no,
           unnest(items) AS doc
    FROM {PAGES} JOIN {COMPLETE_FETCHES} USING (fetch_id, org, run_no) WHERE page < last_page)"""

LISTED_REPOS = f"""(
    SELECT fetch_id, page, pos, org, run_no,
           {json_integer("doc -> 'id'")} AS id,
           {json_time("doc -> 'updated_at'")} AS updated_at,
           {json_time("doc -> 'pushed_at'")} AS pushed_at,
           {json_text("doc -> 'name'")} AS name,
           {json_text("doc -> 'language'")} AS language,
           {json_integer("doc -> 'stargazers_count'")} AS stargazers_count,
           {json_integer("doc -> 'forks_count'")} AS forks_count,
           {json_text("doc -> '$.owner.login'")} AS owner__login,
           {json_text("doc -> '$.license.key'")} AS license__key,
           {json_boolean("doc -> 'has_discussions'")} AS has_discussions,
           coalesce(json_array_length(doc -> 'topics'), 0)::BIGINT AS topic_rows
    FROM {PAGE_RECORDS})"""

LISTED_ISSUES = f"""(
    SELECT fetch_id, page, pos, org, run_no,
           {json_integer("doc -> 'id'")} AS id,
           {json_time("doc -> 'updated_at'")} AS updated_at,
           {json_integer("doc -> 'repo_id'")} AS repo_id,
           {json_text("doc -> 'title'")} AS title,
           {json_text("doc -> 'state'")} AS state,
           {json_integer("doc -> 'comments'")} AS comments,
           coalesce(json_array_length(doc -> 'labels'), 0)::BIGINT AS label_rows
    FROM {PAGE_RECORDS.replace("api_pages", "issue_pages")})"""

PARSED_LINES = """(
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
                   THEN TRY_CAST(body AS JSON) END AS doc
    FROM repo_json)"""

JSON_OBJECTS = f"(FROM {PARSED_LINES} WHERE doc IS NOT NULL)"

# Flatten each JSON object line into one row per value with its key path; a null key marks an array element.
JSON_VALUES = f"""(
    WITH RECURSIVE walk(line_id, run_no, keys, place, value) AS (
        SELECT line_id, run_no, []::VARCHAR[], []::BIGINT[], doc FROM {JSON_OBJECTS}
        UNION ALL
        SELECT line_id, run_no, list_append(keys, json_keys(value)[i]), list_append(place, i), inside[i]
        FROM (SELECT *, generate_subscripts(inside, 1) AS i
              FROM (SELECT *, json_extract(value, '$.*') || json_extract(value, '$[*]') AS inside
                    FROM walk)))
    SELECT *, list_transform(keys, lambda k: {snake_case("k")}) AS words,
           list_count(keys) = len(keys) AS outside_lists,
           CASE json_type(value)
               WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'list'
               WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'bool'
               ELSE if({json_integer("value")} IS NULL, 'double', 'bigint') END AS kind,
           {json_time("value")} AS instant
    FROM walk WHERE len(keys) > 0)"""

# Values from lines that have an integer id and no duplicate snake-cased keys within any object.
ACCEPTED_JSON_VALUES = f"""(
    WITH v AS MATERIALIZED {JSON_VALUES}
    FROM v
    WHERE line_id IN (SELECT line_id FROM v WHERE keys = ['id'] AND kind = 'bigint')
      AND line_id NOT IN (
          SELECT line_id FROM v WHERE words[-1] IS NOT NULL
          GROUP BY line_id, place[:-2], words[-1] HAVING count(*) > 1))"""
