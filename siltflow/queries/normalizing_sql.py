"""DuckDB SQL that computes the expected results of the queries in ``normalizing``."""

from siltflow.queries.common_sql import (
    FEED,
    PARSED_LINES,
    JSON_OBJECTS,
    JSON_VALUES,
    json_boolean,
    json_integer,
    json_text,
    json_time,
)

PARSE_RECORDS = f"""
    SELECT line_id, doc IS NOT NULL AS parsed,
           {json_integer("doc -> 'id'")} AS id,
           {json_text("doc -> 'name'")} AS name,
           {json_text("doc -> 'description'")} AS description,
           {json_boolean("doc -> 'private'")} AS private,
           {json_integer("doc -> 'stargazers_count'")} AS stargazers_count,
           {json_time("doc -> 'updated_at'")} AS updated_at,
           {json_integer("doc -> '$.owner.id'")} AS owner_id,
           {json_text("doc -> '$.license.key'")} AS license_key,
           CASE WHEN json_type(doc -> 'topics') = 'ARRAY'
                THEN json_array_length(doc -> 'topics')::INTEGER END AS topic_count
    FROM {PARSED_LINES}
"""

INFER_RECORD_SCHEMA = f"""
    SELECT array_to_string(list_transform(keys, lambda k: coalesce('.' || k, '[]')), '')[2:] AS path,
           CASE WHEN count(DISTINCT kind) <= 1 THEN max(kind)
                WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'mixed' END AS data_type,
           count(kind) AS value_count, count(*) - count(kind) AS null_count
    FROM {JSON_VALUES} GROUP BY 1
"""

DETECT_TIMESTAMPS = f"""
    SELECT array_to_string(keys, '.') AS path, count(kind) AS value_count, count(instant) AS time_count,
           count(kind) = count(instant) AS is_timestamp, min(instant) AS min_time, max(instant) AS max_time
    FROM {JSON_VALUES} WHERE outside_lists GROUP BY 1 HAVING bool_or(kind = 'text')
"""

SNAKE_CASE_NAMES = f"""
    SELECT *, count(*) OVER (PARTITION BY column_name) > 1 AS collides
    FROM (SELECT array_to_string(keys, '.') AS source_path, array_to_string(words, '__') AS column_name,
                 count(DISTINCT line_id) AS record_count
          FROM {JSON_VALUES} WHERE outside_lists AND kind IS DISTINCT FROM 'object' GROUP BY 1, 2)
"""

SCHEMA_EVOLUTION = f"""
    WITH per_run AS (
        SELECT array_to_string(words, '__') AS column_name, run_no,
               CASE WHEN bool_and(kind = 'bool') THEN 'bool'
                    WHEN bool_and(kind = 'bigint') THEN 'bigint'
                    WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
                    WHEN count(instant) = count(*) THEN 'timestamp' ELSE 'text' END AS data_type
        FROM {JSON_VALUES} WHERE outside_lists AND kind NOT IN ('object', 'list') GROUP BY 1, 2),
    typed AS MATERIALIZED (
        SELECT column_name, arg_min(data_type, run_no) AS data_type, min(run_no) AS first_run
        FROM per_run
        WHERE column_name NOT IN (SELECT column_name FROM raw_schema WHERE data_type IS NOT NULL)
        GROUP BY 1)
    SELECT column_name, data_type,
           (dense_rank() OVER (ORDER BY first_run)
            + (SELECT coalesce(max(since_version), 0) FROM raw_schema))::INTEGER AS since_version,
           first_run
    FROM typed
    UNION ALL
    SELECT column_name, data_type, since_version, NULL FROM raw_schema ANTI JOIN typed USING (column_name)
"""

_FIELD_READERS = {
    "id": json_integer,
    "name": json_text,
    "private": json_boolean,
    "stargazers_count": json_integer,
    "forks_count": json_integer,
    "created_at": json_time,
}
_CONFORMED_COLUMNS = ",".join(
    f"""
    {reader(f"doc -> '{field}'")} AS {field},
    CASE WHEN {field} IS NULL THEN doc ->> '{field}' END AS {field}__text"""
    for field, reader in _FIELD_READERS.items()
)
CONFORM_TYPE_CLASHES = f"SELECT line_id, {_CONFORMED_COLUMNS} FROM {JSON_OBJECTS}"

STRICT_CAST_FAILURES = f"""
    WITH fields AS (
        SELECT line_id, doc, unnest(['id', 'stargazers_count', 'forks_count',
                                     'created_at', 'updated_at', 'pushed_at']) AS field
        FROM {JSON_OBJECTS} WHERE (doc ->> 'name') IS NOT NULL),
    texts AS (SELECT *, doc ->> field AS raw_value FROM fields)
    SELECT line_id, field,
           CASE WHEN field LIKE '%ed_at' THEN if({json_time("doc -> field")} IS NULL, 'not_time', NULL)
                WHEN NOT regexp_full_match(raw_value, '-?[0-9]+') THEN 'not_integer'
                WHEN TRY_CAST(raw_value AS BIGINT) IS NULL THEN 'overflow'
                WHEN field <> 'id' AND TRY_CAST(raw_value AS INTEGER) IS NULL THEN 'overflow'
           END AS reason,
           raw_value
    FROM texts WHERE raw_value IS NOT NULL AND reason IS NOT NULL
"""

FLATTEN_OBJECTS = f"""
    SELECT * EXCLUDE (fetched_at, owner, license, permissions, topics),
           owner.login AS owner__login, owner.id AS owner__id, owner.site_admin AS owner__site_admin,
           license.key AS license__key, license.name AS license__name,
           license.spdx_id AS license__spdx_id, permissions.admin AS permissions__admin,
           permissions.push AS permissions__push, permissions.pull AS permissions__pull
    FROM {FEED}
"""

# This query and the next omit the lineage IDs, whose format is an implementation detail.
TOPIC_ROWS = f"""
    SELECT record_id, generate_subscripts(topics, 1) - 1 AS _list_idx, id, unnest(topics) AS value
    FROM {FEED}
"""

RULESET_AND_BRANCH_ROWS = f"""
    WITH rulesets AS MATERIALIZED (
        SELECT line_id, (generate_subscripts(items, 1) - 1)::VARCHAR AS position, unnest(items) AS item
        FROM (SELECT line_id, json_extract(doc, '$.rulesets[*]') AS items FROM {JSON_OBJECTS})),
    branches AS (
        SELECT line_id, position || '.' || (generate_subscripts(items, 1) - 1) AS position,
               unnest(items) AS item
        FROM (SELECT line_id, position, json_extract(item, '$.branches[*]') AS items FROM rulesets))
    SELECT 'repos__rulesets' AS table_name, line_id, position,
           {json_text("item -> 'name'")} AS name, {json_boolean("item -> 'enforced'")} AS enforced,
           NULL::VARCHAR AS value
    FROM rulesets
    UNION ALL
    SELECT 'repos__rulesets__branches', line_id, position, NULL, NULL, {json_text("item")}
    FROM branches
"""

REBUILD_NESTED_RECORDS = """
    WITH lists AS (
        SELECT _parent_id AS _row_id, list(value ORDER BY _list_idx) AS topics
        FROM (FROM raw_repo_topics
              QUALIFY row_number() OVER (PARTITION BY _parent_id, _list_idx ORDER BY _row_id) = 1)
        GROUP BY 1)
    SELECT _row_id, id, name,
           CASE WHEN owner__login IS NOT NULL OR owner__id IS NOT NULL OR owner__site_admin IS NOT NULL
                THEN {login: owner__login, id: owner__id, site_admin: owner__site_admin} END AS owner,
           CASE WHEN coalesce(license__key, license__name, license__spdx_id) IS NOT NULL
                THEN {key: license__key, name: license__name, spdx_id: license__spdx_id} END AS license,
           coalesce(topics, []) AS topics
    FROM raw_repos LEFT JOIN lists USING (_row_id)
"""
