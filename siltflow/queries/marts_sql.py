"""DuckDB SQL that computes the expected results of the queries in ``marts``."""

from siltflow.queries.common_sql import (
    FEED,
    RAW_REPOS,
    activity_mart,
    union_marts,
    current,
    language_mart,
    mean,
    filter_named_repos,
    rounded_ratio,
)

_LAST_WEEK_REPOS = filter_named_repos(RAW_REPOS, "2024-03-24")
_LAST_MONTH_CURRENT_REPOS = filter_named_repos(current(RAW_REPOS), "2024-03-01")

REPOS_PER_LANGUAGE = language_mart(_LAST_WEEK_REPOS)

DAILY_ACTIVITY = activity_mart(_LAST_WEEK_REPOS)

BUILD_MARTS = f"""
    {union_marts(_LAST_WEEK_REPOS)}
    UNION ALL BY NAME
    SELECT 'stars_per_language' AS mart, language AS group_key, count(*) AS row_count,
           coalesce(sum(stargazers_count), 0)::BIGINT AS total
    FROM {_LAST_WEEK_REPOS} GROUP BY language
"""


def _window_counts_sql(relation: str) -> str:
    return f"""
        SELECT count(*) AS window_rows, count(DISTINCT language) AS language_rows,
               count(DISTINCT coalesce(pushed_at::DATE::VARCHAR, 'none')) AS daily_rows
        FROM {relation}"""


MARTS_EMPTY_WINDOW = f"""
    WITH steps AS (
        SELECT 1 AS step, 0 AS window_rows, 0 AS language_rows, 0 AS daily_rows
        UNION ALL SELECT 2, * FROM ({_window_counts_sql(_LAST_WEEK_REPOS)})
        UNION ALL SELECT 3, * FROM ({_window_counts_sql(filter_named_repos(RAW_REPOS, "2024-12-25"))}))
    SELECT step, if(window_rows > 0, 'written', 'skipped') AS status, window_rows,
           coalesce(last_value(nullif(language_rows, 0) IGNORE NULLS) OVER w, 0) AS language_rows,
           coalesce(last_value(nullif(daily_rows, 0) IGNORE NULLS) OVER w, 0) AS daily_rows,
           coalesce(last_value(nullif(window_rows, 0) IGNORE NULLS) OVER w, 0) AS repo_total
    FROM steps WINDOW w AS (ORDER BY step)
"""

DAILY_ACTIVITY_CALENDAR = f"""
    WITH days AS (
        SELECT pushed_at::DATE AS push_date, count(*) AS push_count
        FROM {_LAST_WEEK_REPOS} WHERE pushed_at IS NOT NULL GROUP BY 1)
    SELECT push_date, push_count, {rounded_ratio("pushes", "span", 2)} AS rolling_7d_avg
    FROM (SELECT *, least(7, push_date - (SELECT min(push_date) FROM days) + 1) AS span,
                 (SELECT sum(push_count) FROM days e
                  WHERE e.push_date BETWEEN d.push_date - 6 AND d.push_date) AS pushes
          FROM days d)
"""

DAILY_ACTIVITY_PER_ORG = f"""
    SELECT *, {rounded_ratio("sum(push_count) OVER w", "count(*) OVER w", 2)} AS rolling_7d_avg,
           CASE WHEN count(*) OVER w = 7 THEN rolling_7d_avg END AS rolling_full_avg
    FROM (SELECT owner__login AS org, pushed_at::DATE AS push_date, count(*) AS push_count
          FROM {filter_named_repos(RAW_REPOS, "2024-03-01")} GROUP BY 1, 2)
    WINDOW w AS (PARTITION BY org ORDER BY push_date NULLS FIRST ROWS 6 PRECEDING)
"""

REPOS_PER_ORG_LANGUAGE = f"""
    SELECT owner__login AS org, language, count(*) AS repo_count,
           {mean("stargazers_count", half_even=False)} AS avg_stars,
           {mean("forks_count", half_even=False)} AS avg_forks
    FROM {_LAST_MONTH_CURRENT_REPOS} GROUP BY 1, 2
"""

REPOS_PER_TOPIC = f"""
    SELECT topic, count(*) AS repo_count, coalesce(sum(stars), 0)::BIGINT AS total_stars,
           {mean("stars")} AS avg_stars
    FROM (SELECT DISTINCT id, value AS topic, stargazers_count AS stars
          FROM {_LAST_MONTH_CURRENT_REPOS} r JOIN raw_repo_topics ON _parent_id = r._row_id)
    WHERE topic IS NOT NULL GROUP BY topic
"""


def _stage_counts_sql(mode: str, relation: str) -> str:
    return f"""
        SELECT '{mode}' AS mode,
               unnest(['raw', 'staged', 'lookback', 'repos_per_language', 'daily_activity']) AS stage,
               unnest([(SELECT count(*) FROM {relation}), (SELECT count(name) FROM {relation}),
                       window_rows, language_rows, daily_rows]) AS row_count
        FROM ({_window_counts_sql(filter_named_repos(relation, "2024-03-24"))})"""


STAGE_COUNTS = f"""
    {_stage_counts_sql("append", RAW_REPOS)} UNION ALL {_stage_counts_sql("merge", current(RAW_REPOS))}
"""

APPEND_MERGE_DRIFT = f"""
    SELECT language, coalesce(a.repo_count, 0) AS append_count, coalesce(m.repo_count, 0) AS merge_count,
           append_count - merge_count AS excess,
           a.avg_stars AS append_avg_stars, m.avg_stars AS merge_avg_stars
    FROM ({language_mart(_LAST_WEEK_REPOS)}) a
    FULL JOIN ({language_mart(filter_named_repos(current(RAW_REPOS), "2024-03-24"))}) m USING (language)
"""

LOOKBACK_SWEEP = f"""
    SELECT lookback_days, cutoff, count(id) AS row_count, count(DISTINCT id) AS repo_count,
           count(DISTINCT language) AS language_count
    FROM (SELECT lookback_days, TIMESTAMP '2024-03-31' - to_days(lookback_days) AS cutoff
          FROM (SELECT unnest([-1, 0, 1, 7, 30, 365]) AS lookback_days))
    LEFT JOIN {filter_named_repos(RAW_REPOS)} ON updated_at >= cutoff
    GROUP BY 1, 2
"""

LOOKBACK_ZONED_TIMES = f"""
    SELECT record_id, id, updated_at, pushed_at::DATE AS push_date
    FROM {FEED} WHERE updated_at >= TIMESTAMP '2024-04-01 12:30:00'
"""

# Exact baselines for the two approximate queries.
EXACT_ACTIVE_REPOS = f"""
    SELECT window_end, language, count(*) AS row_count, count(DISTINCT id) AS repos
    FROM (SELECT DATE '2024-02-01' + unnest(range(61))::INTEGER AS window_end)
    JOIN {filter_named_repos(RAW_REPOS)} ON updated_at::DATE BETWEEN window_end - 6 AND window_end
    GROUP BY 1, 2
"""

SORTED_STARS = f"""
    SELECT language, list(stargazers_count ORDER BY stargazers_count) AS stars
    FROM {filter_named_repos(current(RAW_REPOS))} WHERE stargazers_count IS NOT NULL GROUP BY language
"""
