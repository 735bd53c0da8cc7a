"""SQL equivalents of the queries in ``reports``."""

from leadline.plans.common_sql import (
    LEAD_DAYS,
    days_between,
    in_storable_range,
    integer_mean,
)

RELEASED_COMMITS = "SELECT * FROM commits WHERE release_timestamp IS NOT NULL"

COMMIT_LEAD_TIME = f"SELECT *, {LEAD_DAYS} AS lead_days FROM commits WHERE release_timestamp IS NOT NULL"

BRANCH_TIP_STATUS = """
SELECT repo_name, snapshot_id, branch_name, commit_hash, commit_timestamp, release_timestamp,
    release_timestamp IS NOT NULL AS tip_released
FROM branches JOIN commits USING (repo_name, commit_hash)
"""

ACTIVE_BRANCH_COUNT = f"""
SELECT repo_name, snapshot_id, count(*) FILTER (tip_released) AS active_branch_count
FROM snapshots LEFT JOIN ({BRANCH_TIP_STATUS}) USING (repo_name, snapshot_id) GROUP BY 1, 2
"""

INACTIVE_BRANCH_COUNT = f"""
SELECT repo_name, snapshot_id, count(*) FILTER (NOT tip_released) AS inactive_branch_count
FROM snapshots LEFT JOIN ({BRANCH_TIP_STATUS}) USING (repo_name, snapshot_id) GROUP BY 1, 2
"""

UNRELEASED_COMMIT_COUNT = """
SELECT repo_name, count(commit_hash) FILTER (release_timestamp IS NULL) AS unreleased_commit_count
FROM repos LEFT JOIN commits USING (repo_name) GROUP BY 1
"""

LEAD_TIME_BY_MONTH = f"""
SELECT repo_name, month(release_timestamp)::INT AS month, count(*) AS commit_count,
    {integer_mean(LEAD_DAYS)} AS average_lead_time
FROM ({RELEASED_COMMITS}) GROUP BY 1, 2
"""


def _month_spine_query(repos: str, last_month: str) -> str:
    return f"""(
        SELECT repo_name,
            unnest(generate_series(DATE '2024-06-01', DATE '{last_month}', INTERVAL 1 MONTH))::DATE AS month_start
        FROM (SELECT DISTINCT repo_name FROM {repos}))"""


MONTH_SPINE = f"SELECT *, strftime(month_start, '%B %Y') AS month_label FROM {_month_spine_query('repos', '2025-07-01')}"

_TRAILING_YEAR = f"""
FROM ({MONTH_SPINE}) m
LEFT JOIN commits c ON c.repo_name = m.repo_name AND date_trunc('month', release_timestamp) = month_start
GROUP BY 1, 2, 3
"""

RELEASED_COMMITS_TRAILING_YEAR = f"""
SELECT m.repo_name, month_start, month_label, count(commit_hash) AS commit_count {_TRAILING_YEAR}
"""

LEAD_TIME_TRAILING_YEAR = f"""
SELECT m.repo_name, month_start, month_label, {integer_mean(LEAD_DAYS)} AS average_lead_time {_TRAILING_YEAR}
"""

LEAD_TIME_PERCENTILES = f"""
SELECT repo_name, quarter_start, n AS commit_count, leads[1] AS min_days, leads[(50 * n + 99) // 100] AS p50_days,
    leads[(90 * n + 99) // 100] AS p90_days, leads[(99 * n + 99) // 100] AS p99_days, leads[n] AS max_days
FROM (
    SELECT repo_name, date_trunc('quarter', release_timestamp)::DATE AS quarter_start, count(*) AS n,
        list(lead_days ORDER BY lead_days) AS leads
    FROM ({COMMIT_LEAD_TIME}) GROUP BY 1, 2)
"""

LEAD_TIME_ROLLUP = " UNION ALL ".join(
    f"""
    SELECT '{level}' AS level, {repo_expr}::VARCHAR AS repo_name, {year_expr}::INT AS release_year, count(*) AS commit_count,
        count(DISTINCT commit_hash) AS distinct_commits, count(*) FILTER (lead_days BETWEEN 0 AND 7) AS within_week,
        {integer_mean("lead_days")} AS average_lead_time
    FROM ({COMMIT_LEAD_TIME}) GROUP BY 1, 2, 3"""
    for level, repo_expr, year_expr in [
        ("repo_year", "repo_name", "year(release_timestamp)"),
        ("repo", "repo_name", "NULL"),
        ("year", "NULL", "year(release_timestamp)"),
        ("all", "NULL", "NULL"),
    ]
)

LEAD_TIME_ROLLING = f"""
SELECT repo_name, month_start,
    count(*) FILTER (back BETWEEN 0 AND 2) AS commit_count, avg({LEAD_DAYS}) FILTER (back BETWEEN 0 AND 2) AS mean_lead_days,
    count(*) FILTER (back BETWEEN 12 AND 14) AS prior_commit_count,
    avg({LEAD_DAYS}) FILTER (back BETWEEN 12 AND 14) AS prior_mean_lead_days
FROM (
    SELECT *, date_diff('month', release_timestamp, month_start) AS back
    FROM {_month_spine_query("commits", "2025-06-01")} JOIN commits USING (repo_name))
GROUP BY 1, 2
"""

LEAD_TIME_TREND = f"""
SELECT repo_name, commit_count, release_days, if(abs(slope) <= 1e-6, 0, slope) AS days_per_year,
    if(abs(fitted) <= 1e-6, 0, fitted) AS fitted_lead_days
FROM (
    SELECT repo_name, count(*) AS commit_count, count(DISTINCT x) AS release_days,
        regr_slope(lead_days, x) * 365 AS slope, regr_intercept(lead_days, x) AS fitted
    FROM (
        SELECT *, release_timestamp::DATE - max(release_timestamp::DATE) OVER (PARTITION BY repo_name) AS x
        FROM ({COMMIT_LEAD_TIME}))
    GROUP BY 1)
WHERE release_days >= 3
"""

LEAD_TIME_ANOMALIES = f"""
WITH released AS ({COMMIT_LEAD_TIME}),
medians AS (
    SELECT repo_name, list_sort(list(lead_days))[(count(*) + 1) // 2] AS median_days
    FROM released GROUP BY 1 HAVING count(*) >= 20),
spreads AS (
    SELECT repo_name, median_days, list_sort(list(abs(lead_days - median_days)))[(count(*) + 1) // 2] AS spread_days
    FROM released JOIN medians USING (repo_name) GROUP BY 1, 2)
SELECT repo_name, commit_hash, lead_days, median_days, spread_days,
    if(lead_days > median_days, 'high', 'low') AS direction
FROM released JOIN spreads USING (repo_name) WHERE abs(lead_days - median_days) > 5 * greatest(spread_days, 1)
"""

UNRELEASED_BACKLOG_BY_MONTH = f"""
WITH moves AS (
    SELECT repo_name, date_trunc('month', commit_timestamp) AS came,
        if(release_timestamp IS NULL, NULL, date_trunc('month', greatest(commit_timestamp, release_timestamp))) AS went
    FROM commits)
SELECT repo_name, month_start, count(*) FILTER (came = month_start) AS entered,
    count(*) FILTER (went = month_start) AS shipped,
    count(*) FILTER (came <= month_start AND (went IS NULL OR went > month_start)) AS backlog
FROM {_month_spine_query("commits", "2025-06-01")} JOIN moves USING (repo_name) GROUP BY 1, 2
"""

UNRELEASED_COMMIT_AGING = """
SELECT repo_name,
    CASE WHEN age < 0 THEN 'future' WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90'
        WHEN age <= 365 THEN '91-365' ELSE 'older' END AS age_band,
    count(*) AS commit_count, max(age) AS oldest_age_days,
    first(commit_hash ORDER BY commit_timestamp, commit_hash) AS oldest_commit, count(*) / min(total) AS share
FROM (
    SELECT *, DATE '2025-06-15' - commit_timestamp::DATE AS age, count(*) OVER (PARTITION BY repo_name) AS total
    FROM commits WHERE release_timestamp IS NULL)
GROUP BY 1, 2
"""

TIME_TO_RELEASE_SURVIVAL = f"""
WITH cases AS (
    SELECT repo_name, coalesce(release_timestamp < TIMESTAMP '2025-06-15', false) AS is_event,
        if(is_event, greatest({LEAD_DAYS}, 0), DATE '2025-06-15' - commit_timestamp::DATE) AS duration
    FROM commits WHERE commit_timestamp < TIMESTAMP '2025-06-15'),
steps AS (
    SELECT repo_name, d.duration, 1 - count(*) FILTER (is_event AND c.duration = d.duration) / count(*) AS factor
    FROM (SELECT DISTINCT repo_name, duration FROM cases WHERE is_event) d JOIN cases c USING (repo_name)
    WHERE c.duration >= d.duration GROUP BY 1, 2),
counts AS (
    SELECT repo_name, horizon_days, count(*) FILTER (is_event AND duration <= horizon_days) AS released,
        count(*) FILTER (duration > horizon_days) AS at_risk
    FROM (SELECT *, unnest([1, 7, 30, 90, 365]) AS horizon_days FROM cases) GROUP BY 1, 2)
SELECT repo_name, horizon_days, released, at_risk,
    1 - product(if(duration <= horizon_days, factor, 1)) AS released_share
FROM counts LEFT JOIN steps USING (repo_name) GROUP BY 1, 2, 3, 4
"""

RELEASE_CADENCE = """
SELECT repo_name, year(d)::INT AS release_year, sum(n)::BIGINT AS release_count, count(*) AS release_days,
    avg(gap) AS mean_gap_days, max(gap) AS longest_gap_days
FROM (
    SELECT *, d - lag(d) OVER (PARTITION BY repo_name ORDER BY d) AS gap
    FROM (SELECT repo_name, release_timestamp::DATE AS d, count(*) AS n FROM releases GROUP BY 1, 2))
GROUP BY 1, 2
"""

RELEASE_BATCH_SIZE = f"""
WITH deliveries AS (
    SELECT repo_name, release_timestamp, count(*) AS commit_count, count(*) FILTER (parents > 1) AS merge_commits,
        max(lead_days) AS longest_lead_days
    FROM (
        SELECT *, (
            SELECT count(DISTINCT commit_parent_hash) FROM commits_parent_child e
            WHERE e.repo_name = c.repo_name AND commit_child_hash = c.commit_hash) AS parents
        FROM ({COMMIT_LEAD_TIME}) c)
    GROUP BY 1, 2)
SELECT deliveries.*, count(release_name) AS tag_count, min(release_name) AS release_name
FROM deliveries LEFT JOIN releases USING (repo_name, release_timestamp) GROUP BY ALL
"""

PATCH_RELEASE_RATE = r"""
WITH lined AS (
    SELECT *, regexp_replace(release_name, '\.[0-9]+$', '') AS line
    FROM releases WHERE regexp_matches(release_name, '@[0-9]+\.[0-9]+\.[0-9]+$')),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM lined b
        WHERE b.repo_name = a.repo_name AND b.line = a.line AND b.release_timestamp > a.release_timestamp
            AND b.release_timestamp <= a.release_timestamp + INTERVAL 336 HOUR) AS patched
    FROM lined a)
SELECT repo_name, year(release_timestamp)::INT AS release_year, count(*) AS release_count,
    count(*) FILTER (patched) AS patched_count, patched_count / release_count AS patch_rate
FROM judged GROUP BY 1, 2
"""

PACKAGE_LATEST_RELEASE = """
WITH versions AS (
    SELECT *, regexp_extract(release_name, '^refs/tags/(.*)@', 1) AS package,
        regexp_extract(release_name, '[0-9.]+$') AS v,
        [lpad(piece, 100, '0') FOR piece IN string_split(v, '.') IF piece <> ''] AS pieces
    FROM releases WHERE regexp_full_match(release_name, 'refs/tags/.*@[0-9.]+'))
SELECT repo_name, package, count(*) AS release_count, min(release_timestamp) AS first_release,
    max(release_timestamp) AS last_release, last(v ORDER BY pieces, v) AS highest_version,
    last(v ORDER BY release_timestamp, pieces, v) AS latest_version
FROM versions GROUP BY 1, 2
"""

RELEASE_TAG_DRIFT = """
SELECT DISTINCT s.repo_name, release_name,
    CASE WHEN ref_name IS NULL THEN 'deleted' WHEN r.commit_hash IS DISTINCT FROM s.commit_hash THEN 'moved'
        WHEN object_id <> ref_object_id THEN 'recreated' END AS drift,
    release_timestamp, s.commit_hash AS stored_commit, r.commit_hash AS current_commit
FROM releases s LEFT JOIN refs r ON r.repo_name = s.repo_name AND ref_name = release_name
WHERE s.repo_name IN (SELECT repo_name FROM refs) AND drift IS NOT NULL
"""

_TIMELINE = """
WITH timeline AS (
    SELECT *, row_number() OVER w AS n, lag(snapshot_id) OVER w AS previous_snapshot_id,
        lead(snapshot_timestamp) OVER w AS next_time
    FROM snapshots SEMI JOIN branches USING (repo_name, snapshot_id)
    WINDOW w AS (PARTITION BY repo_name ORDER BY snapshot_id)),
tips AS (SELECT * FROM branches JOIN timeline USING (repo_name, snapshot_id))
"""

BRANCH_CHURN = f"""{_TIMELINE},
compared AS (
    SELECT repo_name, n, commit_hash, old_hash
    FROM tips FULL JOIN (SELECT repo_name, n + 1 AS n, branch_name, commit_hash AS old_hash FROM tips)
    USING (repo_name, n, branch_name))
SELECT repo_name, snapshot_id, snapshot_timestamp, previous_snapshot_id,
    count(*) FILTER (old_hash IS NULL) AS created, count(*) FILTER (old_hash <> commit_hash) AS moved,
    count(*) FILTER (old_hash = commit_hash) AS unchanged, count(*) FILTER (commit_hash IS NULL) AS deleted
FROM timeline JOIN compared USING (repo_name, n) GROUP BY 1, 2, 3, 4
"""

BRANCH_TIP_HISTORY = f"""{_TIMELINE}
SELECT repo_name, branch_name, min(snapshot_id) AS first_snapshot_id, max(snapshot_id) AS last_snapshot_id,
    commit_hash, count(*) AS snapshot_count, first(snapshot_timestamp ORDER BY n) AS valid_from,
    last(next_time ORDER BY n) AS valid_to
FROM (SELECT *, n - row_number() OVER (PARTITION BY repo_name, branch_name, commit_hash ORDER BY n) AS run FROM tips)
GROUP BY repo_name, branch_name, commit_hash, run
"""

BRANCH_LIFETIMES = f"""{_TIMELINE},
lives AS (
    SELECT repo_name, string_split(branch_name, '/') AS pieces,
        {days_between("first(snapshot_timestamp ORDER BY n)", "last(next_time ORDER BY n)")} AS span
    FROM (SELECT *, n - row_number() OVER (PARTITION BY repo_name, branch_name ORDER BY n) AS run FROM tips)
    GROUP BY repo_name, branch_name, run)
SELECT repo_name, if(len(pieces) > 3, pieces[3], '') AS branch_prefix, count(*) - count(span) AS open_lives,
    count(span) AS ended_lives, avg(span) AS mean_days, max(span) AS longest_days
FROM lives GROUP BY 1, 2
"""

STALE_BRANCHES = f"""{_TIMELINE}
SELECT repo_name, branch_name, snapshot_id, commit_hash,
    {days_between("commit_timestamp", "snapshot_timestamp")} AS idle_days, release_timestamp IS NOT NULL AS tip_released,
    row_number() OVER (PARTITION BY repo_name ORDER BY idle_days DESC, branch_name) AS stale_rank
FROM tips JOIN commits USING (repo_name, commit_hash) WHERE next_time IS NULL AND idle_days >= 90
"""

BRANCH_STATUS_AT_SNAPSHOT = f"""
SELECT repo_name, snapshot_id, snapshot_timestamp,
    count(*) FILTER (release_timestamp <= snapshot_timestamp) AS released_then,
    count(*) FILTER (release_timestamp > snapshot_timestamp) AS released_later,
    count(commit_timestamp) - count(release_timestamp) AS unreleased,
    count(branch_name) - count(commit_timestamp) AS unknown_tips,
    avg({days_between("snapshot_timestamp", "release_timestamp")})
        FILTER (release_timestamp > snapshot_timestamp) AS mean_wait_days
FROM snapshots LEFT JOIN branches USING (repo_name, snapshot_id) LEFT JOIN commits USING (repo_name, commit_hash)
GROUP BY 1, 2, 3
"""

_LATEST_TIPS = """
latest_tips AS (
    SELECT * FROM (SELECT repo_name, max(snapshot_id) AS snapshot_id FROM snapshots GROUP BY 1)
    JOIN branches USING (repo_name, snapshot_id) LEFT JOIN commits USING (repo_name, commit_hash))
"""

_RELEASED_IN_LAST_YEAR = "release_timestamp >= TIMESTAMP '2024-06-15' AND release_timestamp < TIMESTAMP '2025-06-15'"

REPO_SCORECARD = f"""
WITH {_LATEST_TIPS},
sheet AS (
    SELECT repo_name,
        (SELECT count(*) FROM releases WHERE repo_name = r.repo_name AND {_RELEASED_IN_LAST_YEAR}) AS release_count,
        (SELECT count(*) FROM commits WHERE repo_name = r.repo_name AND {_RELEASED_IN_LAST_YEAR}) AS released_commits,
        (SELECT {integer_mean(LEAD_DAYS)} FROM commits WHERE repo_name = r.repo_name AND {_RELEASED_IN_LAST_YEAR}) AS average_lead_time,
        (SELECT count(*) FROM commits WHERE repo_name = r.repo_name AND release_timestamp IS NULL)
            AS unreleased_commits,
        (SELECT count(commit_timestamp) FROM latest_tips WHERE repo_name = r.repo_name AND release_timestamp IS NULL)
            AS unreleased_branches
    FROM repos r)
SELECT *, if(average_lead_time IS NULL, NULL, rank() OVER (ORDER BY average_lead_time NULLS LAST)) AS lead_rank
FROM sheet
"""

SNAPSHOT_HEALTH = f"""
WITH {_LATEST_TIPS},
spaced AS (
    SELECT *, lag(snapshot_timestamp) OVER (PARTITION BY repo_name ORDER BY snapshot_timestamp) AS earlier,
        NOT EXISTS (SELECT 1 FROM branches WHERE repo_name = s.repo_name AND snapshot_id = s.snapshot_id) AS is_empty
    FROM snapshots s)
SELECT r.repo_name, count(snapshot_id) AS snapshot_count, count(*) FILTER (is_empty) AS empty_snapshots,
    max(snapshot_timestamp) AS last_snapshot,
    max(date_diff('minute', earlier, snapshot_timestamp)) AS longest_gap_minutes,
    (SELECT count(*) FROM latest_tips t WHERE t.repo_name = r.repo_name AND commit_timestamp IS NULL) AS unknown_tips,
    coalesce(max(snapshot_timestamp) < TIMESTAMP '2025-06-15' - INTERVAL 30 DAY, true) AS overdue
FROM repos r LEFT JOIN spaced USING (repo_name) GROUP BY r.repo_name
"""


def _rule_query(
    table: str, rule: str, count: str, source: str, advisory: bool = False
) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule, {advisory} AS advisory, {count} AS violation_count
    FROM {source}"""


def _table_rule_queries(
    table: str, key: str, text_columns: list[str], time_columns: list[str]
) -> list[str]:
    required_columns = "* EXCLUDE (release_timestamp)" if table == "commits" else "*"
    queries = [
        _rule_query(
            table, "primary_key", f"count(*) - count(DISTINCT row({key}))", table
        ),
        _rule_query(
            table,
            "not_null",
            f"(SELECT count(*) FROM {table}) - count(*)",
            f"{table} WHERE COLUMNS({required_columns}) IS NOT NULL",
        ),
        _rule_query(
            table,
            "length",
            "count(*)",
            f"{table} WHERE "
            + " OR ".join(f"length({column}) > 100" for column in text_columns),
        ),
    ]
    out_of_range = " OR ".join(
        f"NOT {in_storable_range(column)}" for column in time_columns
    )
    return queries + (
        [_rule_query(table, "time_range", "count(*)", f"{table} WHERE {out_of_range}")]
        if time_columns
        else []
    )


def _orphan_commit_rule_query(table: str, rule: str, column: str) -> str:
    orphans = f"{table} t ANTI JOIN commits c ON c.repo_name = t.repo_name AND c.commit_hash = t.{column}"
    return _rule_query(table, rule, "count(*)", orphans, advisory=True)


_EDGE_COLUMNS = ["repo_name", "commit_child_hash", "commit_parent_hash"]
_RELEASE_TEXT_COLUMNS = ["repo_name", "release_name", "commit_hash", "ref_object_id"]
_COMMIT_TIME_COLUMNS = ["commit_timestamp", "release_timestamp"]

INTEGRITY_VIOLATIONS = "\nUNION ALL ".join(
    [
        *_table_rule_queries("repos", "repo_name", ["repo_name"], []),
        *_table_rule_queries(
            "snapshots", "repo_name, snapshot_id", ["repo_name"], ["snapshot_timestamp"]
        ),
        *_table_rule_queries(
            "branches",
            "repo_name, snapshot_id, branch_name",
            ["repo_name", "branch_name", "commit_hash"],
            [],
        ),
        *_table_rule_queries(
            "releases",
            "repo_name, release_name",
            _RELEASE_TEXT_COLUMNS,
            ["release_timestamp"],
        ),
        *_table_rule_queries(
            "commits",
            "repo_name, commit_hash",
            ["repo_name", "commit_hash"],
            _COMMIT_TIME_COLUMNS,
        ),
        *_table_rule_queries(
            "commits_parent_child", ", ".join(_EDGE_COLUMNS), _EDGE_COLUMNS, []
        ),
        _rule_query(
            "snapshots",
            "repo_exists",
            "count(*)",
            "snapshots ANTI JOIN repos USING (repo_name)",
        ),
        _rule_query(
            "branches",
            "snapshot_exists",
            "count(*)",
            "branches ANTI JOIN snapshots USING (repo_name, snapshot_id)",
        ),
        _orphan_commit_rule_query("branches", "commit_exists", "commit_hash"),
        _orphan_commit_rule_query("releases", "commit_exists", "commit_hash"),
        _orphan_commit_rule_query(
            "commits_parent_child", "child_exists", "commit_child_hash"
        ),
        _orphan_commit_rule_query(
            "commits_parent_child", "parent_exists", "commit_parent_hash"
        ),
    ]
)

STORED_RELEASE_AUDIT = """
WITH RECURSIVE reach(repo_name, commit_hash, reached_at) AS (
    SELECT repo_name, commit_hash, release_timestamp FROM releases
    UNION
    SELECT r.repo_name, commit_parent_hash, reached_at
    FROM reach r JOIN commits_parent_child e ON e.repo_name = r.repo_name AND commit_child_hash = r.commit_hash)
SELECT repo_name, commit_hash, release_timestamp AS stored_release, min(reached_at) AS expected_release,
    CASE WHEN stored_release IS NULL THEN 'missing' WHEN expected_release IS NULL THEN 'unsupported'
        WHEN stored_release > expected_release THEN 'later' ELSE 'earlier' END AS finding
FROM commits LEFT JOIN reach USING (repo_name, commit_hash)
GROUP BY 1, 2, 3 HAVING stored_release IS DISTINCT FROM expected_release
"""
