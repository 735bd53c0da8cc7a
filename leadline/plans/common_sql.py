"""Shared DuckDB SQL fragments for the reference queries."""

IS_BRANCH = "starts_with(ref_name, 'refs/heads/')"
IS_RELEASE = "regexp_full_match(ref_name, 'refs/tags/.*@[0-9.]+')"
IS_MAIN = "ref_name = 'refs/heads/main'"
NAMES_WITHIN_LIMIT = "length(repo_name) <= 100 AND length(ref_name) <= 100"
TABLE_NAMES = (
    "repos",
    "snapshots",
    "branches",
    "releases",
    "commits",
    "commits_parent_child",
)


def round_to_minute(timestamp: str) -> str:
    return f"date_trunc('minute', {timestamp} + INTERVAL 30001 MILLISECOND)"


def in_storable_range(timestamp: str) -> str:
    return f"{timestamp} BETWEEN TIMESTAMP '1900-01-01' AND TIMESTAMP '2079-06-06 23:59:00'"


def days_between(start: str, end: str) -> str:
    return f"(({end})::DATE - ({start})::DATE)"


def integer_mean(value: str) -> str:
    return f"(sum({value}) // count({value}))::BIGINT"


LEAD_DAYS = days_between("commit_timestamp", "release_timestamp")


def history(refs: str = "refs", commit_log: str = "commit_log") -> str:
    """Return the shared history CTEs, where ``reach`` lists every ancestor of every ref's commit by brute force."""
    return f"""
WITH RECURSIVE
log AS (SELECT DISTINCT * FROM {commit_log}),
links AS (SELECT DISTINCT repo_name, commit_hash, unnest(parents) AS parent FROM log),
timed_refs AS (
    SELECT DISTINCT r.*, l.author_ts AS ref_ts, l.commit_hash IS NOT NULL AS commit_known
    FROM {refs} r LEFT JOIN log l ON l.repo_name = r.repo_name AND l.commit_hash = r.commit_hash),
dated_releases AS (SELECT * FROM timed_refs WHERE {IS_RELEASE} AND ref_ts IS NOT NULL),
valid_releases AS (
    SELECT *, ref_name AS release_name, {round_to_minute("ref_ts")} AS release_timestamp, object_id AS ref_object_id
    FROM dated_releases WHERE {NAMES_WITHIN_LIMIT} AND {in_storable_range(round_to_minute("ref_ts"))}),
valid_branches AS (SELECT * FROM timed_refs WHERE {IS_BRANCH} AND commit_hash IS NOT NULL AND {NAMES_WITHIN_LIMIT}),
roots AS (
    SELECT repo_name, ref_name AS root_name, NOT {IS_BRANCH} AS is_release, commit_hash, ref_ts AS root_ts,
        row_number() OVER (PARTITION BY repo_name ORDER BY {IS_BRANCH}, ref_ts NULLS LAST, ref_name) AS root_rank
    FROM timed_refs WHERE ({IS_RELEASE} AND ref_ts IS NOT NULL) OR ({IS_BRANCH} AND commit_known)),
walked(repo_name, tip, commit_hash) AS (
    SELECT repo_name, commit_hash, commit_hash FROM timed_refs WHERE commit_known
    UNION
    SELECT repo_name, tip, parent FROM walked JOIN links USING (repo_name, commit_hash)),
reach AS (SELECT repo_name, tip, commit_hash, author_ts FROM walked JOIN log USING (repo_name, commit_hash)),
claimed AS (
    SELECT h.repo_name, h.commit_hash, author_ts, root_name, is_release, root_ts,
        {round_to_minute("author_ts")} AS commit_timestamp, if(is_release, {round_to_minute("root_ts")}, NULL) AS release_timestamp
    FROM reach h JOIN roots r ON r.repo_name = h.repo_name AND r.commit_hash = h.tip
    WHERE author_ts IS NOT NULL
    QUALIFY root_rank = min(root_rank) OVER (PARTITION BY h.repo_name, h.commit_hash)),
valid_commits AS (
    SELECT repo_name, commit_hash, commit_timestamp, release_timestamp FROM claimed
    WHERE length(repo_name) <= 100 AND {in_storable_range("commit_timestamp")}
        AND (release_timestamp IS NULL OR {in_storable_range("release_timestamp")}))
"""
