"""Batch SQL equivalents of the final tables produced by the dry runs in ``streams``."""

from leadline.plans.common_sql import (
    IS_BRANCH,
    IS_RELEASE,
    LEAD_DAYS,
    history,
    round_to_minute,
    integer_mean,
)

# Snapshot ids are omitted because they depend on arrival order.
STREAMED_BRANCH_ROWS = f"""{history("ref_scans")}
SELECT repo_name, scanned_at, ref_name AS branch_name, commit_hash, {round_to_minute("scanned_at")} AS snapshot_timestamp
FROM valid_branches
"""

STREAM_RELEASE_UPSERT = f"""{history("ref_scans")}
SELECT * FROM (
    SELECT repo_name, release_name, release_timestamp, commit_hash, ref_object_id, scanned_at AS last_seen
    FROM valid_releases
    UNION ALL
    SELECT *, NULL FROM releases)
QUALIFY row_number() OVER (PARTITION BY repo_name, release_name ORDER BY last_seen DESC NULLS LAST) = 1
"""

STREAM_REF_MOVES = f"""
SELECT repo_name, ref_name, scanned_at, if({IS_BRANCH}, 'branch', 'release') AS ref_kind,
    lag(scanned_at) OVER w AS previous_scanned_at, lag(commit_hash) OVER w AS old_commit, commit_hash AS new_commit
FROM (SELECT DISTINCT * FROM ref_scans WHERE commit_hash IS NOT NULL AND ({IS_BRANCH} OR {IS_RELEASE}))
WINDOW w AS (PARTITION BY repo_name, ref_name ORDER BY scanned_at)
QUALIFY old_commit <> new_commit
"""

STREAM_RELEASE_ATTRIBUTION = f"""{history("ref_scans")}
SELECT h.repo_name, h.commit_hash, scanned_at AS first_seen, ref_name AS release_name, ref_ts AS release_ts
FROM dated_releases r JOIN reach h ON h.repo_name = r.repo_name AND h.tip = r.commit_hash
WHERE author_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY h.repo_name, h.commit_hash ORDER BY scanned_at, ref_ts, ref_name) = 1
"""

STREAM_COMMIT_INGEST = """
SELECT repo_name, date_trunc('week', author_ts)::DATE AS week_start, count(*) AS commit_count,
    count(*) FILTER (list_unique(parents) > 1) AS merge_commits, max(author_ts) AS last_commit
FROM (SELECT DISTINCT * FROM commit_log) WHERE author_ts IS NOT NULL GROUP BY 1, 2
"""

STREAM_REF_COMMIT_MATCH = f"""
SELECT DISTINCT repo_name, ref_name, if({IS_BRANCH}, 'branch', 'release') AS ref_kind, commit_hash, author_ts
FROM refs JOIN commit_log USING (repo_name, commit_hash) WHERE {IS_BRANCH} OR {IS_RELEASE}
"""

STREAM_LEAD_TIME = f"""
SELECT repo_name, date_trunc('month', release_timestamp)::DATE AS month_start, count(*) AS commit_count,
    {integer_mean(LEAD_DAYS)} AS average_lead_time, max({LEAD_DAYS}) AS longest_lead_days
FROM commits WHERE release_timestamp IS NOT NULL GROUP BY 1, 2
"""

_LATEST_LISTINGS = "(SELECT * FROM ref_scans QUALIFY scanned_at = max(scanned_at) OVER (PARTITION BY repo_name))"

STREAM_DELIVERY_REPORTS = f"""{history(_LATEST_LISTINGS)},
tips AS (SELECT repo_name, is_release FROM timed_refs JOIN claimed USING (repo_name, commit_hash) WHERE {IS_BRANCH})
SELECT repo_name, scanned_at,
    (SELECT count(*) FROM claimed WHERE repo_name = l.repo_name AND is_release) AS released_commits,
    (SELECT count(*) FROM claimed WHERE repo_name = l.repo_name AND NOT is_release) AS unreleased_commits,
    (SELECT count(*) FROM tips WHERE repo_name = l.repo_name AND is_release) AS active_branches,
    (SELECT count(*) FROM tips WHERE repo_name = l.repo_name AND NOT is_release) AS inactive_branches,
    (SELECT {integer_mean(LEAD_DAYS)} FROM claimed WHERE repo_name = l.repo_name) AS average_lead_time
FROM (SELECT DISTINCT repo_name, scanned_at FROM timed_refs) l
"""
