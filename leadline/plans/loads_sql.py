"""Reference SQL for the expected results of the dry runs in ``loads``."""

from leadline.plans import reports_sql
from leadline.plans.common_sql import (
    IS_BRANCH,
    IS_RELEASE,
    LEAD_DAYS,
    TABLE_NAMES,
    history,
    round_to_minute,
    in_storable_range,
)

_KEY_WIDTHS = dict(zip(TABLE_NAMES, (1, 2, 3, 2, 2, 3)))

WAREHOUSE_INIT = " UNION ALL ".join(
    f"""
    SELECT table_name, column_name, ordinal_position::INT AS ordinal,
        CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' ELSE 'timestamp_ntz' END AS data_type,
        table_name = 'commits' AND column_name = 'release_timestamp' AS is_nullable,
        ordinal_position <= {width} AS in_key, (table_name = 'repos')::BIGINT AS row_count
    FROM information_schema.columns WHERE table_name = '{table}'"""
    for table, width in _KEY_WIDTHS.items()
)

REPO_UPSERT = """
SELECT repo_name, repo_name NOT IN (FROM repos) AS is_new
FROM (FROM repos UNION SELECT repo_name FROM mirrors UNION SELECT repo_name FROM refs) WHERE length(repo_name) <= 100
"""

_MAX_SNAPSHOT_ID = """(
    SELECT coalesce(max(snapshot_id), 0)
    FROM (SELECT snapshot_id FROM snapshots UNION SELECT snapshot_id FROM branches))
"""

SNAPSHOT_CREATE = f"""
SELECT repo_name, {_MAX_SNAPSHOT_ID} + row_number() OVER (ORDER BY repo_name) AS snapshot_id,
    TIMESTAMP '2025-06-15 02:00:00' AS snapshot_timestamp
FROM repos SEMI JOIN refs USING (repo_name)
"""

BRANCH_SNAPSHOT_APPEND = f"""{history()}
SELECT repo_name, ref_name AS branch_name, commit_hash, snapshot_id, snapshot_timestamp
FROM valid_branches JOIN ({SNAPSHOT_CREATE}) USING (repo_name)
"""

_MERGED_RELEASES = """
merged AS (
    SELECT repo_name, release_name, coalesce(n.release_timestamp, o.release_timestamp) AS release_timestamp,
        coalesce(n.commit_hash, o.commit_hash) AS commit_hash,
        coalesce(n.ref_object_id, o.ref_object_id) AS ref_object_id,
        CASE WHEN o.commit_hash IS NULL THEN 'inserted' WHEN n.commit_hash IS NULL THEN 'kept'
            WHEN n.release_timestamp = o.release_timestamp AND n.commit_hash = o.commit_hash
                AND n.ref_object_id = o.ref_object_id THEN 'unchanged' ELSE 'updated' END AS outcome
    FROM releases o FULL JOIN valid_releases n USING (repo_name, release_name))
"""

RELEASE_UPSERT = f"{history()}, {_MERGED_RELEASES} SELECT * FROM merged"

JDBC_RELEASE_MERGE = (
    f"{history()}, {_MERGED_RELEASES} SELECT * EXCLUDE (outcome) FROM merged"
)

RELEASE_INSERT = f"""{history()}
SELECT repo_name, release_name, if(o.commit_hash IS NULL, 'inserted', 'duplicate_key') AS outcome,
    coalesce(o.release_timestamp, n.release_timestamp) AS release_timestamp,
    coalesce(o.commit_hash, n.commit_hash) AS commit_hash
FROM valid_releases n LEFT JOIN releases o USING (repo_name, release_name)
"""

COMMIT_LOAD = f"""{history()},
edges AS (
    SELECT repo_name, commit_hash, count(*) AS parent_edges
    FROM (FROM links SEMI JOIN valid_commits USING (repo_name, commit_hash) UNION FROM commits_parent_child)
    GROUP BY 1, 2),
loaded AS (
    SELECT repo_name, commit_hash, coalesce(n.commit_timestamp, o.commit_timestamp) AS commit_timestamp,
        if(n.commit_timestamp IS NULL, o.release_timestamp, n.release_timestamp) AS release_timestamp,
        CASE WHEN o.commit_timestamp IS NULL THEN 'inserted' WHEN n.commit_timestamp IS NULL THEN 'unchanged'
            WHEN n.commit_timestamp <> o.commit_timestamp OR n.release_timestamp IS DISTINCT FROM o.release_timestamp
            THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM commits o FULL JOIN valid_commits n USING (repo_name, commit_hash))
SELECT loaded.* EXCLUDE (outcome), coalesce(parent_edges, 0) AS parent_edges, outcome
FROM loaded LEFT JOIN edges USING (repo_name, commit_hash)
"""

_NEXT_REFS = (
    "(FROM refs ANTI JOIN rescan_refs USING (repo_name) UNION ALL FROM rescan_refs)"
)
_NEXT_LOG = "(FROM commit_log UNION ALL FROM rescan_commits ANTI JOIN commit_log USING (repo_name, commit_hash))"
_FULL_LOAD = """
SELECT v.*, (SELECT count(*) FROM links WHERE repo_name = v.repo_name AND commit_hash = v.commit_hash) AS parent_edges
FROM valid_commits v
"""

INCREMENTAL_COMMIT_LOAD = f"""
WITH changed AS (
    SELECT repo_name FROM (FROM refs EXCEPT FROM {_NEXT_REFS})
    UNION SELECT repo_name FROM (FROM {_NEXT_REFS} EXCEPT FROM refs)
    UNION SELECT repo_name FROM (FROM {_NEXT_LOG} EXCEPT FROM commit_log))
SELECT repo_name, commit_hash, coalesce(n.commit_timestamp, o.commit_timestamp) AS commit_timestamp,
    if(n.commit_timestamp IS NULL, o.release_timestamp, n.release_timestamp) AS release_timestamp,
    coalesce(n.parent_edges, o.parent_edges) AS parent_edges,
    CASE WHEN repo_name NOT IN (FROM changed) THEN 'skipped' WHEN o.commit_timestamp IS NULL THEN 'inserted'
        WHEN n.commit_timestamp IS NOT NULL AND n.release_timestamp IS DISTINCT FROM o.release_timestamp THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM ({history()} {_FULL_LOAD}) o
FULL JOIN ({history(_NEXT_REFS, _NEXT_LOG)} {_FULL_LOAD}) n USING (repo_name, commit_hash)
"""

LOAD_REJECTS = f"""{history()},
items AS (
    SELECT repo_name, 'commit' AS item_kind, commit_hash AS item_name, commit_hash, true AS commit_known, author_ts
    FROM log
    UNION ALL
    SELECT repo_name, if({IS_BRANCH}, 'branch', 'release'), ref_name, commit_hash, commit_known, ref_ts
    FROM timed_refs WHERE {IS_BRANCH} OR {IS_RELEASE})
SELECT repo_name, item_kind, item_name,
    CASE WHEN length(repo_name) > 100 OR length(item_name) > 100 THEN 'name_too_long'
        WHEN commit_hash IS NULL THEN 'no_commit' WHEN item_kind = 'branch' THEN NULL
        WHEN NOT commit_known THEN 'unknown_commit' WHEN author_ts IS NULL THEN 'undated'
        WHEN NOT {in_storable_range(round_to_minute("author_ts"))} THEN 'time_out_of_range' END AS reason
FROM items WHERE reason IS NOT NULL
"""

_EXPORTED_REPOS = (
    "exported AS (SELECT DISTINCT repo_name FROM refs WHERE length(repo_name) <= 100)"
)

SNAPSHOT_EXPORT = f"""{history()}, {_MERGED_RELEASES}, {_EXPORTED_REPOS},
opened AS (SELECT repo_name, {_MAX_SNAPSHOT_ID} + row_number() OVER (ORDER BY repo_name) AS new_snapshot_id FROM exported)
SELECT repo_name, repo_name NOT IN (FROM repos) AS is_new, new_snapshot_id,
    (SELECT count(*) FROM snapshots WHERE repo_name = r.repo_name)
        + (new_snapshot_id IS NOT NULL)::INT AS snapshot_rows,
    (SELECT count(*) FROM branches WHERE repo_name = r.repo_name)
        + (SELECT count(*) FROM valid_branches WHERE repo_name = r.repo_name) AS branch_rows,
    (SELECT count(*) FROM merged WHERE repo_name = r.repo_name) AS release_rows,
    (SELECT max(release_timestamp) FROM merged WHERE repo_name = r.repo_name) AS latest_release
FROM (FROM repos UNION FROM exported) r LEFT JOIN opened USING (repo_name)
"""

FULL_EXPORT = f"""{history()}, {_EXPORTED_REPOS}
SELECT repo_name,
    (SELECT count(*) FROM valid_branches WHERE repo_name = r.repo_name) AS branch_rows,
    (SELECT count(*) FROM valid_releases WHERE repo_name = r.repo_name) AS release_rows,
    (SELECT count(*) FROM valid_commits WHERE repo_name = r.repo_name) AS commit_rows,
    (SELECT count(*) FROM valid_commits JOIN links USING (repo_name, commit_hash) WHERE repo_name = r.repo_name)
        AS edge_rows,
    (SELECT count(release_timestamp) FROM valid_commits WHERE repo_name = r.repo_name) AS released_commits,
    coalesce((SELECT sum({LEAD_DAYS}) FROM valid_commits WHERE repo_name = r.repo_name), 0)::BIGINT AS lead_days
FROM exported r
"""

EXPORT_BACKFILL = f"""{history("ref_scans")},
sightings AS (
    SELECT repo_name, scanned_at, n.commit_hash, coalesce(
        lag(n.commit_hash) OVER (PARTITION BY repo_name, release_name ORDER BY scanned_at), o.commit_hash) AS old_hash
    FROM valid_releases n LEFT JOIN releases o USING (repo_name, release_name))
SELECT repo_name, scanned_at, {_MAX_SNAPSHOT_ID} + row_number() OVER (ORDER BY scanned_at, repo_name) AS snapshot_id,
    {round_to_minute("scanned_at")} AS snapshot_timestamp,
    (SELECT count(*) FROM valid_branches WHERE repo_name = l.repo_name AND scanned_at = l.scanned_at) AS branch_rows,
    (SELECT count(*) FROM sightings WHERE repo_name = l.repo_name AND scanned_at = l.scanned_at AND old_hash IS NULL)
        AS releases_inserted,
    (SELECT count(*) FROM sightings
        WHERE repo_name = l.repo_name AND scanned_at = l.scanned_at AND old_hash <> commit_hash) AS releases_moved,
    (SELECT count(*) FROM sightings WHERE repo_name = l.repo_name AND scanned_at <= l.scanned_at AND old_hash IS NULL)
        + (SELECT count(*) FROM releases WHERE repo_name = l.repo_name) AS release_rows
FROM (SELECT DISTINCT repo_name, scanned_at FROM ref_scans WHERE length(repo_name) <= 100) l
"""

_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, repo_name, count(*) AS row_count FROM {table} GROUP BY 2"
    for table in TABLE_NAMES
)

REPO_DELETE_CASCADE = f"""
SELECT table_name, repo_name, row_count AS rows_before,
    if(repo_name IN (SELECT repo_name FROM repo_changes WHERE change_kind = 'delete'), 0, row_count) AS rows_after
FROM ({_ROW_COUNTS})
"""

REPO_RENAME_CASCADE = f"""
WITH counts AS ({_ROW_COUNTS}),
latest AS (
    SELECT * FROM repo_changes WHERE change_kind = 'rename' AND repo_name IN (FROM repos)
    QUALIFY row_number() OVER (PARTITION BY repo_name ORDER BY requested_at DESC NULLS LAST, change_id DESC) = 1),
applied AS (
    SELECT repo_name, new_name FROM latest
    WHERE length(new_name) BETWEEN 1 AND 100 AND new_name NOT IN (SELECT repo_name FROM counts)
    QUALIFY count(*) OVER (PARTITION BY new_name) = 1)
SELECT table_name, coalesce(new_name, c.repo_name) AS repo_name, a.repo_name AS former_name, row_count
FROM counts c LEFT JOIN applied a ON a.repo_name = c.repo_name
"""

KPI_REPORT_PUBLISH = f"""
SELECT * FROM (
    SELECT repo_name, 'active_branches' AS measure, 'current' AS period,
        coalesce(arg_max(active_branch_count, snapshot_id), 0) AS amount
    FROM repos LEFT JOIN ({reports_sql.ACTIVE_BRANCH_COUNT}) USING (repo_name) GROUP BY 1
    UNION ALL
    SELECT repo_name, 'inactive_branches', 'current', coalesce(arg_max(inactive_branch_count, snapshot_id), 0)
    FROM repos LEFT JOIN ({reports_sql.INACTIVE_BRANCH_COUNT}) USING (repo_name) GROUP BY 1
    UNION ALL
    SELECT repo_name, 'unreleased_commits', 'current', unreleased_commit_count
    FROM ({reports_sql.UNRELEASED_COMMIT_COUNT})
    UNION ALL
    SELECT repo_name, unnest(['month_commits', 'month_lead_time']), printf('%02d', month),
        unnest([commit_count, average_lead_time])
    FROM ({reports_sql.LEAD_TIME_BY_MONTH})
    UNION ALL
    SELECT repo_name, 'released_commits', strftime(month_start, '%Y-%m'), commit_count
    FROM ({reports_sql.RELEASED_COMMITS_TRAILING_YEAR}))
WHERE repo_name IN (FROM repos)
"""

KPI_REPORT_REFRESH = f"""
WITH {_EXPORTED_REPOS},
opened AS (SELECT repo_name, {_MAX_SNAPSHOT_ID} + row_number() OVER (ORDER BY repo_name) AS snapshot_id FROM exported),
next_repos AS (FROM repos UNION FROM exported),
next_snapshots AS (FROM snapshots UNION ALL BY NAME FROM opened),
next_branches AS (
    FROM branches UNION ALL BY NAME
    SELECT repo_name, snapshot_id, ref_name AS branch_name, commit_hash
    FROM ({history()} FROM valid_branches) JOIN opened USING (repo_name)),
next_commits AS ({COMMIT_LOAD})
SELECT repo_name, measure, period, earlier.amount AS earlier_amount, later.amount
FROM ({KPI_REPORT_PUBLISH}) earlier
FULL JOIN (
    WITH repos AS (FROM next_repos), snapshots AS (FROM next_snapshots), branches AS (FROM next_branches),
        commits AS (FROM next_commits)
    {KPI_REPORT_PUBLISH}) later USING (repo_name, measure, period)
"""


def _profile_query(
    table: str, source: str, text: str, first: str = "NULL", last: str = "NULL"
) -> str:
    return f"""
    SELECT '{table}' AS table_name, repo_name, count(*) AS row_count, min({first}::TIMESTAMP) AS first_time,
        max({last}::TIMESTAMP) AS last_time, sum(length(repo_name || {text}))::BIGINT AS text_length
    FROM {source} GROUP BY 2"""


_COPIED_SNAPSHOTS = "(FROM snapshots SEMI JOIN repos USING (repo_name))"
_COPIED_BRANCHES = (
    f"branches SEMI JOIN {_COPIED_SNAPSHOTS} USING (repo_name, snapshot_id)"
)
_DISTINCT_EDGES = "(SELECT DISTINCT * FROM commits_parent_child)"
_COMMIT_TIME_COLUMNS = "(commit_timestamp, release_timestamp)"

JDBC_EXPORT = " UNION ALL ".join(
    [
        _profile_query("repos", "repos", "''"),
        _profile_query(
            "snapshots",
            _COPIED_SNAPSHOTS,
            "''",
            "snapshot_timestamp",
            "snapshot_timestamp",
        ),
        _profile_query("branches", _COPIED_BRANCHES, "branch_name || commit_hash"),
        _profile_query(
            "releases",
            "releases",
            "release_name || commit_hash || ref_object_id",
            *["release_timestamp"] * 2,
        ),
        _profile_query(
            "commits",
            "commits",
            "commit_hash",
            f"least{_COMMIT_TIME_COLUMNS}",
            f"greatest{_COMMIT_TIME_COLUMNS}",
        ),
        _profile_query(
            "commits_parent_child",
            _DISTINCT_EDGES,
            "commit_child_hash || commit_parent_hash",
        ),
    ]
)

# The export run log without its timing columns, which cannot be reproduced in SQL.
STEP_COUNTS = f"""{history()},
names AS (SELECT DISTINCT repo_name FROM refs),
valid_names AS (FROM names WHERE length(repo_name) <= 100),
reached AS (
    SELECT DISTINCT h.repo_name, h.commit_hash
    FROM reach h JOIN roots r ON r.repo_name = h.repo_name AND r.commit_hash = h.tip),
steps(step, seen, storable, lacking, is_always_new) AS (VALUES
    ('repos', (SELECT count(*) FROM names), (SELECT count(*) FROM valid_names),
        (SELECT count(*) FROM valid_names ANTI JOIN repos USING (repo_name)), false),
    ('snapshots', (SELECT count(*) FROM names), (SELECT count(*) FROM valid_names), NULL, true),
    ('branches', (SELECT count(*) FROM timed_refs WHERE {IS_BRANCH}), (SELECT count(*) FROM valid_branches),
        NULL, true),
    ('releases', (SELECT count(*) FROM timed_refs WHERE {IS_RELEASE}), (SELECT count(*) FROM valid_releases),
        (SELECT count(*) FROM valid_releases ANTI JOIN releases USING (repo_name, release_name)), false),
    ('commits', (SELECT count(*) FROM reached), (SELECT count(*) FROM valid_commits),
        (SELECT count(*) FROM valid_commits ANTI JOIN commits USING (repo_name, commit_hash)), false))
SELECT run_number, step, seen AS rows_seen, seen - storable AS rows_rejected,
    CASE WHEN is_always_new THEN storable WHEN run_number = 1 THEN lacking ELSE 0 END AS rows_added
FROM steps, (VALUES (1), (2)) runs(run_number)
"""

WAREHOUSE_RETENTION = """
WITH RECURSIVE
latest AS (
    SELECT repo_name, max(snapshot_id) AS snapshot_id
    FROM snapshots SEMI JOIN branches USING (repo_name, snapshot_id) GROUP BY ALL),
judged AS (
    SELECT s.*, s.snapshot_id < l.snapshot_id AND snapshot_timestamp < DATE '2025-06-15' - INTERVAL 90 DAY AS goes
    FROM snapshots s LEFT JOIN latest l USING (repo_name)),
tips AS (SELECT b.*, coalesce(goes, false) AS goes FROM branches b LEFT JOIN judged USING (repo_name, snapshot_id)),
reach(repo_name, commit_hash, goes) AS (
    (SELECT repo_name, commit_hash, goes FROM tips UNION SELECT repo_name, commit_hash, false FROM releases)
    UNION
    SELECT r.repo_name, commit_parent_hash, goes
    FROM reach r JOIN commits_parent_child e ON e.repo_name = r.repo_name AND commit_child_hash = commit_hash),
spared AS (
    SELECT repo_name
    FROM branches SEMI JOIN latest USING (repo_name, snapshot_id) ANTI JOIN commits USING (repo_name, commit_hash)),
abandoned AS (
    SELECT repo_name, commit_hash, true AS goes
    FROM reach JOIN commits USING (repo_name, commit_hash) ANTI JOIN spared USING (repo_name)
    WHERE release_timestamp IS NULL GROUP BY 1, 2 HAVING bool_and(reach.goes))
SELECT table_name, repo_name, count(*) FILTER (goes IS NOT true) AS rows_kept, count(*) FILTER (goes) AS rows_archived
FROM (
    SELECT 'snapshots' AS table_name, * FROM judged
    UNION BY NAME SELECT 'branches' AS table_name, * FROM tips
    UNION BY NAME SELECT 'releases' AS table_name, * FROM releases
    UNION BY NAME SELECT 'commits' AS table_name, * FROM commits LEFT JOIN abandoned USING (repo_name, commit_hash)
    UNION BY NAME SELECT 'commits_parent_child' AS table_name, e.*, goes FROM commits_parent_child e
        LEFT JOIN abandoned a ON a.repo_name = e.repo_name AND commit_hash = commit_child_hash)
GROUP BY ALL
"""
