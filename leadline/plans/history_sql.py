"""Reference SQL for the queries in ``history``."""

from leadline.plans.common_sql import (
    IS_BRANCH,
    IS_MAIN,
    IS_RELEASE,
    LEAD_DAYS,
    history,
    days_between,
    round_to_minute,
    integer_mean,
)

BRANCH_REFS = f"SELECT DISTINCT * FROM refs WHERE {IS_BRANCH}"

TAG_REFS = "SELECT DISTINCT * FROM refs WHERE starts_with(ref_name, 'refs/tags/')"

RELEASE_TAGS = f"SELECT DISTINCT * FROM refs WHERE {IS_RELEASE}"

REF_COMMIT_TIME = f"{history()} SELECT repo_name, ref_name, object_id, commit_hash, ref_ts AS author_ts FROM timed_refs"

REF_CLASSIFICATION = f"""{history()}
SELECT repo_name, ref_name,
    CASE WHEN {IS_BRANCH} THEN 'branch' WHEN {IS_RELEASE} THEN 'release'
        WHEN starts_with(ref_name, 'refs/tags/') THEN 'tag' ELSE 'other' END AS ref_kind,
    commit_hash, commit_known, ref_ts AS author_ts
FROM timed_refs
"""

RELEASE_ROWS = f"""{history()}
SELECT repo_name, ref_name AS release_name, commit_hash, object_id AS ref_object_id, ref_ts AS author_ts,
    {round_to_minute("timezone('Europe/Berlin', timezone('UTC', ref_ts))")} AS release_timestamp
FROM dated_releases
"""

REFS_BY_DATE = f"""{history()}
SELECT repo_name, ref_name, if({IS_BRANCH}, 'branch', 'tag') AS ref_kind, ref_ts AS author_ts,
    row_number() OVER (PARTITION BY repo_name, {IS_BRANCH} ORDER BY ref_ts NULLS LAST, ref_name) AS date_rank
FROM timed_refs WHERE {IS_BRANCH} OR starts_with(ref_name, 'refs/tags/')
"""

ROOT_PRIORITY = f"{history()} SELECT * FROM roots"

TIMESTAMP_ROUNDING = f"""
SELECT DISTINCT repo_name, commit_hash, author_ts, {round_to_minute("author_ts")} AS commit_timestamp FROM commit_log
"""

_REF_REACH = """
ref_reach AS (
    SELECT h.*, ref_name, ref_ts FROM reach h JOIN timed_refs r ON r.repo_name = h.repo_name AND r.commit_hash = h.tip)
"""

COMMIT_ANCESTORS = f"{history()}, {_REF_REACH} SELECT repo_name, commit_hash, author_ts FROM ref_reach WHERE {IS_MAIN}"

COMMIT_RANGE = f"{COMMIT_ANCESTORS} EXCEPT SELECT repo_name, commit_hash, author_ts FROM ref_reach WHERE {IS_RELEASE}"

UNREACHABLE_COMMITS = f"""{history()}, {_REF_REACH}
SELECT repo_name, commit_hash, log.author_ts, count(ref_name) > 0 AS held_by_other_ref
FROM log LEFT JOIN ref_reach USING (repo_name, commit_hash)
GROUP BY 1, 2, 3
HAVING count(*) FILTER ({IS_BRANCH} OR ({IS_RELEASE} AND ref_ts IS NOT NULL)) = 0
"""

RELEASE_ATTRIBUTION = f"""{history()}
SELECT repo_name, commit_hash, commit_timestamp, root_name, release_timestamp FROM claimed WHERE is_release
"""

BRANCH_ATTRIBUTION = f"""{history()}
SELECT repo_name, commit_hash, commit_timestamp, root_name FROM claimed WHERE NOT is_release
"""

COMMITS_PER_ROOT = f"""{history()}
SELECT repo_name, root_name, roots.is_release, count(claimed.commit_hash) AS commit_count
FROM roots LEFT JOIN claimed USING (repo_name, root_name) GROUP BY 1, 2, 3
"""

COMMIT_PARENT_EDGES = f"""{history()}
SELECT repo_name, commit_hash AS commit_child_hash, parent AS commit_parent_hash
FROM claimed JOIN links USING (repo_name, commit_hash)
"""

HISTORY_TO_LEAD_TIME = f"""{history()}
SELECT repo_name, month(release_timestamp)::INT AS month, count(*) AS commit_count,
    {integer_mean(LEAD_DAYS)} AS average_lead_time
FROM claimed WHERE is_release GROUP BY 1, 2
"""

_EARLIEST_LISTINGS = "(SELECT * FROM ref_scans QUALIFY scanned_at = min(scanned_at) OVER (PARTITION BY repo_name))"

ATTRIBUTION_REFRESH = f"""
SELECT repo_name, commit_hash,
    CASE WHEN o.root_name IS NULL THEN 'released' WHEN n.root_name IS NULL THEN 'withdrawn'
        WHEN o.root_name <> n.root_name THEN 'reassigned' ELSE 'retimed' END AS change_kind,
    o.root_name AS old_release, o.root_ts AS old_release_ts, n.root_name AS new_release, n.root_ts AS new_release_ts
FROM ({history(_EARLIEST_LISTINGS)} SELECT * FROM claimed WHERE is_release) o
FULL JOIN ({history()} SELECT * FROM claimed WHERE is_release) n USING (repo_name, commit_hash)
WHERE (o.root_name IS DISTINCT FROM n.root_name OR o.root_ts <> n.root_ts)
    AND repo_name IN (SELECT repo_name FROM refs INTERSECT SELECT repo_name FROM ref_scans)
"""

PACKAGE_ATTRIBUTION = f"""{history()},
packaged AS (SELECT *, regexp_extract(ref_name, '^refs/tags/(.*)@', 1) AS package FROM dated_releases),
shares AS (
    SELECT r.repo_name, ref_name, {days_between("author_ts", "ref_ts")} AS days
    FROM packaged r JOIN reach h ON h.repo_name = r.repo_name AND h.tip = r.commit_hash
    WHERE author_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.repo_name, package, h.commit_hash ORDER BY ref_ts, ref_name) = 1)
SELECT repo_name, ref_name AS release_name, package, count(days) AS commit_count,
    {integer_mean("days")} AS average_lead_time
FROM packaged LEFT JOIN shares USING (repo_name, ref_name) GROUP BY 1, 2, 3
"""

RELEASE_LINEAGE = f"""{history()},
tagged AS (SELECT repo_name, commit_hash, min(ref_name) AS name, min(ref_ts) AS ts FROM dated_releases GROUP BY 1, 2),
descent(repo_name, origin, commit_hash, distance) AS (
    SELECT repo_name, commit_hash, commit_hash, 0::BIGINT FROM tagged
    UNION ALL
    SELECT repo_name, origin, parents[1], distance + 1
    FROM descent JOIN log USING (repo_name, commit_hash) LEFT JOIN tagged USING (repo_name, commit_hash)
    WHERE distance = 0 OR name IS NULL),
found AS (
    SELECT repo_name, origin AS commit_hash, name, ts, distance
    FROM descent JOIN tagged USING (repo_name, commit_hash) WHERE distance > 0)
SELECT repo_name, ref_name AS release_name, ref_ts AS release_ts, name AS previous_release, distance,
    ref_ts < ts AS out_of_order
FROM dated_releases LEFT JOIN found USING (repo_name, commit_hash)
"""

RELEASE_HISTORY_SIZE = f"""{history()}, {_REF_REACH}
SELECT repo_name, ref_name AS release_name, ref_ts AS release_ts, count(*) AS history_size
FROM ref_reach WHERE {IS_RELEASE} AND ref_ts IS NOT NULL GROUP BY 1, 2, 3
"""

MAINLINE_INTEGRATION = f"""{history()},
descent(repo_name, commit_hash, steps) AS (
    SELECT repo_name, commit_hash, 0 FROM timed_refs WHERE {IS_MAIN}
    UNION ALL
    SELECT repo_name, parents[1], steps + 1 FROM descent JOIN log USING (repo_name, commit_hash)),
mainline AS (
    SELECT repo_name, commit_hash, author_ts, row_number() OVER (PARTITION BY repo_name ORDER BY steps DESC) AS place
    FROM descent JOIN log USING (repo_name, commit_hash)),
side_links AS (SELECT * FROM links l ANTI JOIN mainline m ON m.repo_name = l.repo_name AND m.commit_hash = l.parent),
brought(repo_name, commit_hash, place) AS (
    SELECT repo_name, commit_hash, place FROM mainline
    UNION
    SELECT repo_name, parent, place FROM brought JOIN side_links USING (repo_name, commit_hash)),
landed AS (
    SELECT repo_name, commit_hash, author_ts, min(place) AS place
    FROM brought JOIN log USING (repo_name, commit_hash) GROUP BY 1, 2, 3)
SELECT repo_name, c.commit_hash, m.commit_hash AS landed_in, place AS landed_position,
    {days_between("c.author_ts", "m.author_ts")} AS wait_days
FROM landed c JOIN mainline m USING (repo_name, place)
"""

_MAIN_COMPARISON_CTES = f"""{history()}, {_REF_REACH},
on_main AS (SELECT repo_name, commit_hash, true AS shared FROM ref_reach WHERE {IS_MAIN}),
on_branch AS (
    SELECT * FROM ref_reach LEFT JOIN on_main USING (repo_name, commit_hash) WHERE {IS_BRANCH} AND NOT {IS_MAIN})
"""

BRANCH_AHEAD_BEHIND = f"""{_MAIN_COMPARISON_CTES}
SELECT repo_name, ref_name AS branch_name, count(*) - count(shared) AS ahead, min(size) - count(shared) AS behind,
    count(*) = count(shared) AS is_merged
FROM on_branch JOIN (SELECT repo_name, count(*) AS size FROM on_main GROUP BY 1) USING (repo_name) GROUP BY 1, 2
"""

BRANCH_MERGE_BASE = f"""{_MAIN_COMPARISON_CTES},
bases AS (
    SELECT repo_name, ref_name, commit_hash FROM on_branch WHERE shared
    EXCEPT
    SELECT repo_name, ref_name, parent FROM on_branch JOIN links USING (repo_name, commit_hash) WHERE shared)
SELECT repo_name, ref_name AS branch_name, commit_hash AS base_hash, author_ts AS base_ts
FROM bases JOIN log USING (repo_name, commit_hash)
"""

ANNOTATED_TAG_PEEL = r"""
WITH RECURSIVE
headers AS (
    SELECT DISTINCT repo_name, object_id, object_type, split_part(body, e'\n\n', 1) AS header FROM git_objects),
fields AS (
    SELECT repo_name, object_id, object_type,
        nullif(regexp_extract(header, '(?m)^tag (.*)$', 1), '') AS tag_name,
        regexp_extract(header, '(?m)^object (.*)$', 1) AS points_at,
        try_cast(regexp_extract(header, '(?m)^tagger .*> (-?[0-9]+)', 1) AS BIGINT) AS tagged,
        try_cast(regexp_extract(header, '(?m)^author .*> (-?[0-9]+)', 1) AS BIGINT) AS authored
    FROM headers),
tags AS (SELECT * FROM fields WHERE object_type = 'tag'),
peel(repo_name, object_id, target_id, tag_depth) AS (
    SELECT repo_name, object_id, points_at, 1 FROM tags
    UNION ALL
    SELECT p.repo_name, p.object_id, t.points_at, tag_depth + 1
    FROM peel p JOIN tags t ON t.repo_name = p.repo_name AND t.object_id = p.target_id)
SELECT p.repo_name, p.object_id, t.tag_name, target_id, f.object_type AS target_type, tag_depth,
    make_timestamp(t.tagged * 1000000) AS tagged_at,
    if(f.object_type = 'commit', t.tagged - f.authored, NULL) AS lag_seconds
FROM peel p JOIN tags t USING (repo_name, object_id)
LEFT JOIN fields f ON f.repo_name = p.repo_name AND f.object_id = p.target_id
WHERE f.object_type IS DISTINCT FROM 'tag'
"""

HISTORY_QUALITY = """
WITH log AS (SELECT repo_name, commit_hash, author_ts, parents, count(*) AS copies FROM commit_log GROUP BY ALL),
links AS (SELECT repo_name, commit_hash, author_ts, unnest(parents) AS parent FROM log),
flags AS (
    SELECT c.repo_name, c.commit_hash, bool_or(p.commit_hash IS NULL) AS shallow,
        bool_or(c.author_ts < p.author_ts) AS backdated
    FROM links c LEFT JOIN log p ON p.repo_name = c.repo_name AND p.commit_hash = c.parent GROUP BY 1, 2)
SELECT repo_name, count(*) AS commit_count, sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (len(parents) = 0) AS initial_commits,
    count(*) FILTER (list_unique(parents) > 1) AS merge_commits,
    count(*) FILTER (author_ts IS NULL) AS undated_commits,
    count(*) FILTER (author_ts > TIMESTAMP '2025-06-15 02:00:00') AS future_commits,
    count(*) FILTER (shallow) AS shallow_commits, count(*) FILTER (backdated) AS backdated_commits
FROM log LEFT JOIN flags USING (repo_name, commit_hash) GROUP BY 1
"""

FORK_OVERLAP = """
WITH log AS (SELECT *, count(*) OVER (PARTITION BY repo_name) AS size FROM (SELECT DISTINCT * FROM commit_log))
SELECT a.repo_name AS repo_a, b.repo_name AS repo_b, count(*) AS shared_commits, min(a.size) - count(*) AS only_a,
    min(b.size) - count(*) AS only_b, max(greatest(a.author_ts, b.author_ts)) AS last_shared
FROM log a JOIN log b ON a.commit_hash = b.commit_hash AND a.repo_name < b.repo_name GROUP BY 1, 2
"""

FORK_FAMILIES = """
WITH RECURSIVE
log AS (
    SELECT *, count(*) OVER (PARTITION BY commit_hash) AS holders
    FROM (SELECT DISTINCT repo_name, commit_hash FROM commit_log)),
linked AS (SELECT DISTINCT a.repo_name, b.repo_name AS other FROM log a JOIN log b USING (commit_hash)),
related(repo_name, other) AS (
    SELECT * FROM linked UNION SELECT r.repo_name, l.other FROM related r JOIN linked l ON l.repo_name = r.other),
members AS (SELECT repo_name, min(other) AS family, count(*) AS family_size FROM related GROUP BY 1),
totals AS (
    SELECT family, count(DISTINCT commit_hash) AS family_commits FROM members JOIN log USING (repo_name) GROUP BY 1)
SELECT repo_name, family, family_size, family_commits, count(*) FILTER (holders = 1) AS own_commits
FROM members JOIN totals USING (family) JOIN log USING (repo_name) GROUP BY 1, 2, 3, 4
"""

BRANCH_REWRITES = f"""
WITH RECURSIVE
log AS (FROM commit_log UNION FROM rescan_commits ANTI JOIN commit_log USING (repo_name, commit_hash)),
links AS (SELECT repo_name, commit_hash, unnest(parents) AS parent FROM log),
listed AS (
    SELECT DISTINCT repo_name, ref_name, commit_hash,
        dense_rank() OVER (PARTITION BY repo_name ORDER BY scan, scanned_at) AS listing_number
    FROM (SELECT *, 0 AS scan FROM ref_scans UNION ALL BY NAME SELECT *, 1 AS scan FROM refs
          UNION ALL BY NAME SELECT *, 2 AS scan FROM rescan_refs)),
moves AS (
    SELECT repo_name, ref_name AS branch_name, n.listing_number, o.commit_hash AS old_commit,
        n.commit_hash AS new_commit
    FROM listed o JOIN listed n USING (repo_name, ref_name)
    WHERE {IS_BRANCH} AND n.listing_number = o.listing_number + 1 AND n.commit_hash <> o.commit_hash),
walked(repo_name, old_commit, new_commit, side, commit_hash) AS (
    SELECT repo_name, old_commit, new_commit, unnest([1, 2]), unnest([old_commit, new_commit]) FROM moves
    UNION
    SELECT repo_name, old_commit, new_commit, side, parent FROM walked JOIN links USING (repo_name, commit_hash)),
counted AS (
    SELECT repo_name, old_commit, new_commit, count(*) FILTER (sides = 2) AS commits_gained,
        count(*) FILTER (sides = 1) AS commits_lost
    FROM (SELECT * EXCLUDE side, bit_or(side) AS sides FROM walked SEMI JOIN log USING (repo_name, commit_hash)
          GROUP BY ALL)
    GROUP BY ALL HAVING bit_or(sides) = 3)
SELECT *, CASE WHEN commits_lost IS NULL THEN 'unknown' WHEN commits_lost = 0 THEN 'fast_forward'
    WHEN commits_gained = 0 THEN 'rewind' ELSE 'rewrite' END AS move_kind
FROM moves LEFT JOIN counted USING (repo_name, old_commit, new_commit)
"""
