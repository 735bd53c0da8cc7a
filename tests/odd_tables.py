"""Generate small versions of all input and warehouse tables with many edge cases.

All data is synthetic, including the people and the malformed Git objects.
"""

import hashlib
import random
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from leadline import schemas
from tests import graphs
from tests.helpers import make_arrow_table, parse_ts

TABLES = (
    schemas.MIRRORS,
    schemas.GIT_OBJECTS,
    schemas.COMMIT_LOG,
    schemas.REFS,
    schemas.REF_SCANS,
    schemas.RESCAN_REFS,
    schemas.RESCAN_COMMITS,
    schemas.REPO_CHANGES,
    *schemas.WAREHOUSE_TABLES,
)

# Names that differ only in case or Unicode normalization, contain special characters, or test the length limit.
REPO_NAMES = [
    "api",
    "Api",
    "caf\u00e9",
    "cafe\u0301",
    "team/it's",
    "\uff21",
    "\U0001f680" * 100,
    "x" * 101,
]

BRANCH_NAMES = [
    "Main",
    "fix/1",
    "Fix/1",
    "fix/a/b",
    "/odd",
    "end/",
    "kit@1.0",
    "Ａ",
    "\U0001f680",
]
BRANCH_NAMES += ["b" * 89, "b" * 90]
PACKAGES = ["kit", "Kit", "", "@scope/ui", "a@b", "p" * 88]
VERSIONS = [
    "1",
    "1.2",
    "1.02",
    "1.2.0",
    "1.2.1",
    "1.2.2",
    "1.9",
    "1.10",
    "2.0.0",
    "2.0.1",
    ".1",
    "1..3",
    ".",
    "9" * 25,
]
OTHER_REFS = [
    "refs/tags/v1.2",
    "refs/tags/kit@1.2-rc1",
    "refs/tags/kit@",
    "refs/tags/kit@\u0661",
    "refs/pull/1/head",
]

# Boundary values for the rounding threshold, the supported timestamp range, DST transitions and reporting periods.
BOUNDARY_TIMESTAMPS = [
    parse_ts(text)
    for text in (
        "2024-12-31 23:59:29.998",
        "2024-12-31 23:59:29.999",
        "1899-12-31 23:59:29",
        "1899-12-31 23:59:45",
        "2079-06-06 23:59:29",
        "2079-06-06 23:59:45",
        "1969-12-31 23:59:40",
        "2024-03-10 02:30:00",
        "2024-03-31 00:59:45",
        "2024-10-27 00:59:45",
        "2024-05-31 23:59:50",
        "2024-06-15 00:00:00",
        "2025-06-15 00:00:00",
        "2025-07-31 23:59:50",
    )
]


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> Path:
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table.schema, rows_by_table.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return folder


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    rows_by_table = defaultdict(list)
    repo_names = REPO_NAMES + [f"repo-{i}" for i in range(8)]
    snapshot_ids = iter(rng.sample(range(1, 5000), 200))
    for repo in repo_names:
        graph, commit_times = _generate_history(rng, repo)
        rows_by_table["mirrors"].append(
            (f"{repo[:100]}-m", f"{len(rows_by_table['mirrors'])}.git")
        )
        rows_by_table["git_objects"] += _generate_git_objects(rng, repo)
        if repo in REPO_NAMES or rng.random() < 0.8:
            _add_scan(rows_by_table, rng, repo, graph, commit_times)
        if len(repo) <= schemas.MAX_TEXT_LENGTH and rng.random() < 0.85:
            _add_warehouse_rows(
                rows_by_table, rng, repo, graph, commit_times, snapshot_ids
            )
    new_names = [
        None,
        "",
        "n" * 101,
        "wanted",
        "API",
        *repo_names[:2],
        *[f"new-{i}" for i in range(9)],
    ]
    for change_id in range(30):
        change_type = rng.choice(["rename"] * 7 + ["delete", "Delete", None])
        requested_at = rng.choice(
            [None, parse_ts("2025-06-01"), parse_ts("2025-06-02")]
        )
        repo = rng.choice([*repo_names, "unknown"])
        rows_by_table["repo_changes"].append(
            (change_id, repo, change_type, rng.choice(new_names), requested_at)
        )
    for table_name in ("git_objects", "commit_log", "refs", "ref_scans"):
        rows_by_table[table_name] += rng.choices(
            rows_by_table[table_name], k=len(rows_by_table[table_name]) // 5
        )
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    _add_rescan(rows_by_table, rng)
    return rows_by_table


def _hash(*parts: object) -> str:
    return hashlib.sha1(repr(parts).encode()).hexdigest()


def _generate_history(
    rng: random.Random, repo: str
) -> tuple[graphs.Graph, dict[str, datetime | None]]:
    """Generate a commit graph and timestamps. The earliest commits use shared hash pools to simulate nested forks."""
    topology = graphs.make_random_history(rng, rng.choice([1, 8, 40, 60]), 6)
    pools = [rng.randrange(20) for _ in range(2)]
    pool_by_commit = {f"c{i}": pools[i // 2] for i in range(4)}

    def hash_commit(commit: str) -> str:
        return _hash(commit, pool_by_commit.get(commit, repo))

    graph = {
        hash_commit(commit): list(map(hash_commit, parents))
        for commit, parents in topology.items()
    }
    timestamp = parse_ts("2023-11-01") + timedelta(days=rng.randrange(300))
    commit_times = {}
    for commit in graph:
        timestamp += rng.choice(
            [
                timedelta(0),
                timedelta(days=14),
                timedelta(milliseconds=rng.randrange(-(10**8), 10**9)),
            ]
        )
        commit_times[commit] = (
            rng.choice([None, None, None, *BOUNDARY_TIMESTAMPS])
            if rng.random() < 0.25
            else timestamp
        )
    return graph, commit_times


def _generate_listing(
    rng: random.Random, commits: list[str], previous_listing: dict | None = None
) -> dict[str, tuple[str, str | None]]:
    """Map random ref names to (object ID, commit ID), keeping most refs in ``previous_listing`` unchanged."""
    names = [f"refs/heads/{name}" for name in rng.sample(BRANCH_NAMES, 4)] + rng.sample(
        OTHER_REFS, 2
    )
    packages = rng.sample(PACKAGES, 2)
    names += [
        f"refs/tags/{rng.choice(packages)}@{rng.choice(VERSIONS)}"
        for _ in range(rng.choice([0, 5, 12]))
    ]
    targets = {
        name: rng.choice([None, _hash("unknown")] if rng.random() < 0.1 else commits)
        for name in names
    }
    if rng.random() < 0.85:
        targets["refs/heads/main"] = rng.choice(commits[-4:])
    listing = {}
    for name, commit in targets.items():
        is_lightweight = commit and rng.random() < 0.7
        listing[name] = (commit if is_lightweight else _hash(rng.random()), commit)
    for name, (object_id, commit) in (previous_listing or {}).items():
        new_commit = rng.choice(commits)
        if next_ids := rng.choice(
            [(object_id, commit)] * 6
            + [(new_commit, new_commit), (_hash(name, "again"), commit), None]
        ):
            listing[name] = next_ids
    return listing


def _add_scan(
    rows_by_table: dict,
    rng: random.Random,
    repo: str,
    graph: graphs.Graph,
    commit_times: dict,
) -> None:
    rows_by_table["commit_log"] += [
        (repo, commit, commit_times[commit], parents)
        for commit, parents in graph.items()
    ]
    listing, scanned_at = None, parse_ts("2025-03-09 02:59:29.998")
    for _ in range(rng.choice([0, 2, 4])):
        listing = _generate_listing(rng, list(graph), listing)
        rows_by_table["ref_scans"] += [
            (repo, scanned_at, name, *ids) for name, ids in listing.items()
        ]
        scanned_at += rng.choice([timedelta(milliseconds=1), timedelta(days=9)])
    if repo in REPO_NAMES or rng.random() < 0.8:
        rows_by_table["refs"] += [
            (repo, name, *ids)
            for name, ids in _generate_listing(rng, list(graph), listing).items()
        ]


def _add_rescan(rows_by_table: dict, rng: random.Random) -> None:
    """Add rescan rows covering unchanged refs, conflicting commits, late-arriving parents and updated refs."""
    unchanged_repo, conflicting_repo, backfilled_repo, *other_repos = REPO_NAMES
    rows_by_table["rescan_refs"] += [
        row for row in rows_by_table["refs"] if row[0] == unchanged_repo
    ]
    for repo, commit, timestamp, parents in rows_by_table["commit_log"]:
        if repo == conflicting_repo:
            rows_by_table["rescan_commits"] += [
                (repo, commit, parse_ts("2020-01-01"), []),
                ("new fork", commit, timestamp, parents),
            ]
        if repo == backfilled_repo:
            rows_by_table["rescan_commits"] += [
                (repo, parent, parse_ts("2023-01-01"), []) for parent in parents
            ]
    for repo in [*other_repos[1:], "new fork"]:
        commits = sorted(
            {
                row[1]
                for row in rows_by_table["commit_log"] + rows_by_table["rescan_commits"]
                if row[0] == repo
            }
        )
        previous_listing = {
            row[1]: row[2:] for row in rows_by_table["refs"] if row[0] == repo
        }
        rows_by_table["rescan_refs"] += [
            (repo, name, *ids)
            for name, ids in _generate_listing(rng, commits, previous_listing).items()
        ]


def _add_warehouse_rows(
    rows_by_table: dict,
    rng: random.Random,
    repo: str,
    graph: graphs.Graph,
    commit_times: dict,
    snapshot_ids,
) -> None:
    def get_warehouse_time(commit: str) -> datetime:
        timestamp = (commit_times.get(commit) or parse_ts("1970-01-01")).replace(
            second=0, microsecond=0
        )
        return min(max(timestamp, schemas.EARLIEST_TIME), schemas.LATEST_TIME)

    commits = list(graph)
    current_listing = {
        row[1]: row[2:] for row in rows_by_table["refs"] if row[0] == repo
    }
    if rng.random() < 0.85:
        rows_by_table["repos"].append((repo,))
    for position, commit in enumerate(commits):
        if rng.random() < 0.92:
            release_commit = commits[min(position // 5 * 5 + 4, len(commits) - 1)]
            rows_by_table["commits"].append(
                (
                    repo,
                    commit,
                    get_warehouse_time(commit),
                    get_warehouse_time(release_commit) if rng.random() < 0.8 else None,
                )
            )
        rows_by_table["commits_parent_child"] += [
            (repo, commit, p)
            for p in dict.fromkeys(graph[commit])
            if rng.random() < 0.95
        ]

    listing, snapshot_time, releases = (
        current_listing,
        parse_ts("2025-01-31 23:59") + timedelta(days=rng.randrange(100)),
        {},
    )
    for snapshot_id in sorted(
        next(snapshot_ids) for _ in range(rng.choice([0, 1, 5, 8]))
    ):
        listing = _generate_listing(rng, commits, listing)
        valid_refs = {
            name: ids
            for name, ids in listing.items()
            if ids[1] and len(name) <= schemas.MAX_TEXT_LENGTH
        }
        releases = {
            name: ids
            for name, ids in valid_refs.items()
            if name.startswith("refs/tags/")
        } | releases
        snapshot_time += timedelta(minutes=rng.choice([0, 1, 20_000, -3000]))
        if rng.random() < 0.9:
            rows_by_table["snapshots"].append((repo, snapshot_id, snapshot_time))
        if rng.random() < 0.85:
            heads = {
                name: commit
                for name, (_, commit) in valid_refs.items()
                if name.startswith("refs/heads/")
            }
            rows_by_table["branches"] += [
                (repo, snapshot_id, *head) for head in heads.items()
            ]
    for name, (object_id, commit) in releases.items():
        rows_by_table["releases"].append(
            (repo, name, get_warehouse_time(commit), commit, object_id)
        )


def _generate_git_objects(rng: random.Random, repo: str) -> list[tuple]:
    def generate_signature(role: str) -> str:
        timestamp = rng.choice(
            [f"{rng.randrange(2 * 10**9)} {rng.choice(['+0000', '-0330'])}"] * 4
            + ["yesterday"]
        )
        return rng.choice(
            [f"{role} Pat Doe <pat@example.invalid> {timestamp}\n"] * 5 + [""]
        )

    message = "\ntag decoy\nobject decoy\nauthor A <a@example.invalid> 1 +0000\ntagger A <a@example.invalid> 2 +0000\n"
    objects = [(_hash("tree"), "tree", "")]
    for i in range(3):
        objects.append(
            (
                _hash("commit", i),
                "commit",
                f"tree {_hash('tree')}\n{generate_signature('author')}{message}",
            )
        )
    for i in range(8):
        target = rng.choice(
            [objects[-1][0], objects[-1][0], rng.choice(objects)[0], _hash("absent")]
        )
        body = f"object {target}\ntag kit@{i}\n{generate_signature('tagger')}{message}"
        objects.append((_hash("tag", i), "tag", body))
    return [(repo, *git_object) for git_object in objects]
