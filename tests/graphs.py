"""Commit graph generators and in-memory reference traversals for testing the distributed operators."""

import random
from datetime import datetime, timedelta

Graph = dict[str, list[str]]


def make_chain(length: int) -> Graph:
    return {f"c{n}": [f"c{n - 1}"] if n else [] for n in range(length)}


def make_diamonds(count: int) -> Graph:
    graph = {"m0": []}
    for n in range(count):
        graph |= {
            f"l{n}": [f"m{n}"],
            f"r{n}": [f"m{n}"],
            f"m{n + 1}": [f"l{n}", f"r{n}"],
        }
    return graph


def make_star(size: int) -> Graph:
    return {"hub": []} | {f"c{n}": ["hub"] for n in range(size)}


def make_random_history(
    rng: random.Random, size: int, max_lookback: int, merge_share: float = 0.3
) -> Graph:
    """Build a random DAG with parents at most ``max_lookback`` commits back. Some parents are missing or duplicated."""
    graph = {}
    for n in range(size):
        num_parents = (
            0
            if n == 0 or rng.random() < 0.01
            else rng.choice([2, 2, 3]) if rng.random() < merge_share else 1
        )
        parents = [
            f"c{rng.randrange(max(0, n - max_lookback), n)}" for _ in range(num_parents)
        ]
        graph[f"c{n}"] = [
            f"absent{n}" if rng.random() < 0.02 else parent for parent in parents
        ]
    return graph


def make_trunk_with_branches(rng: random.Random, length: int) -> Graph:
    """Build a trunk with a long-lived branch at every commit. Branches merge in the trunk; about half merge back."""
    graph = {}
    scheduled = [[] for _ in range(2 * length)]
    for n in range(length):
        graph[f"t{n}"] = [f"t{n - 1}"] * (n > 0) + [
            commit for commit in scheduled[n] if commit.startswith("u")
        ]
        graph[f"f{n}"] = [f"t{n}"]
        scheduled[n + rng.randrange(1, length // 2)].append(f"f{n}")
        for fork in [commit for commit in scheduled[n] if commit.startswith("f")]:
            graph[f"u{fork}"] = [fork, f"t{n}" if rng.random() < 0.95 else f"f{n}"]
            if rng.random() < 0.5:
                scheduled[n + rng.randrange(1, length // 2)].append(f"u{fork}")
    return graph


def random_commit_time(
    rng: random.Random, position: int, error_rate: float
) -> datetime | None:
    if rng.random() < error_rate:
        return rng.choice(
            [
                None,
                datetime(1970, 1, 1),
                datetime(2024, 1, 1) + timedelta(hours=rng.randrange(999)),
            ]
        )
    return datetime(2024, 1, 1) + timedelta(hours=position)


def history(graph: Graph, *starts: str) -> set[str]:
    visited, stack = set(), list(starts)
    while stack:
        commit = stack.pop()
        if commit in graph and commit not in visited:
            visited.add(commit)
            stack += graph[commit]
    return visited


def first_parent_chain(graph: Graph, start: str) -> list[str]:
    chain = [start]
    while graph[chain[-1]] and graph[chain[-1]][0] in graph:
        chain.append(graph[chain[-1]][0])
    return chain


def find_merge_bases(graph: Graph, left: str, right: str) -> set[str]:
    common = history(graph, left) & history(graph, right)
    return common - history(
        graph, *[parent for commit in common for parent in graph[commit]]
    )
