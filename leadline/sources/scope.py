"""Prune a scan to any number of repositories, or to a subset of their rows.

The requested rows are summarized as two predicates of bounded size. Repository buckets enable partition pruning in
large folders, and a few key ranges enable page skipping within the sorted files. Both lose selectivity gradually as
more rows are requested, so there is no threshold at which pruning stops.

Hashes are uniformly distributed, so those requested across many repositories soon cover every page. That is cheap for
a small repository but expensive for a large one, so the largest get dedicated ranges built only from their own rows.
"""

from collections.abc import Callable, Sequence
from functools import cached_property
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    expr,
    lit,
    pmod,
    posexplode,
    struct,
    when,
)

from leadline.schemas import Table

REPO_BUCKET = "repo_bucket"

# A folder has at most 2 ** MAX_BUCKET_BITS buckets.
MAX_BUCKET_BITS = 16

RANGES_PER_COLUMN = 32

# Number of repositories treated as large, and the budget of extra ranges split among those that are in scope.
LARGE_REPOS = 8
RANGES_FOR_LARGE_REPOS = 64

# Values of the secondary column are hashed into this many cells. Only the min and max of each cell are collected.
VALUE_CELLS = 4096

# Spark parses, copies and prints every literal of an IN list at each planning step. Longer lists use a bitmap.
MAX_LISTED_NUMBERS = 1024

# An edge is scoped by its child commit.
COLUMN_ALIASES = {"commit_child_hash": "commit_hash"}

Range = tuple[str, str] | tuple[int, int]


def repo_bucket(bits: int) -> Column:
    """Return the repository's bucket ID among ``2 ** bits`` buckets.

    Bucket ``n`` splits into ``2n`` and ``2n + 1``, so one list of IDs prunes folders with any bucket count.
    """
    return expr(_bucket_sql(bits))


class RepoScope:
    """Scan predicates for the repositories in ``df``, which is evaluated lazily on first use.

    An optional secondary ``column`` of ``df`` also prunes tables in whose key it follows the repository. Repositories
    returned by ``large_repos`` (see ``get_largest_repos``) get separate ranges; this affects only how much is read.
    """

    def __init__(
        self,
        df: DataFrame,
        column: str | None = None,
        large_repos: Callable[[], Sequence[str]] = tuple,
    ):
        self._rows = df
        self._column = column
        self._large_repos = large_repos

    def partitions(self) -> Column:
        """Return the partition filter for a folder that is partitioned by repository bucket."""
        buckets = {
            cell >> shift
            for cell, _, _ in self._cells["repo_name"]
            for shift in range(MAX_BUCKET_BITS)
        }
        return _isin_condition(REPO_BUCKET, buckets)

    def rows(self, table: Table) -> Column:
        """Return a predicate on the key of ``table`` that matches a superset of the rows in scope."""
        repo_cells = self._cells["repo_name"]
        predicate = _isin_condition(
            _bucket_sql(MAX_BUCKET_BITS), {cell for cell, _, _ in repo_cells}
        )
        predicate &= expr(_ranges_sql("repo_name", repo_cells))
        for column in table.key[1:2]:
            if COLUMN_ALIASES.get(column, column) == self._column:
                predicate &= self._values(column)
        return predicate

    def _values(self, column: str) -> Column:
        repos, cells_by_repo = [None, *self._large], {}
        for cell in self._cells[self._column]:
            cells_by_repo.setdefault(repos[cell[0] // VALUE_CELLS], []).append(cell)
        shared_ranges = _ranges_sql(column, cells_by_repo.pop(None, []))
        clauses = [
            " AND ".join(
                [
                    *[f"repo_name != {_hex_literal(name)}" for name in cells_by_repo],
                    shared_ranges,
                ]
            )
        ]
        for name, cells in cells_by_repo.items():
            repo_ranges = _ranges_sql(
                column, cells, RANGES_FOR_LARGE_REPOS // len(cells_by_repo)
            )
            clauses.append(f"repo_name = {_hex_literal(name)} AND {repo_ranges}")
        return expr(" OR ".join(clauses))

    @cached_property
    def _large(self) -> Sequence[str]:
        return self._large_repos()

    @cached_property
    def _cells(self) -> dict[str, list[tuple]]:
        """The non-empty cells of each column as ``(cell, min, max)``. Each large repository has its own cells."""
        cell_exprs = {"repo_name": repo_bucket(MAX_BUCKET_BITS)}
        if self._column:
            repo_index = array_position(
                lit(list(self._large)).cast("array<string>"), col("repo_name")
            )
            cell_exprs[self._column] = (
                pmod(F.hash(self._column), lit(VALUE_CELLS)) + VALUE_CELLS * repo_index
            )
        cells_df = (
            self._rows.select(*cell_exprs)
            .dropna()
            .select("*", posexplode(array(*cell_exprs.values())))
        )
        values = [
            when(col("pos") == index, col(name))
            for index, name in enumerate(cell_exprs)
        ]
        stats = (
            cells_df.groupBy("pos", "col")
            .agg(*[struct(F.min(value), F.max(value)) for value in values])
            .collect()
        )
        return {
            name: [
                (cell, *bounds[index])
                for position, cell, *bounds in stats
                if position == index
            ]
            for index, name in enumerate(cell_exprs)
        }


def get_largest_repos(df: DataFrame, size: Column | str) -> list[str]:
    """Return the names of the top ``LARGE_REPOS`` repositories by total ``size``."""
    sizes_df = df.groupBy("repo_name").agg(F.sum(size).alias("size"))
    return [
        name
        for name, _ in sizes_df.orderBy(desc("size"), "repo_name").take(LARGE_REPOS)
    ]


def merge_ranges(ranges: list[Range], limit: int = RANGES_PER_COLUMN) -> list[Range]:
    """Merge ``ranges`` into at most ``limit`` covering ranges, closing gaps between the most similar values first."""
    disjoint = []
    for low, high in sorted(ranges):
        if disjoint and low <= disjoint[-1][1]:
            disjoint[-1] = disjoint[-1][0], max(high, disjoint[-1][1])
        else:
            disjoint.append((low, high))

    def similarity(index: int) -> int:
        prev_high = disjoint[index - 1][1]
        next_low = disjoint[index][0]
        return (
            len(commonprefix([prev_high, next_low]))
            if isinstance(prev_high, str)
            else prev_high - next_low
        )

    starts = (
        sorted([0, *sorted(range(1, len(disjoint)), key=similarity)[: limit - 1]])
        if disjoint
        else []
    )
    return [
        (disjoint[start][0], disjoint[end - 1][1])
        for start, end in zip(starts, [*starts[1:], len(disjoint)])
    ]


def _bucket_sql(bits: int) -> str:
    return f"int(shiftrightunsigned(xxhash64(repo_name), {64 - bits}) + {1 << bits})"


def _isin_condition(expression: str, values: set[int]) -> Column:
    """Build a membership predicate as SQL text, since the Column API would take several JVM calls per value."""
    if len(values) > MAX_LISTED_NUMBERS:
        bitmap = bytearray((2 << MAX_BUCKET_BITS) // 8)
        for value in values:
            bitmap[value // 8] |= 1 << value % 8
        byte_sql = f"substring(X'{bitmap.hex()}', shiftright({expression}, 3) + 1, 1)"
        return expr(f"getbit(int(conv(hex({byte_sql}), 16, 10)), {expression} & 7) = 1")
    return (
        expr(f"{expression} IN ({', '.join(map(str, sorted(values)))})")
        if values
        else lit(False)
    )


def _ranges_sql(column: str, cells: list[tuple], limit: int = RANGES_PER_COLUMN) -> str:
    ranges = merge_ranges([(low, high) for _, low, high in cells], limit)
    clauses = [
        f"{column} >= {_hex_literal(low)} AND {column} <= {_hex_literal(high)}"
        for low, high in ranges
    ]
    return f"({' OR '.join(clauses) or 'false'})"


def _hex_literal(value: str | int) -> str:
    """Format a SQL literal. Strings are hex-encoded so that they need no escaping."""
    return (
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else f"{value}L"
    )
