"""A folder of Parquet tables with atomic multi-table commits.

Spark writes every change to a new folder. A small numbered version file then lists the folders that make up
each table, and readers use the latest version file. An interrupted job therefore changes nothing, and a
DataFrame read before a commit stays valid after it, until ``expire`` is called.

A table that is not listed in a version file falls back to a plain ``<table>.parquet``, so any folder of Parquet
tables can be opened as a store.
"""

import copy
import json
import threading
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache, reduce
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from leadline.cluster import run_concurrently, estimate_scan_bytes
from leadline.operators.joins import prefilter_by_keys
from leadline.operators.merging import get_changed_rows, with_merge_outcome
from leadline.schemas import Table
from leadline.sources.files import OwnFolder, SharedPath
from leadline.sources.layout import (
    BY_REPO,
    TableFolders,
    compute_bucket_bits,
    create_view,
    assign_buckets,
    repartition_by_key_range,
    read_key_log,
    read_latest_patches,
    read_rows,
    write_sorted,
)
from leadline.sources.scope import REPO_BUCKET, RepoScope, get_largest_repos

# An upsert writes only the changed rows, as a patch. At this many patches, the newest are compacted into the next.
MAX_PATCHES = 16

# The newest appended folders are also compacted once this many are smaller than a bucket. Larger ones are left as is.
MAX_SMALL_APPENDS = 16

# Multiple patches whose total size exceeds this fraction of the base table are compacted into it.
MAX_PATCH_SHARE = 0.5


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the store after this one had opened it."""


@dataclass(frozen=True)
class Change:
    """Rows to append to a table, upsert by key, or replace the whole table with.

    An upsert may also list keys to delete in ``removed``. ``size`` is the estimated size of the rows in bytes, if known.
    """

    kind: Literal["append", "upsert", "replace"]
    table: Table
    rows: DataFrame
    removed: DataFrame | None = None
    size: int = 0

    def sized_like(self, source_df: DataFrame) -> "Change":
        """Return a copy with ``size`` estimated from ``source_df``, so that a large change is written only once."""
        return replace(self, size=estimate_scan_bytes(self.table.conform(source_df)))

    @classmethod
    def between(
        cls, table: Table, existing_df: DataFrame, desired_df: DataFrame
    ) -> "Change":
        """Return the inserts, updates and deletes that turn the rows in ``existing_df`` into ``desired_df``."""
        desired_df = table.conform(desired_df)
        deleted_df = existing_df.join(desired_df, table.key, "left_anti")
        return cls(
            "upsert",
            table,
            get_changed_rows(desired_df, existing_df, table.key),
            removed=deleted_df,
        )


class Store:
    """A snapshot of the tables at ``location``, as of opening it or of the last commit made through this instance.

    ``progress`` holds each job's checkpoint, such as the last batch of a stream. ``sql_schemas`` lists the catalog
    schemas whose views are refreshed on every commit. Only one writer is supported at a time.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._committing = threading.Lock()
        self._root = SharedPath(spark, location)
        self._log = self._root / "_versions"
        self._written: list[OwnFolder] = []
        self._scanned_serials: dict[TableFolders, int] = {}
        self.location = str(self._root)
        self.scope: RepoScope | None = None
        self._large_repos: Callable[[], Sequence[str]] = tuple
        versions = [
            int(name.removesuffix(".json"))
            for name in self._log.names()
            if name.endswith(".json")
        ]
        self._open(max(versions, default=0))

    def refresh(self) -> None:
        """Advance to the latest version, picking up commits from other writers."""
        with self._committing:
            while self._version_file(self.version + 1).exists():
                self._open(self.version + 1)

    def check_reachable(self) -> None:
        """Fail fast with ``OSError`` if the location is not writable."""
        self._log.make_folder()

    def tables(self, *plain_tables: Table) -> list[Table]:
        """Return all committed tables, plus those of ``plain_tables`` that exist here as plain Parquet files."""
        committed = {
            name: Table(
                name,
                StructType.fromJson(entry["schema"]),
                entry["key"],
                entry["serial"],
            )
            for name, entry in self._entries.items()
            if "schema" in entry
        }
        return list(
            (
                committed
                | {table.name: table for table in plain_tables if self.has(table)}
            ).values()
        )

    def folders(self, table: Table) -> TableFolders:
        def resolve_paths(paths: list[str]) -> tuple[str, ...]:
            return tuple(
                self.location + path[1:] if path.startswith("./") else path
                for path in paths
            )

        if entry := self._entries.get(table.name):
            folders = TableFolders(
                **{name: entry[name] for name in TableFolders._fields if name in entry}
            )
            return folders._replace(
                base=resolve_paths(folders.base), patches=resolve_paths(folders.patches)
            )
        plain_path = self._root / f"{table.name}.parquet"
        return (
            TableFolders((str(plain_path),))
            if plain_path.exists()
            else TableFolders(last_serial=0)
        )

    def has(self, table: Table) -> bool:
        return bool(self.folders(table).base)

    def manages(self, table: Table) -> bool:
        """Return whether the table was committed here, so its files are immutable. A plain table's files may change."""
        return table.name in self._entries

    def require(self, *tables: Table) -> "Store":
        """Return this store, or raise if a table is missing, so that a mistyped location does not read as empty."""
        if missing := [table.name for table in tables if not self.has(table)]:
            raise FileNotFoundError(
                f"{self.location} has no table {', '.join(missing)}"
            )
        return self

    def within(self, scope: RepoScope) -> "Store":
        """Return a view for planning changes limited to ``scope``. Its reads prune most other rows."""
        view = copy.copy(self)
        view.scope = scope
        return view

    def around(self, df: DataFrame, column: str = "commit_hash") -> "Store":
        """Return a view scoped to the repositories and ``column`` values in ``df``."""
        return self.within(RepoScope(df, column, self._large_repos))

    def sized_by(self, table: Table, size: Column | str) -> "Store":
        """Return a view whose ``around`` prunes the largest repositories, by ``size`` in ``table``, separately."""
        view = copy.copy(self)
        if self.has(table):
            view._large_repos = cache(lambda: get_largest_repos(self.read(table), size))
        return view

    def showing(self, staged: dict[Table, TableFolders]) -> "Store":
        """Return a view that reads the ``staged`` tables as if they were already published."""
        view = copy.copy(self)
        view._entries = self._entries | {
            table.name: self._entry(table, folders) for table, folders in staged.items()
        }
        return view

    def read(self, table: Table) -> DataFrame:
        """Read the table. The result is empty if the table was never written."""
        return read_rows(self.spark, table, self.folders(table), self.scope)

    def key_log(self, table: Table) -> DataFrame:
        """Return the table's ``read_key_log``, for lookups that already group by key and can apply patches there."""
        return read_key_log(self.spark, table, self.folders(table), self.scope)

    def read_all(self, *tables: Table) -> list[DataFrame]:
        return [self.read(table) for table in tables]

    def last_serial(self, table: Table) -> int:
        """Return the high-water mark of the table's serial column. Only data not written by a store is scanned."""
        return self._last_serial(table, self.folders(table))

    def inserting(self, table: Table, df: DataFrame) -> Change:
        """Return a change that inserts the rows of ``df`` with new keys and leaves existing rows unchanged."""
        existing_df = prefilter_by_keys(self.read(table), df, table.key)
        return Change("append", table, df.join(existing_df, table.key, "left_anti"))

    def merging(self, table: Table, df: DataFrame) -> Change:
        """Return a change that upserts ``df`` by key. Unchanged rows are not rewritten.

        The remaining rows have an ``outcome`` column, which is ``inserted`` or ``updated``.
        """
        outcome_df = with_merge_outcome(
            table.conform(df),
            prefilter_by_keys(self.read(table), df, table.key),
            table.key,
        )
        return Change("upsert", table, outcome_df.where(col("outcome") != "unchanged"))

    def adopt(self, source: "Store", *tables: Table) -> None:
        """Shallow-clone these tables from ``source``, sharing their files without modifying them."""
        source.require(*tables)
        self.publish({table: source.folders(table) for table in tables})

    def commit(
        self, changes: Iterable[Change], progress: dict[str, Any] | None = None
    ) -> None:
        with self._committing:
            self.publish(self.stage(changes), progress)

    def commit_in_parts(self, parts: Collection[Iterable[Change]]) -> None:
        """Atomically commit parts that change different tables. Each is written once it has yielded its changes."""
        with self._committing:
            with self.tentatively():
                staged_parts = run_concurrently(self.spark, self._write_all, parts)
                staged = {
                    table: folders
                    for part in staged_parts
                    for table, folders in part.items()
                }
                if len({table.name for table in staged}) < sum(map(len, staged_parts)):
                    raise ValueError(
                        "Several parts of one commit change the same table"
                    )
            self.publish(staged)

    def stage(self, changes: Iterable[Change]) -> dict[Table, TableFolders]:
        """Write the changes without publishing them. Each table accepts either one change or multiple appends.

        If any write fails, the others are rolled back.
        """
        with self.tentatively():
            return self._write_all(changes)

    @contextmanager
    def tentatively(self) -> Iterator[None]:
        """Roll back everything staged in this block if it raises."""
        savepoint = len(self._written)
        try:
            yield
        except Exception:
            while len(self._written) > savepoint:
                self._written.pop().remove()
            raise

    def compact(self, join_buckets: dict[Table, int]) -> None:
        """Rewrite each table as one deduplicated, key-sorted folder with the given bucket count (0 for none)."""

        def compact_table(table: Table) -> TableFolders:
            current = self.folders(table)
            df = self.read(table)
            num_buckets = join_buckets[table]
            if not num_buckets:
                df = repartition_by_key_range(
                    df,
                    table,
                    compute_bucket_bits(
                        self.spark, self._size(current.base + current.patches)
                    ),
                )
            path = str(self._save_as_given(table, df.distinct(), num_buckets).path)
            return TableFolders(
                (path,), (), current.last_serial, num_buckets, is_compact=True
            )

        with self._committing:
            with self.tentatively():
                staged = dict(
                    zip(
                        join_buckets,
                        run_concurrently(self.spark, compact_table, list(join_buckets)),
                    )
                )
            self.publish(staged)

    def publish(
        self, staged: dict[Table, TableFolders], progress: dict[str, Any] | None = None
    ) -> None:
        """Atomically make the staged tables visible to readers."""
        entries = self._entries | {
            table.name: self._entry(table, folders) for table, folders in staged.items()
        }
        progress = self.progress | (progress or {})
        state = {
            "tables": entries,
            "progress": progress,
            "sql_schemas": sorted(self.sql_schemas),
        }
        try:
            self._version_file(self.version + 1).create_text(json.dumps(state))
        except FileExistsError:
            raise ConcurrentWriteError(
                f"{self.location} has changed since version {self.version}"
            ) from None
        self._entries = entries
        self.progress = progress
        self.version += 1
        for schema in filter(self.spark.catalog.databaseExists, self.sql_schemas):
            for table, folders in staged.items():
                create_view(self.spark, schema, table, folders)

    def expire(self) -> None:
        """Delete the folders written through this instance that no table references any more.

        Folders from earlier runs are left to a retention policy; ``leftovers`` lists them.
        """
        unused_paths = {
            path for table in self.tables() for path in self.unused_folders(table)
        }
        for folder in [
            folder for folder in self._written if str(folder.path) in unused_paths
        ]:
            folder.remove()
            self._written.remove(folder)

    def unused_folders(self, table: Table) -> list[str]:
        """Return the table's unreferenced folders, left by older versions and interrupted runs."""
        table_dir = self._root / table.name
        current = self.folders(table)
        return sorted(
            {f"{table_dir}/{name}" for name in table_dir.names()}
            - {*current.base, *current.patches}
        )

    def leftovers(self) -> dict[str, int]:
        """Return the size in bytes of each unreferenced folder. These folders may still contain deleted rows."""
        paths = []
        for table in self.tables():
            plain_path = self._root / f"{table.name}.parquet"
            is_superseded = (
                plain_path.exists() and str(plain_path) not in self.folders(table).base
            )
            paths += [
                *self.unused_folders(table),
                *([str(plain_path)] if is_superseded else []),
            ]
        return {path: self._size((path,)) for path in sorted(paths)}

    def _open(self, version: int) -> None:
        state = json.loads(self._version_file(version).read_text()) if version else {}
        self.version = version
        self._entries: dict[str, dict] = state.get("tables", {})
        self.progress: dict[str, Any] = state.get("progress", {})
        self.sql_schemas: set[str] = set(state.get("sql_schemas", []))

    def _version_file(self, version: int) -> SharedPath:
        return self._log / f"{version:010}.json"

    def _entry(self, table: Table, folders: TableFolders) -> dict:
        """Build the table's version file entry. Paths inside the store are relative, so the store can be moved."""
        base, patches = (
            [path.replace(f"{self.location}/", "./", 1) for path in paths]
            for paths in folders[:2]
        )
        definition = {
            "schema": table.schema.jsonValue(),
            "key": table.key,
            "serial": table.serial,
        }
        return definition | folders._asdict() | {"base": base, "patches": patches}

    def _last_serial(self, table: Table, folders: TableFolders) -> int:
        if folders.last_serial is None and folders not in self._scanned_serials:
            max_serial_df = read_rows(self.spark, table, folders).agg(
                F.max(table.serial)
            )
            self._scanned_serials[folders] = max_serial_df.first()[0] or 0
        return self._scanned_serials.get(folders, folders.last_serial)

    def _save(self, table: Table, df: DataFrame, size: int = 0) -> str:
        """Write with a bucket count based on the estimated ``size``, and rewrite if the actual size needs far more."""
        if join_buckets := self.folders(table).join_buckets:
            return str(self._save_as_given(table, df, join_buckets).path)
        planned_bits = compute_bucket_bits(self.spark, size)
        folder = self._save_as_given(
            table, assign_buckets(df, table, planned_bits) if planned_bits else df
        )
        if (bits := compute_bucket_bits(self.spark, folder.path.size())) <= (
            planned_bits + 1 if planned_bits else 0
        ):
            return str(folder.path)
        written_df = (
            self.spark.read.schema(df.schema)
            .parquet(str(folder.path))
            .drop(REPO_BUCKET)
        )
        partitioned_folder = self._save_as_given(
            table, assign_buckets(written_df, table, bits)
        )
        self._discard(str(folder.path))
        return str(partitioned_folder.path)

    def _save_as_given(
        self, table: Table, df: DataFrame, join_buckets: int = 0
    ) -> OwnFolder:
        suffix = f"-{BY_REPO}" if REPO_BUCKET in df.columns else ""
        folder = (self._root / table.name).new_folder(f"{self.version + 1:010}{suffix}")
        self._written.append(folder)
        write_sorted(df, table, str(folder.path), join_buckets)
        return folder

    def _write_all(self, changes: Iterable[Change]) -> dict[Table, TableFolders]:
        changes_by_table: dict[str, list[Change]] = {}
        for change in changes:
            changes_by_table.setdefault(change.table.name, []).append(change)
        combined = [_combine_appends(group) for group in changes_by_table.values()]
        return dict(
            zip(
                [change.table for change in combined],
                run_concurrently(self.spark, self._write, combined),
            )
        )

    def _write(self, change: Change) -> TableFolders:
        table = change.table
        df = change.table.conform(change.rows)
        empty = TableFolders(join_buckets=self.folders(table).join_buckets)
        current = (
            empty._replace(last_serial=0)
            if change.kind == "replace"
            else self.folders(table)
        )
        if not current.base or (change.kind == "append" and not current.patches):
            if to_compact := self._appends_to_fold(current.base[1:]):
                df = repartition_by_key_range(
                    df.union(
                        read_rows(self.spark, table, empty._replace(base=to_compact))
                    ),
                    table,
                    0,
                )
            path = self._save(table, df, change.size)
            updated = empty._replace(
                base=(
                    *[folder for folder in current.base if folder not in to_compact],
                    path,
                )
            )
        else:
            df, prior_patches = _build_patch(df, change), current.patches
            if len(prior_patches) >= MAX_PATCHES:
                num_kept = count_patches_to_keep(
                    [self._size((path,)) for path in prior_patches]
                )
                latest_df = read_latest_patches(
                    self.spark,
                    table,
                    current._replace(patches=prior_patches[num_kept:]),
                )
                df, prior_patches = (
                    df.unionByName(latest_df.join(df, table.key, "left_anti")),
                    prior_patches[:num_kept],
                )
            path = self._save(
                table, df.withColumn("_patch", lit(len(prior_patches))), change.size
            )
            updated = empty._replace(base=current.base, patches=(*prior_patches, path))
        added = TableFolders((path,))
        if current.base and read_rows(self.spark, table, added).isEmpty():
            self._discard(path)
            return current
        if table.serial:
            updated = updated._replace(
                last_serial=max(
                    self._last_serial(table, part) for part in (current, added)
                )
            )
        if current.patches and self._size(
            updated.patches
        ) > MAX_PATCH_SHARE * self._size(updated.base):
            new_base = self._save(
                table,
                read_rows(self.spark, table, updated),
                self._size(updated.base + updated.patches),
            )
            updated = updated._replace(base=(new_base,), patches=())
            self._discard(path)
        return updated

    def _appends_to_fold(self, appended_paths: tuple[str, ...]) -> tuple[str, ...]:
        """Select the small appended folders to compact.

        A lookup reads a page from every folder, so the folder count must scale with the table's size, not its age.
        """
        if len(appended_paths) < MAX_SMALL_APPENDS:
            return ()
        sizes = {path: self._size((path,)) for path in appended_paths}
        small = tuple(
            path
            for path in appended_paths
            if not compute_bucket_bits(self.spark, sizes[path])
        )
        return (
            small[count_patches_to_keep([sizes[path] for path in small]) :]
            if len(small) >= MAX_SMALL_APPENDS
            else ()
        )

    def _discard(self, path: str) -> None:
        """Delete a folder that this instance has just written and that no version will reference."""
        (folder,) = [
            folder for folder in tuple(self._written) if str(folder.path) == path
        ]
        folder.remove()
        self._written.remove(folder)

    def _size(self, paths: tuple[str, ...]) -> int:
        return sum(SharedPath(self.spark, path).size() for path in paths)


def count_patches_to_keep(sizes: list[int]) -> int:
    """Return how many of the oldest patches to exclude from compaction.

    Patches are kept up to the last one that is over twice the size of all later ones combined. This limits write
    amplification: a large patch is rewritten only after a comparable amount of data has followed it.
    """
    return max(
        (
            count
            for count in range(1, len(sizes))
            if sizes[count - 1] > 2 * sum(sizes[count:])
        ),
        default=0,
    )


def _combine_appends(changes: list[Change]) -> Change:
    if len(changes) == 1:
        return changes[0]
    table = changes[0].table
    if any(change.kind != "append" for change in changes):
        raise ValueError(f"Conflicting changes to {table.name} in one commit")
    return Change(
        "append",
        table,
        reduce(DataFrame.union, [table.conform(change.rows) for change in changes]),
    )


def _build_patch(df: DataFrame, change: Change) -> DataFrame:
    patch_df = df.withColumn("_removed", lit(False))
    if change.removed is None:
        return patch_df
    tombstones_df = change.removed.select(
        *change.table.key, lit(True).alias("_removed")
    )
    return patch_df.unionByName(tombstones_df, allowMissingColumns=True)
