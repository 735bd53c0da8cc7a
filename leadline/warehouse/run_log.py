"""Audit log of export runs, stored in the warehouse: each step's duration and its rows seen, rejected and added."""

import time
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from leadline.cluster import is_simple_scan, materialize
from leadline.functions.times import timestamp_ntz_lit
from leadline.schemas import BOOLEAN, BIGINT, DOUBLE, REJECTS, INT, TEXT, TIME, Table
from leadline.sources.layout import TableFolders
from leadline.sources.store import Change, Store
from leadline.warehouse.screening import ValidationResult

EXPORT_RUNS = Table.declare(
    "export_runs",
    key={"run_number": INT},
    required={"run_time": TIME, "is_finished": BOOLEAN},
    optional={"seconds": DOUBLE},
    serial="run_number",
)
EXPORT_STEPS = Table.declare(
    "export_steps",
    key={"run_number": INT, "step": TEXT},
    required={
        "rows_seen": BIGINT,
        "rows_rejected": BIGINT,
        "rows_added": BIGINT,
        "seconds": DOUBLE,
    },
)
EXPORT_SNAPSHOTS = Table.declare(
    "export_snapshots",
    key={"repo_name": TEXT, "run_number": INT},
    required={"snapshot_id": BIGINT},
)


class Step(NamedTuple):
    """The ``changes`` made by one export step, starting with the change to its target table.

    ``tally`` receives a view of the store with those changes applied and returns rows that sum to the step's metrics.
    """

    changes: list[Change]
    tally: Callable[[Store], DataFrame]

    @classmethod
    def screening(cls, validation: ValidationResult, changes: list[Change]) -> "Step":
        def build_metrics(_: Store) -> DataFrame:
            accepted, rejected = (
                df.select(lit(1), lit(is_rejected))
                for is_rejected, df in enumerate(validation)
            )
            return accepted.union(rejected).toDF("rows_seen", "rows_rejected")

        return cls(changes, build_metrics)


class RunLog:
    """Log entry for one run, committed immediately as unfinished and marked finished only when its changes commit."""

    def __init__(self, store: Store, run_time: datetime):
        self._store = store
        self._run_time = run_time
        self._start = time.monotonic()
        self.number = store.last_serial(EXPORT_RUNS) + 1
        store.commit([self._entry(seconds=None)])

    def finish(
        self,
        steps: dict[Table, Callable[[], Step]],
        snapshots: Callable[[], DataFrame],
        *extra: Change
    ) -> None:
        """Stage ``steps`` sequentially so that each is timed separately, then commit them together with the log."""
        staged, step_metrics, rejects = {}, [], []
        with self._store.tentatively():
            for table, build_step in steps.items():
                start, step = time.monotonic(), build_step()
                rejects += [
                    change for change in step.changes if change.table is REJECTS
                ]
                written, added = self._stage(
                    table,
                    [change for change in step.changes if change.table is not REJECTS],
                )
                staged |= written
                metrics = step.tally(self._store.showing(written)).unionByName(
                    added, allowMissingColumns=True
                )
                counts = (
                    metrics.agg(
                        *map(F.sum, ["rows_seen", "rows_rejected", "rows_added"])
                    )
                    .fillna(0)
                    .first()
                )
                step_metrics.append(
                    [self.number, table.name, *counts, time.monotonic() - start]
                )
            log_changes = [
                Change(
                    "append",
                    EXPORT_STEPS,
                    self._rows(
                        EXPORT_STEPS, [list(map(lit, row)) for row in step_metrics]
                    ),
                ),
                Change(
                    "append",
                    EXPORT_SNAPSHOTS,
                    snapshots().withColumn("run_number", lit(self.number)),
                ),
                self._entry(time.monotonic() - self._start),
            ]
            staged |= self._store.stage([*rejects, *extra, *log_changes])
        self._store.publish(staged)

    def _stage(
        self, table: Table, changes: list[Change]
    ) -> tuple[dict[Table, TableFolders], DataFrame]:
        """Stage ``changes`` and return the staged directories plus one row per key inserted into ``table``.

        For an upsert, inserted keys are identified by the ``outcome`` column.
        """
        rows_added = lit(1).alias("rows_added")
        if not changes:
            return {}, table.empty(self._store.spark).select(rows_added)
        primary, *others = changes
        df = primary.rows if is_simple_scan(primary.rows) else materialize(primary.rows)
        added = (
            df if primary.kind == "append" else df.where(col("outcome") == "inserted")
        )
        return self._store.stage(
            [Change(primary.kind, table, df).sized_like(df), *others]
        ), added.select(rows_added)

    def _entry(self, seconds: float | None) -> Change:
        values = [
            lit(self.number),
            timestamp_ntz_lit(self._run_time),
            lit(seconds is not None),
            lit(seconds),
        ]
        return Change("upsert", EXPORT_RUNS, self._rows(EXPORT_RUNS, [values]))

    def _rows(self, table: Table, rows: list[list[Column]]) -> DataFrame:
        exploded = inline(array(*[struct(*values) for values in rows]))
        return (
            self._store.spark.range(1, numPartitions=1)
            .select(exploded)
            .toDF(*table.columns)
        )
