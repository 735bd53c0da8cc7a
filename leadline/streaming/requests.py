"""Apply repository delete and rename requests to a streaming job's tables, which hold all of its state."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from leadline.cluster import materialize
from leadline.history.refs import distinct_repo_names
from leadline.schemas import COMMIT_LOG, BIGINT, REJECTS, TEXT, Table
from leadline.sources.scope import RepoScope
from leadline.sources.store import Change, Store
from leadline.warehouse import maintenance

HANDLED_REQUESTS = Table.declare("handled_requests", key={"change_id": BIGINT})
FORMER_NAMES = Table.declare(
    "former_names", key={"repo_name": TEXT, "former_name": TEXT}
)


def apply_change_requests(
    store: Store,
    requests: DataFrame,
    table: Table = COMMIT_LOG,
    reserved_names: DataFrame | None = None,
) -> None:
    """Apply the requests that this store has not processed yet: deletes first, then renames.

    A deleted repository is ingested from scratch if it is redelivered; a renamed one keeps its state under the new
    name. A rename requires that the repository has rows in ``table`` and that the new name is neither in use nor in
    ``reserved_names``. Invalid requests go to the rejects table. Each request is marked as handled in the same commit
    as its changes, so it is safe to pass the full, growing request list every time a job starts.
    """
    pending = materialize(
        requests.join(store.read(HANDLED_REQUESTS), "change_id", "left_anti")
    )
    deletes, renames = (
        pending.where(col("change_kind") == kind) for kind in ("delete", "rename")
    )
    if not deletes.isEmpty():
        store.commit(
            [
                *maintenance.plan_deletes(store, deletes),
                Change("append", HANDLED_REQUESTS, deletes),
            ]
        )
    if not renames.isEmpty():
        affected_repos = renames.select(
            explode(array("repo_name", "new_name")).alias("repo_name")
        )
        view = store.within(RepoScope(affected_repos))
        existing_repos = distinct_repo_names(view.read(table))
        other_tables = [
            t
            for t in maintenance.tables_by_repo(store)
            if t.name not in (table.name, REJECTS.name)
        ]
        used_names = [
            df.select("repo_name")
            for df in [existing_repos, *view.read_all(*other_tables), reserved_names]
            if df is not None
        ]
        validated = maintenance.judge_renames(
            renames, existing_repos, reduce(DataFrame.union, used_names)
        )
        former_names = validated.accepted.select("new_name", "repo_name").toDF(
            *FORMER_NAMES.columns
        )
        changes = maintenance.plan_renames(
            store, validated, {FORMER_NAMES: former_names}
        )
        store.commit([*changes, Change("append", HANDLED_REQUESTS, renames)])
