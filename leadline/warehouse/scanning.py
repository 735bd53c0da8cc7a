"""Save mirror contents as tables so that analyses and exports can run without Git access."""

from pyspark.sql import DataFrame

from leadline.schemas import COMMIT_LOG, REFS, REJECTS
from leadline.sources.git import MirrorScan
from leadline.sources.store import Change, Store


def scan_mirrors(
    output_store: Store,
    manifest: DataFrame,
    mirror_root: str = "",
    with_commits: bool = True,
) -> None:
    """Overwrite ``refs`` and ``commit_log`` with a fresh scan. Broken mirrors are reported in ``rejects``."""
    output_store.check_reachable()
    scan = MirrorScan(manifest, mirror_root, "all" if with_commits else "none")
    tables = {REFS: scan.refs(), REJECTS: scan.missing()}
    if with_commits:
        tables[COMMIT_LOG] = scan.commit_log()
    output_store.commit(Change("replace", table, df) for table, df in tables.items())
