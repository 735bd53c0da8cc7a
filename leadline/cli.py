"""The command line: ``python -m leadline COMMAND``, or ``spark-submit`` with this package's ``__main__.py``."""

import argparse
import inspect
import warnings
from collections.abc import Callable, Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from leadline.cluster import build_session, materialize, temporary_steps
from leadline.functions.ref_names import RELEASE_PATTERN
from leadline.functions.times import utc_now
from leadline.plans import history, loads, predictions, reports, streams
from leadline.schemas import (
    COMMIT_LOG,
    COMMITS,
    MIRRORS,
    REF_SCANS,
    REFS,
    REJECTS,
    RELEASES,
    REPO_CHANGES,
    REPOS,
    Table,
)
from leadline.sources.feeds import read_feed
from leadline.sources.git_views import mirror_commits, mirror_refs
from leadline.sources.jdbc import Database
from leadline.sources.store import ConcurrentWriteError, Store
from leadline.sources.tables import read_tables
from leadline.streaming import commits, delivery, listings, requests
from leadline.warehouse import (
    audit,
    catalog,
    database,
    export,
    incremental,
    maintenance,
    publishing,
    retention,
    run_log,
    scanning,
    setup,
)

QUERIES = {
    name: query
    for module in (history, reports, predictions, loads, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# Each streaming job with the tables that it takes as streams, and the one that tells which repositories it holds.
STREAMS = {
    "snapshots": (listings.export_snapshots, [REF_SCANS], REPOS),
    "releases": (listings.upsert_releases, [REF_SCANS], RELEASES),
    "ref-moves": (listings.log_ref_moves, [REF_SCANS], listings.REF_OBSERVATIONS),
    "first-releases": (
        listings.attribute_first_releases,
        [REF_SCANS],
        listings.FIRST_RELEASES,
    ),
    "commits": (commits.ingest_commits, [COMMIT_LOG], COMMIT_LOG),
    "dated-refs": (
        commits.match_refs_to_commits,
        [REFS, COMMIT_LOG],
        commits.COMMIT_TIMES,
    ),
    "lead-time": (commits.track_lead_time, [COMMITS], commits.MONTHLY_LEAD_TIME),
    "delivery": (
        delivery.track_delivery,
        [REF_SCANS, COMMIT_LOG],
        delivery.DELIVERY_FIGURES,
    ),
}

# The exit status of a command that was to get rid of rows, while files of earlier runs may still hold them.
EXIT_PENDING_ROWS = 3

OPTIONS = {
    "--warehouse": {"required": True, "help": "location of the warehouse"},
    "--output": {"required": True, "help": "location to write to"},
    "--tables": {
        "required": True,
        "help": "a store, or a folder of TABLE.parquet files",
    },
    "--manifest": {
        "required": True,
        "help": "Parquet, or CSV with a header, of repo_name and git_dir",
    },
    "--mirror-root": {
        "default": "",
        "help": "the folder that relative git_dir paths start from",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "UTC time of the snapshots (default: now)",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the date to report as of (default: today)",
    },
    "--zone": {"help": "the time zone whose wall clock is stored (default: UTC)"},
    "--release-pattern": {
        "help": f"what the full name of a release tag matches (default: {RELEASE_PATTERN})"
    },
    "--skip-commits": {"action": "store_true", "help": "leave out the commit history"},
    "--keep-log": {
        "action": "store_true",
        "help": "count and time each step, for the log command",
    },
    "--only": {
        "action": "append",
        "metavar": "REPO",
        "help": "open only the mirror of this name (default: all)",
    },
    "--first-repo": {"required": True, "help": "the repository to register"},
    "--requests": {
        "required": True,
        "help": "Parquet, or CSV with a header, in the form of repo_changes",
    },
    "--connection-file": {
        "required": True,
        "help": "a file that holds the JDBC connection string",
    },
    "--save-as": {"help": "a new folder for the whole result"},
    "--format": {"default": "parquet", "choices": ["parquet", "csv", "json"]},
}
RESULT_OPTIONS = ["--save-as", "--format"]
MIRROR_OPTIONS = ["--manifest", "--mirror-root", "--only"]
HISTORY_OPTIONS = ["--zone", "--release-pattern"]
EXPORT_OPTIONS = [
    "--warehouse",
    "--run-time",
    *HISTORY_OPTIONS,
    "--skip-commits",
    "--keep-log",
]


def init(spark: SparkSession, args: argparse.Namespace) -> int:
    """Create the warehouse tables empty, dropping what they held."""
    warehouse = Store(spark, args.warehouse)
    setup.reset_warehouse(warehouse, args.first_repo)
    return EXIT_PENDING_ROWS if _show_pending_rows(warehouse) else 0


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export Git mirrors into the warehouse and publish the five reports."""
    warehouse = Store(spark, args.warehouse)
    manifest = _load_manifest(spark, args)
    options = _build_export_options(args)
    publishing.export_and_publish_reports(
        warehouse, args.output, manifest, args.mirror_root, args.run_time, options
    )
    _show_reject_counts(warehouse)


def export_mirrors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export Git mirrors into the warehouse."""
    manifest = _load_manifest(spark, args)
    warehouse = Store(spark, args.warehouse)
    export.export_mirrors(
        warehouse,
        manifest,
        args.mirror_root,
        args.run_time,
        _build_export_options(args),
    )
    _show_reject_counts(warehouse)


def scan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the refs and commits of Git mirrors as tables."""
    manifest = _load_manifest(spark, args)
    output = Store(spark, args.output)
    scanning.scan_mirrors(output, manifest, args.mirror_root, not args.skip_commits)
    _show_reject_counts(output)


def export_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export scanned refs and commits into the warehouse."""
    warehouse = Store(spark, args.warehouse)
    export.export_files(
        warehouse, Store(spark, args.tables), args.run_time, _build_export_options(args)
    )
    _show_reject_counts(warehouse)


def load_commits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the stored commits up to date, reading only new files and walking only the history that they affect."""
    warehouse = Store(spark, args.warehouse)
    scanned = Store(spark, args.tables).require(REFS)
    load = incremental.load_commit_files
    print(
        f"{load(warehouse, scanned.read(REFS), scanned, **_get_job_options(args, load)).count()} repositories have changed."
    )
    _show_reject_counts(warehouse)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Catch the warehouse up on a backlog of dated ref listings."""
    ref_scans, commit_log = read_tables(spark, args.tables, REF_SCANS, COMMIT_LOG)
    warehouse = Store(spark, args.warehouse)
    export.export_backlog(
        warehouse,
        ref_scans,
        commit_log,
        **_get_job_options(args, export.export_backlog),
    )
    _show_reject_counts(warehouse)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the five reports, in place of earlier ones."""
    publishing.publish_reports(
        _open_warehouse(spark, args), args.output, args.as_of, keep_totals=True
    )


def open_to_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the tables and the five reports in Spark's catalog, as views that follow every change."""
    catalog.register_tables_and_views(
        _open_warehouse(spark, args), args.schema, args.as_of
    )


def copy_to_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the warehouse into a relational database."""
    warehouse = _open_warehouse(spark, args)
    database.copy_to_database(
        warehouse, Database.from_file(spark, args.connection_file)
    )
    _show_reject_counts(warehouse)


def import_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take over the snapshots and releases in the database of an earlier exporter."""
    scanned = Store(spark, args.tables).require(REFS)
    warehouse = Store(spark, args.warehouse)
    known_refs = scanned.read(REFS).union(REFS.conform(scanned.read(REF_SCANS)))
    database.import_database(
        Database.from_file(spark, args.connection_file), known_refs, warehouse
    )
    _show_reject_counts(warehouse)


def change_repos(spark: SparkSession, args: argparse.Namespace) -> int:
    """Carry out requests to delete repositories, and then those to rename them."""
    warehouse = _open_warehouse(spark, args)
    asked = _read_input_file(spark, args.requests, REPO_CHANGES)
    if args.connection_file:
        database.change_repos_in_database(
            Database.from_file(spark, args.connection_file), asked, warehouse
        )
    maintenance.delete_repos(warehouse, asked, args.erase)
    maintenance.rename_repos(warehouse, asked)
    _show_reject_counts(warehouse)
    return EXIT_PENDING_ROWS if args.erase and _show_pending_rows(warehouse) else 0


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move old snapshots, and the unreleased commits that only they reach, to an archive."""
    warehouse = _open_warehouse(spark, args)
    as_of = args.as_of and datetime.combine(args.as_of, time())
    spared = retention.archive_old_rows(
        warehouse, Store(spark, args.output), as_of, args.days_to_keep
    ).spared
    for (name,) in spared.orderBy("repo_name").toLocalIterator():
        print(f"{name} keeps all its commits, as one of its tips is not loaded.")
    _show_pending_rows(warehouse)


def log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the last export runs that kept a log, step by step."""
    runs, steps = Store(spark, args.warehouse).read_all(
        run_log.EXPORT_RUNS, run_log.EXPORT_STEPS
    )
    logged = runs.withColumnRenamed("seconds", "run_seconds").join(
        steps, "run_number", "left"
    )
    logged.orderBy(desc("run_number"), "step").show(100, truncate=False)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the tables of a warehouse or of a stream's output as plain files in key order."""
    store = Store(spark, args.warehouse)
    tables = [
        table
        for table in maintenance.all_tables(store)
        if not args.table or table.name in args.table
    ]
    if len(tables) < max(1, len(set(args.table))):
        raise FileNotFoundError(f"{store.location} lacks the tables to compact")
    for name, folder in maintenance.compact(store, tables, args.join_buckets).items():
        print(f"{name} is in {folder}")
    _show_pending_rows(store)


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Audit the warehouse, and fail if it breaks a rule that is not advisory."""
    findings = materialize(audit.integrity_violations(_open_warehouse(spark, args)))
    findings.orderBy("table_name", "rule").show(findings.count(), truncate=False)
    return (
        0
        if findings.where(~col("advisory") & (col("violation_count") > 0)).isEmpty()
        else 1
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query, and write its result or show the first rows."""
    chosen = QUERIES[args.name]
    as_of = args.as_of or utc_now().date()
    accepted = inspect.signature(chosen).parameters
    dates = {
        "as_of": as_of,
        "run_time": datetime.combine(args.as_of, time()) if args.as_of else utc_now(),
    }
    options = _get_job_options(args, chosen) | {
        name: dates[name] for name in dates.keys() & accepted
    }
    _save_or_show(chosen(spark, args.tables, **options), args)


def query_mirrors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL on mirror_refs and mirror_commits, straight from Git. A condition on repo_name opens no other mirror."""
    for view in (mirror_refs, mirror_commits):
        view(_load_manifest(spark, args), args.mirror_root).createOrReplaceTempView(
            view.__name__
        )
    _save_or_show(spark.sql(args.sql), args)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    start, streamed, holding = STREAMS[args.name]
    store = Store(spark, args.output)
    options = _get_job_options(args, start)
    if "history" in inspect.signature(start).parameters:
        options["history"] = Store(spark, args.history or args.feeds).require(
            COMMIT_LOG
        )
    if args.requests:
        requests.apply_change_requests(
            store, _read_input_file(spark, args.requests, REPO_CHANGES), holding
        )
    feeds = [
        read_feed(spark, f"{args.feeds}/{table.name}", table, args.files_per_batch)
        for table in streamed
    ]
    start(store, *feeds, interval=args.interval, **options).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "leadline", description="Software-delivery metrics from Git history, on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(job: Callable, *options: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for option in options:
            command.add_argument(option, **OPTIONS[option])
        return command

    add(init, "--warehouse", "--first-repo")
    add(run, *MIRROR_OPTIONS, *EXPORT_OPTIONS, "--output")
    add(export_mirrors, *MIRROR_OPTIONS, *EXPORT_OPTIONS)
    add(scan, *MIRROR_OPTIONS, "--output", "--skip-commits")
    add(export_history, "--tables", *EXPORT_OPTIONS)
    add(load_commits, "--tables", "--warehouse", *HISTORY_OPTIONS)
    add(backfill, "--tables", "--warehouse", *HISTORY_OPTIONS)
    add(publish, "--warehouse", "--output", "--as-of")
    add(copy_to_database, "--warehouse", "--connection-file")
    add(import_database, "--connection-file", "--tables", "--warehouse")
    add(open_to_sql, "--warehouse", "--as-of").add_argument(
        "--schema", required=True, help="where the views go"
    )
    add(check, "--warehouse")
    add(log, "--warehouse")

    compacting = add(compact, "--warehouse")
    compacting.add_argument(
        "--table", action="append", default=[], help="only this (default: all)"
    )
    compacting.add_argument(
        "--join-buckets",
        type=int,
        help="bucket branches and commits, to join without a shuffle",
    )

    archiving = add(archive, "--warehouse", "--output", "--as-of")
    archiving.add_argument(
        "--days-to-keep", type=int, default=retention.DEFAULT_RETENTION_DAYS
    )

    changing = add(change_repos, "--warehouse", "--requests")
    changing.add_argument(
        "--erase",
        action="store_true",
        help="rewrite the tables without the deleted rows",
    )
    changing.add_argument(
        "--connection-file",
        help="make the same changes in the database that this file names",
    )

    querying = add(query, "--tables", "--as-of", *HISTORY_OPTIONS, *RESULT_OPTIONS)
    querying.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help=", ".join(sorted(QUERIES))
    )
    querying.add_argument(
        "--repo-name", help="narrow a standard report to one repository"
    )
    querying.add_argument(
        "--snapshot-id", type=int, help="narrow a branch count to one snapshot"
    )

    add(query_mirrors, *MIRROR_OPTIONS, *RESULT_OPTIONS).add_argument(
        "sql", metavar="SQL"
    )

    streaming = add(stream, "--output", *HISTORY_OPTIONS)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--feeds",
        required=True,
        help="holds a folder per table, in which Parquet files land",
    )
    streaming.add_argument(
        "--history", help="where commit_log is, for the jobs that take it whole"
    )
    streaming.add_argument(
        "--requests",
        help="first delete and rename as this file asks, each request only once",
    )
    streaming.add_argument("--files-per-batch", type=int)
    streaming.add_argument(
        "--interval",
        help='keep running, such as "1 minute" (default: stop once caught up)',
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with temporary_steps(spark), warnings.catch_warnings(
            action="ignore", category=maintenance.LeftoverWarning
        ):
            return args.job(spark, args) or 0
    except (OSError, ConcurrentWriteError) as error:
        raise SystemExit(f"leadline: {error}") from None


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save_as:
        result.write.format(args.format).option("header", True).save(args.save_as)
    else:
        result.show(truncate=False)


def _show_reject_counts(store: Store) -> None:
    unused = sum(len(store.unused_folders(table)) for table in store.tables())
    print(
        f"{store.location} is at version {store.version}, with {unused} unused folders. Its rejects table holds:"
    )
    store.read(REJECTS).groupBy("item_kind", "reason").count().orderBy(
        "item_kind", "reason"
    ).show(100, truncate=False)


def _show_pending_rows(store: Store) -> bool:
    """Whether there are any."""
    if left := store.leftovers():
        print(
            f"Earlier runs have left {sum(left.values())} bytes that no table uses. Removed rows may remain there:"
        )
        print(
            *[f"  {folder} ({size} bytes)" for folder, size in left.items()], sep="\n"
        )
    return bool(left)


def _load_manifest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    manifest = _read_input_file(spark, args.manifest, MIRRORS)
    return manifest.where(col("repo_name").isin(args.only)) if args.only else manifest


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Store:
    return Store(spark, args.warehouse).require(REPOS)


def _build_export_options(args: argparse.Namespace) -> export.ExportOptions:
    given = _get_job_options(args, export.ExportOptions)
    return export.ExportOptions(
        load_commits=not args.skip_commits, keep_log=args.keep_log, **given
    )


def _get_job_options(args: argparse.Namespace, job: Callable) -> dict:
    """The optional settings that the user gave. One that the job would ignore is refused."""
    names = ("repo_name", "snapshot_id", "release_pattern", "zone")
    given = {
        name: value
        for name in names
        if (value := getattr(args, name, None)) is not None
    }
    if refused := given.keys() - inspect.signature(job).parameters:
        raise SystemExit(
            f"leadline: {args.name} takes no {' or '.join(sorted(refused))}"
        )
    return given


def _read_input_file(spark: SparkSession, path: str, table: Table) -> DataFrame:
    reader = spark.read.schema(table.schema)
    if path.endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    return reader.parquet(path)
