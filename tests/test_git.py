"""Integration tests for the Git source and the CLI, using real repositories built from the demo history."""

import calendar
import shutil
import subprocess
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, input_file_name

from leadline.cli import main
from leadline.schemas import (
    COMMITS,
    MIRRORS,
    REF_SCANS,
    REJECTS,
    RELEASES,
    REPO_CHANGES,
    REPOS,
    WAREHOUSE_TABLES,
)
from leadline.sources import git_cli
from leadline.sources.git import PROCESSED_TIPS, MirrorScan
from leadline.sources.git_views import mirror_commits, mirror_refs
from leadline.sources.store import Store
from leadline.warehouse import publishing
from leadline.warehouse.export import export_mirrors
from tests import demo
from tests.helpers import parse_ts, make_df, sort_rows, collect_sorted

# Fictitious identity used only in these tests.
GIT_IDENTITY = "Pat Doe <pat@example.invalid>"

MANIFEST = [
    ("demo", "old pool/demo.git"),
    ("empty", "empty.git"),
    ("lost", "lost.git"),
    ("stray", "old pool"),
]


class DemoMirror:
    """A bare repository containing the demo history, plus a dangling commit, a nested tag and a tree tag."""

    def __init__(self, git_dir: Path, object_format: str):
        self.git_dir, self.ids = git_dir, {}
        git_dir.mkdir(parents=True)
        self.git("init", "--bare", "--quiet", f"--object-format={object_format}")
        tree = self.write("tree", "")
        for name, (author_ts, parents) in (
            demo.COMMITS | {"L": ("2024-05-01", "H")}
        ).items():
            headers = [
                f"tree {tree}",
                *[f"parent {self.ids[parent]}" for parent in parents],
            ]
            headers += [
                f"author {GIT_IDENTITY} {calendar.timegm(parse_ts(author_ts).timetuple())} -0330",
                f"committer {GIT_IDENTITY} 1 +0000",
            ]
            self.ids[name] = self.write(
                "commit", "\n".join(headers) + f"\n\n{name} größer\nparent {tree}\n"
            )
        self.refs = {
            name: (self.ids[commit], self.ids[commit])
            for name, commit in demo.TIPS.items()
        }
        self.refs["refs/tags/app@1.2"] = (
            self.tag(self.tag(self.ids["G"], "commit"), "tag"),
            self.ids["G"],
        )
        self.refs["refs/tags/données@1"] = (self.tag(tree, "tree"), None)
        for name, (object_id, _) in self.refs.items():
            self.git("update-ref", name, object_id)
        self.git("repack", "-d", "--quiet")
        self.git("pack-refs")

    def git(self, *args: str, text: str = "") -> str:
        command = ["git", f"--git-dir={self.git_dir}", *args]
        return subprocess.check_output(command, input=text, encoding="utf-8").strip()

    def write(self, object_type: str, body: str) -> str:
        return self.git("hash-object", "-w", "-t", object_type, "--stdin", text=body)

    def tag(self, target: str, object_type: str) -> str:
        return self.write(
            "tag",
            f"object {target}\ntype {object_type}\ntag some\ntagger {GIT_IDENTITY} 5 +0000\n\nShip it\n",
        )


@pytest.fixture
def mirror(tmp_path, request) -> DemoMirror:
    subprocess.run(
        ["git", "init", "--bare", "--quiet", tmp_path / "empty.git"], check=True
    )
    (tmp_path / "manifest.csv").write_text(
        "".join(f"{repo},{path}\n" for repo, path in [MIRRORS.columns, *MANIFEST])
    )
    return DemoMirror(
        tmp_path / "old pool" / "demo.git", getattr(request, "param", "sha1")
    )


def leadline(command: str, *args: str, **options: object) -> int:
    return main(
        [
            command,
            *args,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


@pytest.mark.parametrize("mirror", ["sha1", "sha256"], indirect=True)
def test_scan_with_small_shards_round_trips_refs_and_commits(
    spark, tmp_path, mirror, monkeypatch
):
    monkeypatch.setattr(git_cli, "IDS_PER_SHARD", 3)
    scan = MirrorScan(make_df(spark, MIRRORS, MANIFEST), str(tmp_path))
    assert collect_sorted(scan.found(), "repo_name") == [("demo",), ("empty",)]
    reject_reasons = dict(collect_sorted(scan.missing(), "repo_name", "reason"))
    assert reject_reasons == {"lost": "missing_directory", "stray": "unreadable"}
    assert collect_sorted(scan.refs()) == sort_rows(
        ("demo", name, *ids) for name, ids in mirror.refs.items()
    )
    assert collect_sorted(scan.commit_log()) == sort_rows(
        (repo, mirror.ids[name], author_ts, [mirror.ids[parent] for parent in parents])
        for repo, name, author_ts, parents in demo.commit_rows()
    )


@pytest.mark.parametrize(
    "kept_bytes", [0, 12, -20], ids=["empty", "cut in its header", "cut in its message"]
)
def test_scan_rejects_entire_corrupt_mirror_and_reads_the_rest(
    spark, tmp_path, mirror, kept_bytes
):
    # Corrupt a copy of the mirror by truncating one loose object.
    corrupt_dir = Path(shutil.copytree(mirror.git_dir, tmp_path / "broken.git"))
    loose_object = corrupt_dir / "objects" / mirror.ids["L"][:2] / mirror.ids["L"][2:]
    loose_object.chmod(0o644)
    loose_object.write_bytes(loose_object.read_bytes()[:kept_bytes])
    scan = MirrorScan(
        make_df(spark, MIRRORS, [MANIFEST[0], ("broken", "broken.git")]), str(tmp_path)
    )
    assert collect_sorted(scan.missing(), "repo_name", "reason") == [
        ("broken", "damaged")
    ]
    for df, expected_count in [
        (scan.found(), 1),
        (scan.refs(), len(mirror.refs)),
        (scan.commits(), len(mirror.ids)),
    ]:
        assert collect_sorted(df, "repo_name") == [("demo",)] * expected_count


def test_pack_listing_is_split_across_tasks_and_emits_only_commit_ids_and_headers(
    mirror, tmp_path, monkeypatch
):
    monkeypatch.setattr(git_cli, "INDEX_BYTES_PER_PIECE", 500)
    shared_clone = tmp_path / "borrower.git"
    subprocess.run(
        [
            "git",
            "clone",
            "--mirror",
            "--shared",
            "--quiet",
            mirror.git_dir,
            shared_clone,
        ],
        check=True,
    )
    (splits,) = git_cli.list_pieces(
        [pa.record_batch({"repo_name": ["demo"], "git_dir": [str(shared_clone)]})]
    )
    id_batches = [
        batch
        for i in range(len(splits))
        for batch in git_cli.list_commits([splits.slice(i, 1)])
    ]
    assert len(id_batches) > 3
    assert sorted(
        pa.Table.from_batches(id_batches)["commit_hash"].to_pylist()
    ) == sorted(mirror.ids.values())
    headers = pa.Table.from_batches(git_cli.read_headers(id_batches))
    assert len(headers) == len(mirror.ids) and all(
        body.endswith(" +0000\n\n") for body in headers["body"].to_pylist()
    )


@pytest.mark.parametrize("mirror", ["sha1", "sha256"], indirect=True)
def test_lazy_views_with_small_splits_round_trip_refs_and_commits(
    spark, tmp_path, mirror, monkeypatch
):
    monkeypatch.setattr(git_cli, "IDS_PER_SHARD", 2)
    monkeypatch.setattr(git_cli, "INDEX_BYTES_PER_PIECE", 500)
    manifest = make_df(spark, MIRRORS, MANIFEST[:3])
    refs = mirror_refs(manifest, str(tmp_path))
    assert collect_sorted(refs) == sort_rows(
        ("demo", name, *ids) for name, ids in mirror.refs.items()
    )
    assert collect_sorted(mirror_commits(manifest, str(tmp_path))) == sort_rows(
        (repo, mirror.ids[name], author_ts, [mirror.ids[parent] for parent in parents])
        for repo, name, author_ts, parents in demo.commit_rows(
            demo.COMMITS | {"L": ("2024-05-01", "H")}
        )
    )
    mirror.git("update-ref", "refs/heads/late", mirror.ids["L"])
    assert refs.count() == len(mirror.refs) + 1


@pytest.mark.parametrize("view", [mirror_refs, mirror_commits])
def test_lazy_view_filter_prunes_mirrors_without_affecting_later_queries(
    spark, tmp_path, mirror, view
):
    # The "stray" directory is not a Git repository, so any query that opens it fails.
    df = view(
        make_df(spark, MIRRORS, [*MANIFEST, ("fork", str(mirror.git_dir))]),
        str(tmp_path),
    )
    expected_count = len(mirror.refs if view is mirror_refs else mirror.ids)
    assert df.where("repo_name = 'demo'").count() == expected_count
    union_df = df.where("repo_name IN ('demo', 'lost')").union(
        df.where("upper(repo_name) LIKE 'F%'")
    )
    assert collect_sorted(union_df.groupBy("repo_name").count()) == [
        ("demo", expected_count),
        ("fork", expected_count),
    ]
    with pytest.raises(PySparkException, match="stray is damaged"):
        df.count()


def test_sql_predicate_is_pushed_down_to_both_joined_views(spark, tmp_path, mirror):
    sql = """
        SELECT ref_name, author_ts FROM mirror_refs JOIN mirror_commits USING (repo_name, commit_hash)
        WHERE repo_name = 'demo'"""
    leadline(
        "query-mirrors",
        sql,
        manifest=tmp_path / "manifest.csv",
        mirror_root=tmp_path,
        save_as=tmp_path / "tips",
    )
    expected = {
        name: parse_ts(demo.COMMITS[commit][0]) for name, commit in demo.TIPS.items()
    }
    assert dict(collect_sorted(spark.read.parquet(str(tmp_path / "tips")))) == expected


def test_refs_of_one_mirror_are_distributed_across_tasks(
    spark, tmp_path, mirror, monkeypatch
):
    monkeypatch.setattr(git_cli, "IDS_PER_SHARD", 20)
    targets = list(mirror.refs.values())
    new_refs = {f"refs/tags/build-{i}": targets[i % len(targets)] for i in range(600)}
    mirror.git(
        "update-ref",
        "--stdin",
        text="".join(f"create {name} {ids[0]}\n" for name, ids in new_refs.items()),
    )
    refs = MirrorScan(make_df(spark, MIRRORS, MANIFEST), str(tmp_path), "none").refs()
    assert collect_sorted(refs) == sort_rows(
        ("demo", name, *ids) for name, ids in (mirror.refs | new_refs).items()
    )
    assert (
        max(count for _, count in refs.groupBy(input_file_name()).count().collect())
        < len(new_refs) / 2
    )


def test_ref_shard_assignment_is_stable_and_damaged_flag_propagates(mirror):
    def list_ref_batches() -> list[pa.RecordBatch]:
        mirror_columns = {
            "repo_name": ["demo"],
            "git_dir": [str(mirror.git_dir)],
            "ref_shares": [4],
        }
        return list(git_cli.list_refs([pa.record_batch(mirror_columns)]))

    def get_shard_assignments() -> set[tuple]:
        return {
            (row["ref_name"], row["share"])
            for batch in list_ref_batches()
            for row in batch.to_pylist()
        }

    before = get_shard_assignments()
    mirror.git("update-ref", "refs/heads/a-first-name", mirror.ids["A"])
    assert before < get_shard_assignments()
    # Deliberately corrupt the packed-refs file.
    (mirror.git_dir / "packed-refs").write_text("no ref")
    (peeled,) = git_cli.peel_refs(list_ref_batches())
    assert peeled["is_damaged"].to_pylist() == [True]


def test_incremental_export_reads_only_new_commits_after_processed_tips_change(
    spark, tmp_path, mirror
):
    def export(name: str) -> Store:
        export_mirrors(
            Store(spark, str(tmp_path / name)),
            manifest,
            str(tmp_path),
            parse_ts("2024-06-01"),
        )
        return Store(spark, str(tmp_path / name))

    def get_unprocessed_commits(store: Store) -> set[str]:
        scanned = collect_sorted(
            MirrorScan(
                manifest, str(tmp_path), handled=store.read(PROCESSED_TIPS)
            ).commits(),
            "commit_hash",
        )
        return {name for name, commit in mirror.ids.items() if (commit,) in scanned}

    manifest = make_df(spark, MIRRORS, MANIFEST)
    warehouse = export("warehouse")
    assert get_unprocessed_commits(warehouse) == set()
    for args in (
        ["refs/tags/app@2", mirror.ids["L"]],
        ["refs/tags/app@1.0", mirror.ids["A"]],
    ):
        mirror.git("update-ref", *args)
    mirror.git("update-ref", "-d", "refs/heads/feature/open")
    mirror.git("gc", "--prune=now", "--quiet")
    assert get_unprocessed_commits(warehouse) == {"L"}

    incremental_store = export("warehouse")
    full_store = export("fresh")
    is_pruned = col("commit_hash").isin(mirror.ids["I"], mirror.ids["J"])
    assert incremental_store.read(COMMITS).where(is_pruned).count() == 2
    for table in (COMMITS, RELEASES):
        assert collect_sorted(
            incremental_store.read(table).where(~is_pruned)
        ) == collect_sorted(full_store.read(table))


def test_shallow_mirror_is_rescanned_after_unshallow(spark, tmp_path, mirror):
    shallow_dir = tmp_path / "shallow.git"
    manifest = make_df(spark, MIRRORS, [("shallow", "shallow.git")])
    clone_command = [
        "git",
        "clone",
        "--bare",
        "--quiet",
        "--depth=2",
        "--no-tags",
        "--branch=main",
    ]
    subprocess.run([*clone_command, mirror.git_dir.as_uri(), shallow_dir], check=True)
    first_scan = MirrorScan(manifest, str(tmp_path))
    subprocess.run(
        [
            "git",
            f"--git-dir={shallow_dir}",
            "fetch",
            "--quiet",
            "--unshallow",
            "origin",
            "main",
        ],
        check=True,
    )
    second_scan = MirrorScan(manifest, str(tmp_path), handled=first_scan.tips())
    assert (first_scan.commit_log().count(), second_scan.commit_log().count()) == (2, 8)


def test_scan_opens_only_requested_mirrors(spark, tmp_path, mirror):
    paths = {
        "manifest": tmp_path / "manifest.csv",
        "mirror_root": tmp_path,
        "output": tmp_path / "scan",
    }
    leadline("scan", "--skip-commits", only="lost", **paths)
    assert collect_sorted(
        Store(spark, str(tmp_path / "scan")).read(REJECTS), "repo_name"
    ) == [("lost",)]


def test_query_applies_release_pattern_and_time_zone(spark, tmp_path):
    for name, df in zip(
        ("refs", "commit_log"), demo.history(spark, {"refs/tags/v1.0": "A"})
    ):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    options = {"release_pattern": "refs/tags/v.*", "zone": "Asia/Tokyo"}
    leadline(
        "query",
        "release_attribution",
        tables=tmp_path,
        save_as=tmp_path / "result",
        **options,
    )
    local_ts = parse_ts("2023-01-10 18:00")
    assert collect_sorted(spark.read.parquet(str(tmp_path / "result"))) == [
        ("demo", "A", local_ts, "refs/tags/v1.0", local_ts)
    ]


def test_end_to_end_from_mirrors_to_reports(spark, tmp_path, mirror, capsys):
    paths = {"warehouse": tmp_path / "warehouse", "output": tmp_path / "reports"}
    leadline("init", warehouse=paths["warehouse"], first_repo="demo")
    leadline(
        "run",
        manifest=tmp_path / "manifest.csv",
        mirror_root=tmp_path,
        run_time="2024-03-15T02:00",
        **paths,
    )
    warehouse = Store(spark, str(paths["warehouse"]))
    output = str(paths["output"])
    assert collect_sorted(publishing.summarize_reports(warehouse, output)) == [
        ("demo", 1, 2, 3, 7, 5, 2),
        ("empty", 0, 0, 0, 0, 0, None),
    ]
    assert collect_sorted(warehouse.read(REJECTS), "reason") == [
        ("missing_directory",),
        ("no_commit",),
        ("unreadable",),
    ]
    assert "missing_directory" in capsys.readouterr().out
    assert leadline("check", warehouse=paths["warehouse"]) == 0

    leadline(
        "query",
        "lead_time_by_month",
        tables=paths["warehouse"],
        save_as=tmp_path / "result",
        format="csv",
    )
    result = spark.read.csv(str(tmp_path / "result"), header=True, inferSchema=True)
    assert collect_sorted(result) == [("demo", 1, 5, 4), ("demo", 3, 2, -1)]


def test_backfilled_warehouse_can_be_published_before_first_commit_load(
    spark, tmp_path
):
    make_df(spark, REF_SCANS, demo.listing_rows("2024-03-14")).write.parquet(
        str(tmp_path / "ref_scans.parquet")
    )
    demo.history(spark)[1].write.parquet(str(tmp_path / "commit_log.parquet"))
    leadline("backfill", tables=tmp_path, warehouse=tmp_path / "warehouse")
    leadline(
        "publish",
        warehouse=tmp_path / "warehouse",
        output=tmp_path / "reports",
        as_of="2024-03-01",
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/reports/active_branches")
    ) == [("demo", 1, 0)]
    assert spark.read.parquet(f"{tmp_path}/reports/released_commits").count() == 13


def test_cli_usage_errors_exit_with_clear_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="has no table commits"):
        leadline("query", "lead_time_by_month", tables=tmp_path)
    with pytest.raises(SystemExit, match="takes no snapshot_id"):
        leadline("query", "lead_time_by_month", tables=tmp_path, snapshot_id=1)


def test_staged_and_direct_exports_store_same_releases(spark, tmp_path, mirror):
    source_options = {"manifest": tmp_path / "manifest.csv", "mirror_root": tmp_path}
    leadline(
        "export-mirrors",
        "--skip-commits",
        warehouse=tmp_path / "direct",
        **source_options,
    )
    leadline("scan", output=tmp_path / "scan", **source_options)
    leadline("export-history", tables=tmp_path / "scan", warehouse=tmp_path / "staged")
    direct, staged = (
        collect_sorted(Store(spark, str(tmp_path / name)).read(RELEASES))
        for name in ("direct", "staged")
    )
    assert direct == staged and len(direct) == 4

    (tmp_path / "requests.csv").write_text(
        ",".join(REPO_CHANGES.columns) + "\n1,demo,rename,app,\n"
    )
    leadline(
        "change-repos",
        warehouse=tmp_path / "staged",
        requests=tmp_path / "requests.csv",
    )
    leadline("compact", warehouse=tmp_path / "staged")
    staged_store = Store(spark, str(tmp_path / "staged"))
    assert collect_sorted(staged_store.read(REPOS)) == [("app",)]
    assert not any(staged_store.folders(table).patches for table in WAREHOUSE_TABLES)
