"""Tests for the storage layout: data skipping, bucketing and shuffle avoidance."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    input_file_name,
    spark_partition_id,
    xxhash64,
)
from leadline.schemas import COMMITS, BIGINT, TEXT, Table
from leadline.sources import layout
from leadline.sources.files import SharedPath
from leadline.sources.layout import BUCKET_BYTES_SETTING
from leadline.sources.scope import MAX_BUCKET_BITS, RepoScope, merge_ranges, repo_bucket
from leadline.sources.store import Change
from leadline.warehouse.catalog import register_tables_and_views
from tests.helpers import parse_ts, collect_sorted, count_rows_read

COUNTS = Table.declare(
    "counts", key={"repo_name": TEXT, "item": BIGINT}, optional={"amount": BIGINT}
)


def make_counts_df(spark, num_repos: int, rows_per_repo: int = 1):
    repo_name = format_string("repo-%05d", floor(col("id") / rows_per_repo))
    return (
        spark.range(num_repos * rows_per_repo)
        .select(repo_name, "id", xxhash64("id"))
        .toDF(*COUNTS.columns)
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.one_of(
        *[
            st.lists(st.tuples(strategy, strategy))
            for strategy in (st.text(max_size=3), st.integers())
        ]
    )
)
def test_merge_ranges_respects_limit_and_covers_all_inputs(pairs):
    ranges = [tuple(sorted(pair)) for pair in pairs]
    merged = merge_ranges(ranges, 3)
    assert len(merged) <= 3
    assert all(
        any(start <= low and high <= end for start, end in merged)
        for low, high in ranges
    )


def test_rows_read_scale_linearly_with_requested_repos(spark, store, tmp_path):
    store.commit([Change("append", COUNTS, make_counts_df(spark, 40_000, 5))])
    rows_read = {}
    for num_repos in (1, 1000, 1001, 10_000):
        scoped_df = store.within(RepoScope(make_counts_df(spark, num_repos))).read(
            COUNTS
        )
        rows_read[num_repos] = count_rows_read(
            spark, scoped_df.collect, tmp_path / f"{num_repos}"
        )
        assert scoped_df.where(col("item") < 5 * num_repos).count() == 5 * num_repos
    assert all(
        5 * num_repos <= num_rows <= 5 * num_repos + 1000
        for num_repos, num_rows in rows_read.items()
    )


def test_lookup_keys_from_other_repos_do_not_widen_scan_of_largest_repos(
    spark, store, tmp_path
):
    sizes_table = Table.declare(
        "sizes", key={"repo_name": TEXT}, required={"count": BIGINT}
    )
    hashes_table = Table.declare("hashes", key={"repo_name": TEXT, "commit_hash": TEXT})
    repo_expr = "CASE WHEN id < 3000 THEN concat('small-', id % 300) WHEN id % 2 = 0 THEN 'large' ELSE \"it's vast\" END"
    df = spark.range(203_000, numPartitions=1).selectExpr(
        f"{repo_expr} AS repo_name", "sha(string(id)) commit_hash", "id"
    )
    store.commit(
        [
            Change("append", hashes_table, df),
            Change("append", sizes_table, df.groupBy("repo_name").count()),
        ]
    )
    lookup_keys = hashes_table.conform(
        df.where("id < 1000 OR id IN (5000, 6000, 7001)")
    )
    rows_read = {}
    for label, store_view in {
        "together": store,
        "apart": store.sized_by(sizes_table, "count"),
    }.items():
        scoped_df = store_view.around(lookup_keys).read(hashes_table)
        rows_read[label] = count_rows_read(spark, scoped_df.count, tmp_path / label)
        assert lookup_keys.exceptAll(scoped_df).isEmpty()
    assert rows_read["together"] > 100_000 and rows_read["apart"] < 12_000


def test_large_repo_write_is_distributed_across_tasks(spark, store, configure):
    configure(BUCKET_BYTES_SETTING, 50_000)
    store.commit([Change("append", COUNTS, make_counts_df(spark, 1, 30_000))])
    rows_per_file = [
        count
        for _, count in store.read(COUNTS).groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 30_000 and max(rows_per_file) < 10_000


def test_sort_partition_size_is_independent_of_bucket_size(spark):
    repartitioned = layout.repartition_by_key_range(
        make_counts_df(spark, 2000, 10), COUNTS, bits=1
    )
    partition_sizes = [
        size
        for _, size in repartitioned.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 2000


def test_directory_with_few_buckets_is_partitioned_without_shuffle(
    spark, store, configure, monkeypatch
):
    configure(BUCKET_BYTES_SETTING, 100_000)
    monkeypatch.setattr(layout, "SORT_TASK_BYTES", 100_000 // 16)
    df = make_counts_df(spark, 3000, 10)
    monkeypatch.setattr(type(df), "repartitionByRange", None)
    store.commit([Change("append", COUNTS, df)])
    assert layout.BY_REPO in store.folders(COUNTS).base[0]
    assert collect_sorted(store.read(COUNTS)) == collect_sorted(df)
    assert collect_sorted(
        store.within(RepoScope(make_counts_df(spark, 1))).read(COUNTS)
    ) == collect_sorted(make_counts_df(spark, 1, 10))


def test_stored_hashes_compress_to_just_over_half_their_length(spark, store):
    hashes_table = Table.declare("hashes", key={"repo_name": TEXT, "commit_hash": TEXT})
    df = spark.range(20_000).selectExpr(
        "'demo' AS repo_name", "sha(string(id)) AS commit_hash"
    )
    store.commit([Change("append", hashes_table, df)])
    assert SharedPath(spark, store.folders(hashes_table).base[0]).size() < 20_000 * 25


def test_scope_of_many_scattered_repos_prunes_buckets_without_large_in_list(
    spark, store, configure
):
    configure(BUCKET_BYTES_SETTING, 50_000)
    df = make_counts_df(spark, 20_000)
    requested_df = df.where("item % 4 = 1")
    store.commit([Change("append", COUNTS, df)])
    scope = RepoScope(requested_df)
    bucket = repo_bucket(MAX_BUCKET_BITS).alias("bucket")
    assert all(
        str(predicate).count(",") < 1000
        for predicate in (scope.rows(COUNTS), scope.partitions())
    )
    scoped_df = store.within(scope).read(COUNTS)
    assert (
        requested_df.exceptAll(scoped_df).isEmpty()
        and scoped_df.select(bucket).subtract(requested_df.select(bucket)).isEmpty()
    )
