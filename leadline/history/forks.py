"""Find repositories that share commits, which would be double-counted in cross-repository totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    conv,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sha2,
    substring,
    xxhash64,
)

from leadline.cluster import materialize
from leadline.operators.graph.components import connected_components
from leadline.operators.joins import join_lookup
from leadline.schemas import COMMIT_KEY

# The self-join for a large fork family is salted into tiles of roughly this many repositories on one side.
REPOS_PER_TILE = 256


def fork_families(commit_log: DataFrame) -> DataFrame:
    """Group repositories into fork families: the connected components formed by shared commits.

    A family is identified by its smallest repository name. Each repository containing a commit is linked only
    to the first such repository by name, which yields the same components as linking every pair.
    """
    repo_commits = commit_log.select(*COMMIT_KEY)
    commits = materialize(
        repo_commits.groupBy("commit_hash").agg(
            F.min("repo_name").alias("first_holder"),
            (F.min("repo_name") != F.max("repo_name")).alias("is_shared"),
        )
    )
    edges = join_lookup(
        repo_commits, commits.where("is_shared"), ["commit_hash"]
    ).select("repo_name", "first_holder")
    commit_counts = commits.groupBy(col("first_holder").alias("repo_name")).agg(
        count("*").alias("first_held"), count_if(~col("is_shared")).alias("own_commits")
    )
    members = materialize(
        commit_counts.join(
            connected_components(edges).toDF("repo_name", "family"), "repo_name", "full"
        )
        .withColumn("family", coalesce("family", "repo_name"))
        .fillna(0)
    )
    families = members.groupBy("family").agg(
        count("*").alias("family_size"), F.sum("first_held").alias("family_commits")
    )
    return join_lookup(members, families, ["family"]).select(
        "repo_name", "family", "family_size", "family_commits", "own_commits"
    )


def compute_fork_overlap(
    commit_log: DataFrame, repos_per_tile: int = REPOS_PER_TILE
) -> DataFrame:
    """Return shared and exclusive commit counts for each pair of repositories with a commit in common.

    Commits that appear in the same set of repositories are pre-aggregated before the self-join, so pairs are
    generated once per repository set rather than once per commit, regardless of the shared history's length.
    """
    repo_commits = materialize(
        commit_log.groupBy(*COMMIT_KEY).agg(F.max("author_ts").alias("author_ts"))
    )
    repo_set_stats = materialize(
        join_lookup(repo_commits, _hash_repo_sets(repo_commits), ["commit_hash"])
        .groupBy("holders", "digest", "repo_name")
        .agg(count("*").alias("commits"), F.max("author_ts").alias("latest"))
    )
    num_tiles = ceil(col("holders") / repos_per_tile)
    left = repo_set_stats.withColumn(
        "tile", pmod(xxhash64("repo_name"), num_tiles)
    ).alias("a")
    right = repo_set_stats.withColumn(
        "tile", explode(sequence(lit(0), num_tiles - 1))
    ).alias("b")
    pairs = (
        left.join(right, ["holders", "digest", "tile"])
        .where(col("a.repo_name") < col("b.repo_name"))
        .groupBy(col("a.repo_name").alias("repo_a"), col("b.repo_name").alias("repo_b"))
        .agg(
            F.sum("a.commits").alias("shared_commits"),
            F.max(greatest("a.latest", "b.latest")).alias("last_shared"),
        )
    )
    # Pairs per repository are bounded by the number of repositories, so neither join has a hot key.
    commit_counts = repo_commits.groupBy("repo_name").count()
    return (
        pairs.join(commit_counts.toDF("repo_a", "size_a"), "repo_a")
        .join(commit_counts.toDF("repo_b", "size_b"), "repo_b")
        .select(
            "repo_a",
            "repo_b",
            "shared_commits",
            (col("size_a") - col("shared_commits")).alias("only_a"),
            (col("size_b") - col("shared_commits")).alias("only_b"),
            "last_shared",
        )
    )


def _hash_repo_sets(repo_commits: DataFrame) -> DataFrame:
    """Return each shared commit with its repository count (``holders``) and a ``digest`` of the repository names.

    The digest is an order-independent, 180-bit XOR of name hashes, so the names never need to be collected.
    """
    name_hash = sha2("repo_name", 256)
    hash_chunks = [
        conv(substring(name_hash, 1 + 15 * index, 15), 16, 10).cast("long")
        for index in range(3)
    ]
    return (
        repo_commits.groupBy("commit_hash")
        .agg(
            count("*").alias("holders"),
            array(*map(bit_xor, hash_chunks)).alias("digest"),
        )
        .where(col("holders") > 1)
    )
