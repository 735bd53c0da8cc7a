"""Parse commits and annotated tags from raw Git objects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from leadline.functions.git_headers import (
    extract_header,
    extract_header_value,
    extract_header_values,
    parse_signature_time,
)
from leadline.functions.times import seconds_between
from leadline.operators.graph.chains import resolve_chains_by_doubling
from leadline.operators.joins import join_lookup


def parse_commits(commits: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse commit objects into commit log rows, passing ``extra_cols`` through.

    ``author_ts`` is null if the author line is missing or malformed.
    """
    return commits.withColumn("header", extract_header("body")).select(
        "repo_name",
        col("object_id").alias("commit_hash"),
        parse_signature_time(col("header"), "author").alias("author_ts"),
        extract_header_values(col("header"), "parent").alias("parents"),
        *extra_cols,
    )


def peel_tags(objects: DataFrame) -> DataFrame:
    """Resolve each tag object to its final target, following nested tags.

    ``lag_seconds`` is the delay from the target commit's author timestamp, which reports use, to the tag's creation.
    """
    header = extract_header("body")
    tags = objects.where(col("object_type") == "tag").select(
        "repo_name",
        col("object_id").alias("commit_hash"),
        extract_header_value(header, "tag").alias("tag_name"),
        parse_signature_time(header, "tagger").alias("tagged_at"),
        F.slice(extract_header_values(header, "object"), 1, 1).alias("parents"),
        extract_header_value(header, "object").alias("chain_end"),
        lit(1).alias("chain_length"),
    )
    peeled_tags = resolve_chains_by_doubling(tags.distinct()).withColumnRenamed(
        "chain_end", "target_id"
    )
    author_ts = when(
        col("object_type") == "commit",
        parse_signature_time(extract_header("body"), "author"),
    )
    targets = objects.select(
        "repo_name",
        col("object_id").alias("target_id"),
        col("object_type").alias("target_type"),
        author_ts.alias("author_ts"),
    )
    return join_lookup(
        peeled_tags, targets.distinct(), ["repo_name", "target_id"], "left"
    ).select(
        "repo_name",
        col("commit_hash").alias("object_id"),
        "tag_name",
        "target_id",
        "target_type",
        col("chain_length").alias("tag_depth"),
        "tagged_at",
        seconds_between("author_ts", "tagged_at").alias("lag_seconds"),
    )
