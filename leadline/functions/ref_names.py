"""Column expressions that parse full ref names into a ref kind and, for releases, a package and version."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    substring_index,
    transform,
    when,
)

BRANCH_PREFIX = "refs/heads/"
TAG_PREFIX = "refs/tags/"
MAIN_BRANCH = "refs/heads/main"

# A tag is a release when its full name ends in "@" and a version of ASCII digits and dots.
RELEASE_PATTERN = r"refs/tags/.*@[0-9.]+"


def matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def is_branch(ref_col: str = "ref_name") -> Column:
    return col(ref_col).startswith(BRANCH_PREFIX)


def is_tag(ref_col: str = "ref_name") -> Column:
    return col(ref_col).startswith(TAG_PREFIX)


def is_release(ref_col: str = "ref_name", pattern: str = RELEASE_PATTERN) -> Column:
    """Return whether the ref is a tag whose entire name matches ``pattern``."""
    return is_tag(ref_col) & matches_fully(col(ref_col), pattern)


def ref_kind(ref_col: str = "ref_name", pattern: str = RELEASE_PATTERN) -> Column:
    """Classify a ref as ``branch``, ``release``, ``tag`` or ``other``."""
    return (
        when(is_branch(ref_col), "branch")
        .when(is_release(ref_col, pattern), "release")
        .when(is_tag(ref_col), "tag")
        .otherwise("other")
    )


def branch_prefix(ref_col: str) -> Column:
    """The folder that a branch is filed under, ``fix`` in ``refs/heads/fix/12``; else empty."""
    return regexp_extract(ref_col, r"\A[^/]*/[^/]*/([^/]*)/", 1)


def extract_package(release_col: str) -> Column:
    """Extract the package name between the tag prefix and the last ``@``. It may be empty or contain an ``@``."""
    return regexp_extract(release_col, rf"(?s)\A{TAG_PREFIX}(.*)@", 1)


def extract_version(release_col: str) -> Column:
    return substring_index(release_col, "@", -1)


def version_sort_key(version: Column) -> Column:
    """Build a numeric sort key for dotted versions with components of any length: 1.9 < 1.10, 1.02 = 1.2 < 1.2.0."""
    components = regexp_extract_all(version, lit("0*([0-9]+)"), 1)
    return transform(
        components,
        lambda digits: struct(length(digits).alias("size"), digits.alias("digits")),
    )
