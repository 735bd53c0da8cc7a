"""Schemas and keys for the input and warehouse tables."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()
DATE = DateType()
BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
PARENTS = ArrayType(TEXT)

# Limits of the warehouse's text and timestamp columns.
MAX_TEXT_LENGTH = 100
EARLIEST_TIME = datetime(1900, 1, 1)
LATEST_TIME = datetime(2079, 6, 6, 23, 59)

# Forks share commit hashes, so every key includes the repository.
COMMIT_KEY = ["repo_name", "commit_hash"]
SNAPSHOT_KEY = ["repo_name", "snapshot_id"]
LISTING_KEY = ["repo_name", "scanned_at"]


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, schema, primary key and optional auto-increment (``serial``) column."""

    name: str
    schema: StructType
    key: list[str]
    serial: str | None = None

    @classmethod
    def declare(
        cls,
        name: str,
        key: dict[str, DataType],
        required: dict[str, DataType] | None = None,
        optional: dict[str, DataType] | None = None,
        serial: str | None = None,
    ) -> "Table":
        """Define a table with the given columns, in order. Only ``optional`` columns are nullable."""
        fields = [
            StructField(column, data_type, False)
            for column, data_type in (key | (required or {})).items()
        ]
        fields += [
            StructField(column, data_type, True)
            for column, data_type in (optional or {}).items()
        ]
        return cls(name, StructType(fields), list(key), serial)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def values(self) -> list[str]:
        """The names of the non-key columns."""
        return [column for column in self.columns if column not in self.key]

    def columns_of(self, data_type: DataType) -> list[str]:
        return [field.name for field in self.schema if field.dataType == data_type]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` and cast them to the declared types."""
        return df.selectExpr(*self.casts())

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
        return spark.sql(self.no_rows())

    def no_rows(self) -> str:
        return f"SELECT {', '.join(self.casts('NULL'))} WHERE false"

    def casts(self, value: str | None = None) -> list[str]:
        """Return an aliased SQL CAST expression per column, casting ``value`` instead of the column if given."""
        sql_types = {
            f"`{field.name}`": field.dataType.simpleString() for field in self.schema
        }
        return [
            f"CAST({value or name} AS {sql_type}) AS {name}"
            for name, sql_type in sql_types.items()
        ]


MIRRORS = Table.declare("mirrors", key={"repo_name": TEXT}, required={"git_dir": TEXT})
GIT_OBJECTS = Table.declare(
    "git_objects",
    key={"repo_name": TEXT, "object_id": TEXT},
    required={"object_type": TEXT, "body": TEXT},
)
COMMIT_LOG = Table.declare(
    "commit_log",
    key={"repo_name": TEXT, "commit_hash": TEXT},
    optional={"author_ts": TIME, "parents": PARENTS},
)
REFS = Table.declare(
    "refs",
    key={"repo_name": TEXT, "ref_name": TEXT},
    required={"object_id": TEXT},
    optional={"commit_hash": TEXT},
)
RESCAN_REFS = Table("rescan_refs", REFS.schema, REFS.key)
RESCAN_COMMITS = Table("rescan_commits", COMMIT_LOG.schema, COMMIT_LOG.key)
REF_SCANS = Table.declare(
    "ref_scans",
    key={"repo_name": TEXT, "scanned_at": TIME, "ref_name": TEXT},
    required={"object_id": TEXT},
    optional={"commit_hash": TEXT},
)
REPO_CHANGES = Table.declare(
    "repo_changes",
    key={"change_id": BIGINT},
    required={"repo_name": TEXT},
    optional={"change_kind": TEXT, "new_name": TEXT, "requested_at": TIME},
)

REPOS = Table.declare("repos", key={"repo_name": TEXT})
SNAPSHOTS = Table.declare(
    "snapshots",
    key={"repo_name": TEXT, "snapshot_id": BIGINT},
    required={"snapshot_timestamp": TIME},
    serial="snapshot_id",
)
BRANCHES = Table.declare(
    "branches",
    key={"repo_name": TEXT, "snapshot_id": BIGINT, "branch_name": TEXT},
    required={"commit_hash": TEXT},
    serial="snapshot_id",
)
RELEASES = Table.declare(
    "releases",
    key={"repo_name": TEXT, "release_name": TEXT},
    required={"release_timestamp": TIME, "commit_hash": TEXT, "ref_object_id": TEXT},
)
COMMITS = Table.declare(
    "commits",
    key={"repo_name": TEXT, "commit_hash": TEXT},
    required={"commit_timestamp": TIME},
    optional={"release_timestamp": TIME},
)
COMMIT_EDGES = Table.declare(
    "commits_parent_child",
    key={"repo_name": TEXT, "commit_child_hash": TEXT, "commit_parent_hash": TEXT},
)

# In dependency order: each table follows the tables it references.
WAREHOUSE_TABLES = (REPOS, SNAPSHOTS, BRANCHES, RELEASES, COMMITS, COMMIT_EDGES)

# Records that a job could not load, with the reason. Stored alongside the warehouse tables.
REJECTS = Table.declare(
    "rejects",
    key={"repo_name": TEXT, "item_kind": TEXT, "item_name": TEXT, "reason": TEXT},
)
