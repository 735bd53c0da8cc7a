"""Expose the warehouse to Spark SQL by registering its tables and the five delivery report views in the catalog."""

import re
from datetime import date

from leadline.schemas import WAREHOUSE_TABLES
from leadline.sources.store import Change, Store

_BRANCH_COUNT_SQL = """
SELECT repo_name, snapshot_id, coalesce(tips, 0) AS {count}
FROM `{schema}`.snapshots LEFT JOIN (
    SELECT repo_name, snapshot_id, count(*) AS tips
    FROM `{schema}`.branches JOIN `{schema}`.commits USING (repo_name, commit_hash)
    WHERE release_timestamp IS {release}
    GROUP BY ALL
) USING (repo_name, snapshot_id)
"""

_UNRELEASED_COMMITS_SQL = """
SELECT repo_name, coalesce(waiting, 0) AS unreleased_commit_count
FROM `{schema}`.repos LEFT JOIN (
    SELECT repo_name, count(*) AS waiting FROM `{schema}`.commits WHERE release_timestamp IS NULL GROUP BY ALL
) USING (repo_name)
"""

_LEAD_TIME_SQL = """
SELECT * FROM (
    SELECT repo_name, month(release_timestamp) AS month, count(*) AS commit_count,
        sum(datediff(date(release_timestamp), date(commit_timestamp))) div count(*) AS average_lead_time
    FROM `{schema}`.commits
    WHERE release_timestamp IS NOT NULL
    GROUP BY ALL
) JOIN `{schema}`.repos USING (repo_name)
"""

_RELEASED_COMMITS_SQL = """
SELECT repo_name, month_start, date_format(month_start, 'MMMM yyyy') AS month_label,
    coalesce(shipped, 0) AS commit_count
FROM (
    SELECT repo_name,
        explode(sequence({first}, trunc(add_months({today} - 1, 1), 'month'), INTERVAL 1 MONTH)) AS month_start
    FROM `{schema}`.repos
) LEFT JOIN (
    SELECT repo_name, trunc(date(release_timestamp), 'month') AS month_start, count(*) AS shipped
    FROM `{schema}`.commits
    WHERE release_timestamp >= CAST({first} AS TIMESTAMP_NTZ)
    GROUP BY ALL
) USING (repo_name, month_start)
"""

_CURRENT_UTC_DATE_SQL = "date(convert_timezone('UTC', localtimestamp()))"


def register_tables_and_views(
    store: Store, schema: str, as_of: date | None = None
) -> None:
    """Register the six tables and the report views under ``schema`` in the session's catalog.

    The views are ``active_branches``, ``inactive_branches``, ``unreleased_commits``, ``lead_time`` and
    ``released_commits``. Without ``as_of``, the last uses the current UTC date at query time. The schema name is saved
    in the warehouse, so every later commit from a session that shares the catalog repoints the tables at the new data.
    """
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", schema):
        raise ValueError("A schema name consists of letters, digits and underscores")
    spark = store.spark
    create_missing = [
        Change("replace", table, table.empty(spark))
        for table in WAREHOUSE_TABLES
        if not store.has(table)
    ]
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    store.sql_schemas.add(schema)
    store.publish(
        {table: store.folders(table) for table in WAREHOUSE_TABLES}
        | store.stage(create_missing)
    )

    today = f"DATE '{as_of.isoformat()}'" if as_of else _CURRENT_UTC_DATE_SQL
    first_month = f"trunc(add_months({today}, -12), 'month')"
    views = {
        "active_branches": _BRANCH_COUNT_SQL.format(
            schema=schema, count="active_branch_count", release="NOT NULL"
        ),
        "inactive_branches": _BRANCH_COUNT_SQL.format(
            schema=schema, count="inactive_branch_count", release="NULL"
        ),
        "unreleased_commits": _UNRELEASED_COMMITS_SQL.format(schema=schema),
        "lead_time": _LEAD_TIME_SQL.format(schema=schema),
        "released_commits": _RELEASED_COMMITS_SQL.format(
            schema=schema, today=today, first=first_month
        ),
    }
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.{name} AS {query}")
