"""Tests that every built-in query expressible in SQL matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from leadline.cli import QUERIES
from leadline.operators.joins import HOT_KEY_ROWS_SETTING
from leadline.plans import history_sql, loads_sql, reports_sql, streams_sql
from tests.sql_check import assert_same_result

STATEMENTS = {
    name.lower(): sql
    for module in (history_sql, reports_sql, loads_sql, streams_sql)
    for name, sql in vars(module).items()
    if name.isupper() and name.lower() in QUERIES
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def setting(request, spark, data_root, odd_folder) -> tuple[SparkSession, str]:
    """Return the Spark session and table directory for each dataset.

    The edge-case dataset ("odd") runs as it would at scale, with no broadcasts, salted keys and sliced groups.
    """
    if request.param == "sample":
        return spark, str(data_root / "sf0.001")
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(HOT_KEY_ROWS_SETTING, 3)
    return session, str(odd_folder)


@pytest.fixture(scope="module")
def comparisons(request, setting):
    """Run the selected comparisons concurrently, since a small query leaves most cores idle."""
    session, tables_dir = setting
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }

    def assert_matches_sql(name: str) -> None:
        assert_same_result(
            QUERIES[name](session, tables_dir), STATEMENTS[name], tables_dir
        )

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(assert_matches_sql, name)
        for name in STATEMENTS
        if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
