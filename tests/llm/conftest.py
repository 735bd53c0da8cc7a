import pytest

from leadline.operators.joins import HOT_KEY_ROWS_SETTING


@pytest.fixture
def as_at_scale(configure):
    """Simulate large inputs by disabling automatic broadcast joins and salting keys with more than a few rows."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(HOT_KEY_ROWS_SETTING, 3)
