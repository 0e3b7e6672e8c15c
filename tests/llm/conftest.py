"""Fixtures for the corpus tests."""

import pytest

from sensorlake.session import changed_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use three shuffle partitions with AQE coalescing disabled, so even tiny inputs span multiple tasks."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with changed_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")
