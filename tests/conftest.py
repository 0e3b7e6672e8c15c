"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from sensorlake.session import BROADCAST_ROWS_KEY, SLICE_ROWS_KEY, changed_settings
from sensorlake.store import Store, Table
from sensorlake.store.folder import Folder
from tests.builders import DataFrameBuilder, create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def make(spark: SparkSession) -> DataFrameBuilder:
    return DataFrameBuilder(spark)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def outage(monkeypatch: pytest.MonkeyPatch) -> Callable[..., AbstractContextManager]:
    """Provide a context manager that injects and expects a failure just before or after the next commit to a table."""
    original_publish = Folder.publish

    @contextmanager
    def inject_failure(table: Table, after_write: bool = False) -> Iterator[None]:
        def publish_or_fail(folder: Folder, name: str, text: str) -> None:
            should_fail = folder.path == table.root.path and f'"{table.name}/' in text
            if after_write or not should_fail:
                original_publish(folder, name, text)
            if should_fail:
                raise OSError("made-up outage")

        with monkeypatch.context() as patch, pytest.raises(
            (OSError, StreamingQueryException), match="made-up outage"
        ):
            patch.setattr(Folder, "publish", publish_or_fail)
            yield

    return inject_failure


@pytest.fixture
def crowded(spark: SparkSession) -> Iterator[None]:
    """Lower the skew and broadcast thresholds so tiny inputs exercise the hot-channel and large-lookup code paths."""
    with changed_settings(
        spark,
        {
            SLICE_ROWS_KEY: "4",
            BROADCAST_ROWS_KEY: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture(params=["roomy", "crowded"])
def any_limits(request: pytest.FixtureRequest) -> None:
    """Run a test with the default thresholds and again with the lowered ones from `crowded`."""
    if request.param == "crowded":
        request.getfixturevalue("crowded")
