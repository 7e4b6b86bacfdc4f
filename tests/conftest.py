import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from daybrief.operators import skew
from daybrief.session import build_session
from tests.samples import generate_edge_case_tables, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        # A SparkContext keeps its first checkpoint directory, so suites that share a context must use the same path.
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The DST gap on 2024-03-10 exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("daybrief-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to a dataset of about 100,000 events."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data folder sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small edge-case dataset of nulls, duplicates, ties and boundary values."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def low_skew_limit(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    monkeypatch.setattr(skew, "MIN_PART_ROWS", 4)
