"""Shared Spark session, snapshot and warehouse fixtures."""

import os
from pathlib import Path

import pytest

from feedhouse.session import session_builder
from feedhouse.sources.folders import FolderStage
from feedhouse.storage import ranges
from feedhouse.storage.warehouse import Warehouse
from tests.snapshots import VARIANTS, build


def pytest_addoption(parser):
    parser.addoption(
        "--snapshot",
        default="troubled",
        help=f"What the jobs are tested on: {', '.join(VARIANTS)} or a folder in TEST_DATA_DIR.",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    # Tests run many query plans on tiny inputs, so favor fast JIT compilation over optimized code.
    os.environ.setdefault(
        "JAVA_TOOL_OPTIONS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.checkpoint.dir", str(scratch_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(scratch_dir / "catalog"))
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshot(request, data_dir, tmp_path_factory) -> str:
    snapshot_name = request.config.getoption("--snapshot", "troubled")
    if snapshot_name not in VARIANTS:
        return str(data_dir / snapshot_name)
    snapshot_dir = tmp_path_factory.mktemp(snapshot_name)
    build(snapshot_name, data_dir / "sf0.001", snapshot_dir)
    return str(snapshot_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), catalog=None)


@pytest.fixture
def small_ranges(monkeypatch) -> None:
    """Lower the target range size so that tables of a few kilobytes span multiple key ranges."""
    monkeypatch.setattr(ranges, "RANGE_BYTES", 2000)


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def stage(spark, landing) -> FolderStage:
    return FolderStage(spark, {"IN": str(landing)})
