import itertools
import os
from pathlib import Path

import pytest

from tests.awkward_data import write_datasets
from wickline.operators import co_watching
from wickline.plans import joins, slicing, tiles
from wickline.session import build_session
from wickline.sources.folders import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use an ASCII default charset and a time zone with DST to expose any dependence on either.
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def large_scale_plans(configure, monkeypatch):
    """Force the large-scale code paths on small data: slicing, tiling, sharding and salted joins."""
    configure(slicing.SLICE_ROWS_SETTING, "3")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(tiles, "BLOCK_SYMBOLS", 8)
    monkeypatch.setattr(co_watching, "SHARD_ROWS", 50)
    monkeypatch.setattr(joins, "_ROWS_PER_COPY", 2)
    monkeypatch.setattr(joins, "_FIXED_SALT_CORES", 0)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_datasets(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_datasets(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stop_before_write(monkeypatch):
    """Inject a single failure just before the n-th subsequent table write is committed."""
    original_rename = Folder.rename

    def inject_failure(write_number: int):
        write_counter = itertools.count(1)

        def rename_or_fail(folder, target):
            if next(write_counter) == write_number:
                raise OSError("stopped by the test")
            original_rename(folder, target)

        monkeypatch.setattr(Folder, "rename", rename_or_fail)

    return inject_failure


@pytest.fixture(params=["sample", "awkward"])
def any_data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")
