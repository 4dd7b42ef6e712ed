from pathlib import Path
from unittest.mock import Mock

import pytest

from wickline.session import (
    CHECKPOINT_DIR_SETTING,
    make_temp_path,
    setting,
    get_checkpoint_dir,
    staging,
)


def mock_unconfigured_session(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_temp_paths_are_unique_and_under_configured_checkpoint_dir(spark):
    assert make_temp_path(spark, "job").startswith(
        spark.conf.get(CHECKPOINT_DIR_SETTING)
    )
    assert make_temp_path(spark, "job") != make_temp_path(spark, "job")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(mock_unconfigured_session("yarn"))


def test_local_session_creates_checkpoint_dir():
    session = mock_unconfigured_session("local[2]")
    checkpoint_dir = get_checkpoint_dir(session)
    assert Path(checkpoint_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_overridden_setting_is_restored_after_exception(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with pytest.raises(KeyError), setting(spark, key, "77"):
        raise KeyError(spark.conf.get(key))
    assert spark.conf.get(key) == original_value


def test_staged_files_are_deleted_on_context_exit(spark):
    with staging(spark) as stage:
        staged_df = stage(spark.range(3))
        files = [Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles()]
        assert staged_df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
