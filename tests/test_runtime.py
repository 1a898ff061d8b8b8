from __future__ import annotations

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from rosterlake import runtime
from rosterlake.plans import inserting
from tests.support import settings


def mock_cluster_session(checkpoint_dir: str | None) -> mock.Mock:
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.configure_mock(master="yarn", applicationId="app")
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_root_uses_cluster_checkpoint_dir():
    root = runtime.scratch_root(mock_cluster_session("hdfs:///shared/"))

    assert root.path == "hdfs:///shared/rosterlake/app"


def test_scratch_root_does_not_fall_back_to_local_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.scratch_root(mock_cluster_session(None))


def test_spooled_files_are_deleted_on_context_exit(spark):
    with runtime.spooled(spark.range(3)) as df:
        files = [Path(urlparse(uri).path) for uri in df.inputFiles()]
        assert df.count() == 3
        assert all(file.exists() for file in files)

    assert files and not any(file.exists() for file in files)


def test_run_in_parallel_waits_for_all_tasks_before_raising(spark):
    counts = []

    with pytest.raises(ZeroDivisionError):
        runtime.run_in_parallel(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )

    assert counts == [5]


def test_job_cleans_up_scratch_tables_after_writing_result(spark, small_dir, tmp_path):
    scratch_dir = runtime.scratch_root(spark)
    initial_folders = {folder.name for folder in scratch_dir.glob("*")}

    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = inserting.insert_upsert_tables(spark, small_dir, str(tmp_path))

    assert {folder.name for folder in scratch_dir.glob("*")} == initial_folders
    assert not result_df.isEmpty()
