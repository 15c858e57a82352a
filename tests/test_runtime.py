import threading
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from learnlake.runtime.concurrency import map_concurrently, thread_safe_cache
from learnlake.runtime.folders import Folder
from learnlake.runtime.scratch import materialize, scratch_scope, get_shared_directory
from learnlake.runtime.session import configure_session
from learnlake.settings import Settings


def mock_session_without_checkpoint_dir(master: str) -> SimpleNamespace:
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_materialize_writes_under_checkpoint_directory(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_directory(mock_session_without_checkpoint_dir(master))


def test_local_mode_does_not_require_checkpoint_directory():
    assert get_shared_directory(mock_session_without_checkpoint_dir("local[2]"))


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_until_exit()
    with pytest.raises(FileExistsError), Folder(spark, str(tmp_path)).temporary():
        pass
    assert tmp_path.exists()


def test_scratch_scope_deletes_only_files_written_by_its_threads(spark):
    def write_scratch_file(label: str) -> Path:
        return Path(
            materialize(spark.range(1), label).inputFiles()[0].removeprefix("file://")
        )

    unscoped_file = write_scratch_file("outside")
    with scratch_scope(spark):
        scoped_files = map_concurrently(spark, write_scratch_file, ["first", "second"])
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists()
    assert not any(file.exists() for file in scoped_files)


def test_configure_session_forces_utc_and_preserves_other_overrides(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "9000")
    configure_session(session)
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == "9000"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_thread_safe_cache_computes_each_key_once(spark):
    calls = []
    start_barrier = threading.Barrier(4, timeout=60)
    compute = thread_safe_cache(lambda item: calls.append(item) or item * 2)

    def read(item: int) -> int:
        start_barrier.wait()
        return compute(item)

    assert map_concurrently(spark, read, [1, 2, 1, 1]) == [2, 4, 2, 2]
    assert sorted(calls) == [1, 2]


def test_thread_safe_cache_propagates_errors_to_waiting_threads(spark):
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, thread_safe_cache(lambda item: 1 / item), [1, 0, 0])


def test_processing_time_requires_time_zone():
    with pytest.raises(ValueError, match="time zone"):
        Settings(datetime(2025, 3, 1))
