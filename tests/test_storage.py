"""Tests for scratch storage and versioned folders."""

from types import SimpleNamespace

import pytest

from starmart.session import run_concurrently
from starmart.storage.location import Location
from starmart.storage.scratch import (
    materialize,
    materialized,
    scratch_cleanup,
    new_scratch_folder,
    stored_result,
)
from starmart.storage.versions import VersionedFolder
from tests.support.frames import rows_of


def make_stub_session(master, conf):
    """Return a minimal SparkSession stub for resolving scratch folders."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first, second = (new_scratch_folder(session, "work").path for _ in range(2))
    assert first.startswith("hdfs:///shared/work-") and first != second


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(make_stub_session("yarn", {}), "work")


def test_materialized_deletes_files_on_exit(spark):
    with materialized(spark.range(3), "numbers") as df:
        assert df.count() == 3
        files = [Location(spark, path) for path in df.inputFiles()]
    assert files and not any(file.exists() for file in files)


def test_scratch_cleanup_deletes_only_folders_created_in_scope(spark):
    existing_folder = new_scratch_folder(spark, "earlier")
    (existing_folder / "file").create_marker()
    with scratch_cleanup():
        scoped_folder = new_scratch_folder(spark, "own")
        (scoped_folder / "file").create_marker()
    assert existing_folder.exists() and not scoped_folder.exists()


def test_stored_result_keeps_output_and_deletes_only_current_thread_intermediates(
    spark,
):
    intermediates = {}

    @stored_result
    def double_ids(df):
        intermediates["working"] = materialize(df, "working")
        (intermediates["foreign"],) = run_concurrently(
            spark, lambda: materialize(df, "foreign")
        )
        return intermediates["working"].selectExpr("2 * id AS id")

    @stored_result
    def quadruple_ids(df):
        intermediates["inner"] = double_ids(df)
        return double_ids(intermediates["inner"])

    assert sorted(rows_of(quadruple_ids(spark.range(3)))) == [(0,), (4,), (8,)]
    exists = {
        name: Location(spark, df.inputFiles()[0]).exists()
        for name, df in intermediates.items()
    }
    assert exists == {"working": False, "inner": False, "foreign": True}


def test_stored_result_deletes_intermediates_on_failure(spark):
    folders = []

    @stored_result
    def write_and_fail():
        folders.append(new_scratch_folder(spark, "working"))
        folders[0].write(spark.range(1))
        raise ValueError("no result")

    with pytest.raises(ValueError, match="no result"):
        write_and_fail()
    assert not folders[0].exists()


def test_new_version_replaces_all_tables(spark, folder):
    output = VersionedFolder(folder)
    output.replace({"a": spark.range(1), "b": spark.range(1)})
    output.replace({"a": output.read("a").selectExpr("id + 1")})
    assert rows_of(VersionedFolder(folder).read("a")) == [(1,)]
    assert output.current().names() == ["a.parquet"]


def test_failed_write_keeps_previous_version_current(spark, folder):
    output = VersionedFolder(folder)
    with pytest.raises(FileNotFoundError):
        output.current()
    output.replace({"a": spark.range(1)})
    failing_df = spark.range(1).selectExpr(
        "CAST(raise_error('disk on fire') AS int) AS id"
    )
    with pytest.raises(Exception, match="disk on fire"):
        output.replace({"a": spark.range(5), "b": failing_df})
    assert output.read("a").count() == 1


def test_expire_retains_versions_from_other_runs(spark, folder):
    VersionedFolder(folder).replace({"a": spark.range(1)})
    current_run = VersionedFolder(folder)
    for row_count in (2, 3):
        current_run.replace({"a": spark.range(row_count)})
    current_run.expire(below=3)
    assert list(current_run.versions()) == [1, 3]
