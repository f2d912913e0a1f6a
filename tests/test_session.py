"""Tests for scratch folders and concurrent step execution."""

import pytest

from tollbook import filesystem
from tollbook.session import (
    materialize,
    run_concurrently,
    create_scratch_folder,
    scratch_scope,
    shared_folder,
)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert shared_folder(spark) == spark.sparkContext.getCheckpointDir()
    assert files and all(
        filesystem.qualified(spark, file).startswith(shared_folder(spark))
        for file in files
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_folder = create_scratch_folder(spark, "outside")
    with scratch_scope(spark):
        scoped_folders = [
            create_scratch_folder(spark, "inside"),
            *run_concurrently(spark, lambda: create_scratch_folder(spark, "thread")),
        ]
    assert [
        filesystem.exists(spark, folder)
        for folder in (unscoped_folder, *scoped_folders)
    ] == [True, False, False]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
