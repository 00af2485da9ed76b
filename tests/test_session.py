"""Intermediate tables and their removal."""

from __future__ import annotations

import os

import pytest

from ledgerlens.session import delete_folder, temporary_tables, written


def folder_of(frame) -> str:
    return os.path.dirname(frame.inputFiles()[0].removeprefix("file://"))


def test_intermediate_tables_go_with_their_block(spark):
    before = written(spark.range(3))
    with temporary_tables(spark):
        outer = folder_of(written(spark.range(4)))
        with pytest.raises(RuntimeError), temporary_tables(spark):
            inner = folder_of(written(spark.range(5)))
            raise RuntimeError("stopped")
        assert os.path.exists(outer) and not os.path.exists(inner)
    assert not os.path.exists(outer)
    assert before.count() == 3


def test_folders_of_others_are_never_deleted(spark, tmp_path):
    with pytest.raises(ValueError):
        delete_folder(spark, str(tmp_path))
    assert tmp_path.exists()
