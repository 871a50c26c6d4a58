"""Test that cached blocks are replicated for task locality only if no row data is duplicated."""

from __future__ import annotations

import pytest

from lossrun.models.fitting import blocks


@pytest.mark.parametrize(
    ("master", "folder", "copies"),
    [("yarn", "/shared", 3), ("yarn", None, 1), ("local[4]", "/shared", 1)],
)
def test_only_file_references_are_replicated_across_executors(master, folder, copies):
    assert blocks._get_storage_level(master, folder).replication == copies
