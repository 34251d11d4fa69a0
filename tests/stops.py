"""Fault injection that simulates a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillhouse.storage.numbered_folders import VersionedFolders


@contextmanager
def stopping_before(table: str, batch: int) -> Iterator[None]:
    """Inject a failure between writing and committing `batch` of `table`, and assert that the block raises it."""
    original_write = VersionedFolders.write

    def patched_write(folders, version, write_files):
        def write_files_then_fail(folder):
            write_files(folder)
            raise RuntimeError("stopped by the test")

        should_fail = version == batch and folders.root.endswith(f"/{table}.files")
        return original_write(
            folders, version, write_files_then_fail if should_fail else write_files
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(VersionedFolders, "write", patched_write)
        yield
