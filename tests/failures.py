"""Fault injection: fail a chosen write to simulate a lost connection or a killed process."""

from contextlib import contextmanager

import pytest

from shelfrank.sources.files import Folder


@contextmanager
def failing_write(*path_parts):
    """Fail the write whose path contains all of ``path_parts`` and assert that the job raises.

    The files are written in full, but the job fails before they are committed.
    """
    original_creating = Folder.creating

    @contextmanager
    def fail_before_commit(folder, name):
        with original_creating(folder, name) as path:
            yield path
            if all(part in f"{folder.path}/{name}" for part in path_parts):
                raise OSError("failure staged by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "creating", fail_before_commit)
        with pytest.raises(Exception, match="failure staged by the test"):
            yield
