"""Fault injection that simulates a job crash at a chosen commit."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from spokewise.storage.paths import SharedPath


@contextmanager
def stopped_at_commit(number: int, *, just_after: bool = False) -> Iterator[None]:
    """Fail commit ``number`` (1-based) and all later commits, and assert that the block raises.

    With ``just_after``, that commit is persisted but the job fails before it is acknowledged.
    """
    original_publish = SharedPath.publish_text
    commit_counter = itertools.count(1)

    def publish_with_failure(path: SharedPath, text: str) -> None:
        current_commit = next(commit_counter)
        if current_commit < number + just_after:
            original_publish(path, text)
        if current_commit >= number:
            raise InterruptedError("stopped by the test")

    with mock.patch.object(SharedPath, "publish_text", publish_with_failure):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
