"""Fault injection that simulates a node failure at a chosen point in a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

from heatfeat.sources.storage import SharedPath


class SimulatedInterruption(Exception):
    """The job was stopped by the test."""


@contextmanager
def stopped_at(is_fatal: Callable[[str], bool], after: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before (or after) a rename commits a matching path."""
    original_rename = SharedPath.rename

    def rename_or_fail(source: SharedPath, target: SharedPath) -> None:
        if after or not is_fatal(str(target)):
            original_rename(source, target)
        if is_fatal(str(target)):
            raise SimulatedInterruption("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SharedPath, "rename", rename_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
