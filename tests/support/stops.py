"""Inject job failures at commit boundaries, where recovery is hardest."""

from contextlib import contextmanager
from itertools import count
from unittest import mock

from lateline.storage.filesystem import Folder


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_at_commit(number: int, after: bool = False):
    """Crash just before the `number`th commit in this context, or just after it if `after`."""
    original_publish = Folder.publish
    commit_counter = count(1)

    def publish_or_crash(folder: Folder, name: str, text: str) -> None:
        should_crash = next(commit_counter) == number
        if after or not should_crash:
            original_publish(folder, name, text)
        if should_crash:
            raise SimulatedCrash

    with mock.patch.object(Folder, "publish", publish_or_crash):
        yield
