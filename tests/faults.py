"""Fault injection for simulating a crash after data is written but before it is committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from moodtape.sources.files import CommitLog


class SimulatedCrash(Exception):
    """Raised in place of a commit to simulate a job failure."""


@contextmanager
def stop_before_commit(number: int = 1) -> Iterator[None]:
    """Patch ``CommitLog.add`` so that the ``number``-th commit raises ``SimulatedCrash``."""
    original_add = CommitLog.add
    commit_counter = count(1)

    def add_or_raise(log: CommitLog, name: str) -> None:
        if next(commit_counter) == number:
            raise SimulatedCrash("stopped before a commit")
        original_add(log, name)

    with patch.object(CommitLog, "add", add_or_raise):
        yield
