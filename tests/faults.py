"""Fault injection helpers for crashing a job at a chosen commit."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from nextbuy.sources.stored import StoredTable


class Stopped(Exception):
    """Simulates the application being killed."""


@contextmanager
def stopping_at_commit(number: int) -> Iterator[None]:
    """Raise `Stopped` just before the `number`th table commit, after its files are written."""
    original_commit = StoredTable._commit
    call_counter = itertools.count(1)

    def commit_or_raise(*args: object) -> None:
        if next(call_counter) == number:
            raise Stopped
        original_commit(*args)

    with patch.object(StoredTable, "_commit", commit_or_raise):
        yield
