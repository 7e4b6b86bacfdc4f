"""Fault injection around table commits. ``table`` is a suffix of the target table's path."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

import pytest

from daybrief.storage.table import Table


def stopped_before_commit(table: str, skip: int = 0) -> AbstractContextManager[None]:
    """Inject and expect a failure between writing files and committing them, ignoring the first ``skip`` writes."""
    return _inject_failure_after("_write", table, skip)


def stopped_after_commit(table: str) -> AbstractContextManager[None]:
    """Inject and expect a failure immediately after a commit."""
    return _inject_failure_after("_commit", table, skip=0)


@contextmanager
def _inject_failure_after(step: str, table: str, skip: int) -> Iterator[None]:
    original_method = getattr(Table, step)
    call_counter = count()

    def call_then_fail(self: Table, *args, **kwargs):
        result = original_method(self, *args, **kwargs)
        if self.path.endswith(table) and next(call_counter) >= skip:
            raise RuntimeError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, step, call_then_fail)
        yield
