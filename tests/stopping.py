"""Fault injection helpers that simulate a job crash at a chosen step."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

_STOP_MESSAGE = "stopped by the test"


@contextmanager
def stop_in(target: object, method_name: str) -> Iterator[None]:
    """Patch the method to raise instead of running, and assert that the block fails with that error."""
    with mock.patch.object(
        target, method_name, side_effect=InterruptedError(_STOP_MESSAGE)
    ):
        with pytest.raises(Exception, match=_STOP_MESSAGE):
            yield


@contextmanager
def stop_after(target: type, method_name: str) -> Iterator[None]:
    """Patch the method to raise after running, and assert that the block fails with that error."""
    original_method = getattr(target, method_name)

    def call_then_raise(*args: object, **kwargs: object) -> None:
        original_method(*args, **kwargs)
        raise InterruptedError(_STOP_MESSAGE)

    with mock.patch.object(target, method_name, call_then_raise), pytest.raises(
        Exception, match=_STOP_MESSAGE
    ):
        yield
