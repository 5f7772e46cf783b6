"""Fault injection helper that simulates a job crash at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from types import ModuleType

import pytest


@contextmanager
def stop_after(module: ModuleType, name: str) -> Iterator[None]:
    """Patch a function to raise after its first call completes, and expect the block to fail."""
    original = getattr(module, name)

    def call_and_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(module, name, call_and_raise)
        yield
