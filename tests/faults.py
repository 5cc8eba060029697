"""Fault injection helpers that simulate a job being interrupted mid-run."""

from collections.abc import Callable

import pytest


class Stopped(Exception):
    pass


def stop_once(
    monkeypatch: pytest.MonkeyPatch,
    owner: object,
    name: str,
    instead: Callable | None = None,
) -> None:
    """Make the next call to ``owner.name`` run ``instead``, if given, then raise. Later calls are unaffected."""
    original = getattr(owner, name)

    def failing_stub(*args, **kwargs):
        monkeypatch.setattr(owner, name, original)
        if instead:
            instead(*args, **kwargs)
        raise Stopped(name)

    monkeypatch.setattr(owner, name, failing_stub)


def stop_after(monkeypatch: pytest.MonkeyPatch, owner: object, name: str) -> None:
    """Make the next call to ``owner.name`` run to completion, then raise."""
    stop_once(monkeypatch, owner, name, instead=getattr(owner, name))
