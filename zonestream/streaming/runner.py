"""Run a group of streaming queries as one job: all finish, or all stop."""

from __future__ import annotations

import threading
import time
from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery


class StreamGroupFailed(RuntimeError):
    """One query of a group failed; the others were stopped."""


def _failure(q: StreamingQuery) -> str | None:
    error = q.exception()
    if error is None:
        return None
    first_line = str(error).strip().splitlines()[0] if str(error).strip() else type(error).__name__
    return f"query {q.name or q.id} failed: {first_line}"


def await_all(queries: Sequence[StreamingQuery], timeout_seconds: float | None = None, poll_seconds: float = 0.5):
    """Wait until every query of the group has terminated.

    The first failure stops every other query and is raised as
    :class:`StreamGroupFailed` with the original error text; so is a timeout.
    Queries started with ``availableNow`` terminate once their input is processed.
    """
    deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    pending = list(queries)
    try:
        while pending:
            for q in list(pending):
                if not q.isActive:
                    pending.remove(q)
                    failure = _failure(q)
                    if failure:
                        raise StreamGroupFailed(failure)
            if not pending:
                break
            if deadline is not None and time.monotonic() > deadline:
                raise StreamGroupFailed(f"{len(pending)} queries still running after {timeout_seconds} s")
            try:
                pending[0].awaitTermination(poll_seconds)
            except StreamingQueryException:
                pass
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def follow_until(queries: Sequence[StreamingQuery], stop: threading.Event, poll_seconds: float = 0.5) -> None:
    """Let a group of live queries run until ``stop`` is set, then stop each between two micro-batches.

    A query that ends by itself stops the others, and its error is raised as
    :class:`StreamGroupFailed`.
    """
    while not stop.wait(poll_seconds):
        ended = [q for q in queries if not q.isActive]
        if ended:
            for q in queries:
                q.stop()
            raise StreamGroupFailed(_failure(ended[0]) or f"query {ended[0].name or ended[0].id} was stopped")
    for q in queries:
        while q.isActive and q.status["isTriggerActive"]:
            time.sleep(poll_seconds / 10)
        q.stop()
