"""Run test cases concurrently, since small Spark jobs spend most of their time waiting on stages."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pytest

_MAX_CONCURRENT_CASES = 8


@contextmanager
def started_cases(
    request: pytest.FixtureRequest, parameter: str, work: Callable
) -> Iterator[dict[Any, Future]]:
    """Submit ``work`` for each value of ``parameter`` in the selected tests that use the requesting fixture."""

    def uses_fixture_instance(item: pytest.Function) -> bool:
        if (
            item.module is not request.module
            or request.fixturename not in item.fixturenames
        ):
            return False
        return item.callspec.params.get(request.fixturename) == getattr(
            request, "param", None
        )

    values = dict.fromkeys(
        item.callspec.params[parameter]
        for item in request.session.items
        if uses_fixture_instance(item)
    )
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_CASES)
    try:
        yield {value: pool.submit(work, value) for value in values}
    finally:
        pool.shutdown(cancel_futures=True)
