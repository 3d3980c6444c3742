"""Precompute the results of independent test cases concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_MAX_WORKERS = 6


def prefetch_results(
    request: pytest.FixtureRequest, compute: Callable[[str, str], object]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit ``compute(name, folder)`` for the module's selected cases, parametrized by ``name`` and ``data``.

    Small queries are dominated by single-threaded planning, so running them concurrently is much faster.
    """
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        item.callspec.params
        for item in module_items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(_MAX_WORKERS)
    yield {
        (case["name"], case["data"]): pool.submit(
            compute, case["name"], request.getfixturevalue(f"{case['data']}_folder")
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
