"""Submitting independent Spark jobs side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_all(tasks: list[Callable[[], object]], parallel: bool = True) -> list[object]:
    """Run independent tasks (each one or more Spark actions), in order of the list.

    With ``parallel`` the tasks are submitted from separate threads, so
    Spark schedules their jobs side by side and small jobs do not leave the
    cluster idle; the first error is raised once all have finished.
    """
    if not parallel or len(tasks) < 2:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [future.result() for future in futures]
