"""Run writes concurrently to improve cluster utilization while preserving commit order."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target

from playledger.sources.store import Store

Job = Callable[[Store], Any]


def run_in_parallel(store: Store, *jobs: Job) -> list:
    """Run jobs that write to different tables concurrently and return their results.

    Writes are committed in job order. If a job fails, earlier jobs' tables are updated and later jobs'
    tables are left unchanged, as if the jobs had run sequentially.
    """
    futures = []
    with ThreadPoolExecutor(len(jobs)) as pool:
        for job in jobs:
            futures.append(
                pool.submit(inheritable_thread_target(store.spark)(job), store)
            )
            store = store.after(futures[-1].result)
    return [future.result() for future in futures]
