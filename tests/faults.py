"""Fault injection and instrumentation helpers for tests."""

from contextlib import contextmanager
from itertools import count
from unittest import mock

from tastetrail.sources.versions import PendingVersion


class Stopped(Exception):
    """Simulates an application crash."""


@contextmanager
def stopping(after_commits=0, once_committed=False):
    """Allow ``after_commits`` commits, then crash just before the next one, or just after it if ``once_committed``."""
    original_commit = PendingVersion.commit
    call_counter = count()

    def failing_commit(pending_version, **metadata):
        if next(call_counter) < after_commits:
            return original_commit(pending_version, **metadata)
        if once_committed:
            original_commit(pending_version, **metadata)
        raise Stopped

    with mock.patch.object(PendingVersion, "commit", failing_commit):
        yield


def spy_on(target, method_name):
    """Record calls to a method without changing its behavior."""
    return mock.patch.object(
        target, method_name, autospec=True, side_effect=getattr(target, method_name)
    )


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks from a local session, as if its executors had been lost."""
    jsc = spark.sparkContext._jsc
    block_manager = jsc.sc().env().blockManager()
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        block_manager.executorId()
    )
    for rdd_id in list(jsc.getPersistentRDDs().keys()):
        block_manager.master().removeRdd(rdd_id, True)


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes that a local session has written so far."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()
