"""Test helpers for session config overrides, fault injection and physical plan inspection."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from harvane.sources.folder import Folder


class SimulatedStop(Exception):
    """A simulated crash after data files are written but before the commit is published."""


@contextmanager
def stop_at_commit(number):
    """Allow the first `number - 1` table commits, then raise `SimulatedStop` on the next."""
    original_publish = Folder.publish_text
    commit_counter = count(1)

    def publish_or_raise(*args):
        if next(commit_counter) == number:
            raise SimulatedStop
        original_publish(*args)

    with patch.object(Folder, "publish_text", publish_or_raise):
        yield


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in reversed(original_settings.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(df):
    """Return the physical plan as text. After `df.collect()`, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
