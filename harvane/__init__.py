"""Harvane: analytics for website monitoring on Apache Spark.

A *testcase* is a browser script that is replayed on a schedule. Each *run* (testresult) produces a
*capture*, an HTTP Archive (HAR) of its requests, and a *report* with its exit code. The package
ingests exported runs, aggregates them into a time series of statistics, serves lookups against that
series, and reports on runtimes, failures, traffic and third-party dependencies.
"""

from harvane.session import build_session, configure

__all__ = ["build_session", "configure"]
