"""Runnable jobs: ``job(spark, root, ...) -> DataFrame`` over the landing sets under ``root``.

``dashboard``, ``analyses``, ``pricing`` and ``forecast`` answer questions;
``layers`` and ``changes`` build cleaned and curated tables; ``pipeline``
ingests, refreshes and publishes. Next to each job, a ``*_SQL`` constant
states the same result in SQL over the landing tables, for the tests.
"""
