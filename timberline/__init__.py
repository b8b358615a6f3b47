"""Sales analytics for a wood-products manufacturer, built on stock Apache Spark.

The package turns raw landing files (order lines, product and account
deliveries, daily plant snapshots, an ERP price list and an audit log) into
cleaned and curated tables, a metric layer that stays correct at any grain,
dashboard datasets, business analyses and a seasonal demand forecaster.

Layout:

* ``functions``  -- column-level helpers (date keys, guarded ratios, SKU keys).
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``sources``    -- batch reads and writes of landing and curated datasets.
* ``streaming``  -- incremental file ingest and per-micro-batch merges.
* ``plans``      -- runnable jobs: ``job(spark, root, ...) -> DataFrame``.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
