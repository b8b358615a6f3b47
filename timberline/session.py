"""Spark session settings and shared working locations.

Jobs that write (bronze tables, refreshed layers, model versions, stream
checkpoints) put their output under the shared folder the cluster names in
``spark.checkpoint.dir``. Every run takes a fresh sub-folder, so a rerun never
overwrites a path another reader may still be using.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Runtime SQL settings every job relies on: UTC time, adaptive execution with
# partition coalescing and skew-join splitting (one customer can hold a large
# share of all lines), and ANSI arithmetic.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}
# File bytes that one scan task reads at most. Order lines take about 25 bytes a row
# in files and over ten times that where their versions are merged in memory.
SCAN_SPLIT = "spark.sql.files.maxPartitionBytes"
SCAN_SPLIT_MB = 32
_MB = {"": 2**-20, "b": 2**-20, "k": 2**-10, "m": 1, "g": 2**10, "t": 2**20, "p": 2**30}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume to an existing session.

    Scan tasks get smaller splits, unless the session's are smaller already.
    """
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    size, unit = re.fullmatch(r"(\d+)([a-z]?)b?", spark.conf.get(SCAN_SPLIT).strip().lower()).groups()
    if int(size) * _MB[unit] > SCAN_SPLIT_MB:
        spark.conf.set(SCAN_SPLIT, f"{SCAN_SPLIT_MB}m")
    return spark


def create_session(
    app_name: str = "timberline",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    ``master`` and ``shuffle_partitions`` are left to the cluster when not
    given; local runs pass e.g. ``master="local[8]"``, ``shuffle_partitions=8``.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RUNTIME_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder named by ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
    )


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"
