"""Batch reads and writes of landing and curated datasets."""

from timberline.sources.files import (
    bootstrap_table,
    scan_parquet,
    write_clustered,
    write_parquet,
)
from timberline.sources.landing import Landing, landing_path, read_landing

__all__ = [
    "Landing",
    "landing_path",
    "read_landing",
    "scan_parquet",
    "write_parquet",
    "write_clustered",
    "bootstrap_table",
]
