"""Access to the landing sets of one data root.

A landing set ``name`` lives at ``{root}/{name}.parquet`` (a file or a folder
of batch sub-folders). Reads use the declared schema, so no file is sampled
for inference, and Catalyst prunes columns and pushes filters to the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from timberline.schemas import LANDING_SCHEMAS


def landing_path(root: str, name: str, suffix: str = ".parquet") -> str:
    return f"{root.rstrip('/')}/{name}{suffix}"


def read_landing(spark: SparkSession, root: str, name: str, suffix: str = ".parquet") -> DataFrame:
    """Batch read of one landing set with its declared schema, recursively."""
    return (
        spark.read.schema(LANDING_SCHEMAS[name])
        .option("recursiveFileLookup", "true")
        .parquet(landing_path(root, name, suffix))
    )


class Landing:
    """Lazy handles on every landing set under ``root``.

    ``suffix`` is ``.parquet`` for landing folders and empty for bronze
    tables written by the ingest jobs (``{root}/{name}``).
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root
        self.suffix = suffix

    def table(self, name: str) -> DataFrame:
        return read_landing(self.spark, self.root, name, self.suffix)

    @cached_property
    def mills(self) -> DataFrame:
        return self.table("mills")

    @cached_property
    def market_regions(self) -> DataFrame:
        return self.table("market_regions")

    @cached_property
    def channels(self) -> DataFrame:
        return self.table("channels")

    @cached_property
    def calendar_days(self) -> DataFrame:
        return self.table("calendar_days")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @cached_property
    def price_list(self) -> DataFrame:
        return self.table("price_list")

    @cached_property
    def stock_levels(self) -> DataFrame:
        return self.table("stock_levels")

    @cached_property
    def mill_output(self) -> DataFrame:
        return self.table("mill_output")

    @cached_property
    def shipments(self) -> DataFrame:
        return self.table("shipments")

    @cached_property
    def audit_log(self) -> DataFrame:
        return self.table("audit_log")
