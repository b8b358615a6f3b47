"""A sales star that is checked as written and published only if it passes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.operators.changes import table_exists
from timberline.sources.files import write_clustered
from timberline.sources.folders import TableFolders

# Check name -> column that a lookup fills.
LOOKUPS = {
    "no_order_date": "order_date",
    "no_region": "region_name",
    "no_channel": "channel_name",
    "no_mill": "mill_name",
    "no_family": "product_family",
}
# One in so many rows may lack a looked-up value.
GAPS_ALLOWED_IN = 20
STAR = "sales_star"


def star_checks(star: DataFrame, lines: DataFrame) -> dict[str, tuple[int, int]]:
    """``(found, allowed)`` per check of a stored star against the current lines it was made from."""
    both = lines.select("order_line_id", F.lit(0).alias("rows")).unionByName(star.select("order_line_id", F.lit(1).alias("rows")))
    per_line = both.groupBy("order_line_id").agg(F.sum("rows").alias("rows"))
    keys = per_line.agg(F.count_if(F.col("rows") == 0), F.sum(F.greatest(F.col("rows") - 1, F.lit(0)))).first()
    gaps = star.agg(F.count("*"), *[F.count_if(F.col(column).isNull()) for column in LOOKUPS.values()]).first()
    allowed = gaps[0] // GAPS_ALLOWED_IN
    exact = {"missing_lines": (keys[0], 0), "repeated_lines": (keys[1] or 0, 0)}
    return exact | {name: (found, allowed) for name, found in zip(LOOKUPS, gaps[1:])}


class CheckedStar:
    """The star stored below ``folder``; one writer at a time.

    Readers get the last star that passed all checks, also while a refresh runs
    or after it failed. Every refresh leaves its check results. ``finish``
    completes the star's rows where they are written, as in ``write_clustered``.
    """

    def __init__(self, spark: SparkSession, folder: str, finish: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.finish = finish
        self.tables = TableFolders(spark, folder)
        self.log = f"{folder}/checks"

    def refresh(self, star: DataFrame, lines: DataFrame) -> bool:
        """Write ``star``, check it against ``lines`` and publish it if it passes; returns whether it did."""
        path = self.tables.new_path(STAR)
        write_clustered(star, path, ["order_date"], spread_by=["order_line_id"], finish=self.finish)
        checks = star_checks(self.spark.read.parquet(path), lines)
        number = 1
        if table_exists(self.spark, self.log):
            number += self.spark.read.parquet(self.log).agg(F.max("refresh_no")).first()[0]
        rows = [(number, path, name, found, allowed, found <= allowed) for name, (found, allowed) in checks.items()]
        schema = "refresh_no int, path string, check_name string, found long, allowed long, passed boolean"
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(self.log)
        passed = all(row[-1] for row in rows)
        if passed:
            self.tables.publish({STAR: path})
        return passed

    def read(self) -> DataFrame:
        return self.tables.read(STAR)

    def results(self) -> DataFrame:
        """Check results of every refresh, and whether its star was published."""
        published = self.tables.history().select("path", F.lit(True).alias("published"))
        return self.spark.read.parquet(self.log).join(published, "path", "left").select(
            "refresh_no", "check_name", "found", "allowed", "passed", F.coalesce("published", F.lit(False)).alias("published")
        )
