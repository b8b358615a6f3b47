"""Customers' requests to be forgotten, carried out in every stored table.

Account tables lose the customer's rows. Sales tables keep theirs without the
customer id, so that no total changes.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.operators.changes import table_exists
from timberline.sources.files import write_clustered
from timberline.sources.folders import TableFolders

ID = "customer_id"


def without_customers(rows: DataFrame, forgotten: DataFrame, remove: bool) -> DataFrame:
    """``rows`` with the forgotten customers' rows removed, or kept with a NULL ``customer_id``."""
    if remove:
        return rows.join(forgotten, ID, "left_anti").select(*rows.columns)
    marked = rows.join(forgotten.withColumn("__forgotten", F.lit(True)), ID, "left")
    return marked.withColumn(ID, F.when(F.col("__forgotten").isNull(), F.col(ID))).select(*rows.columns)


class CustomerTables:
    """Stored tables with a ``customer_id``, below ``folder``; one writer at a time.

    ``accounts`` names the tables that lose whole rows; ``clustered`` the column
    by which a table is laid out, with one that splits its frequent values. Requests are kept and also applied to all
    that is stored later.
    """

    def __init__(self, spark: SparkSession, folder: str, accounts: Collection[str], clustered: dict[str, tuple[str, str]] | None = None):
        self.spark = spark
        self.tables = TableFolders(spark, folder)
        self.requests = f"{folder}/requests"
        self.accounts = accounts
        self.clustered = clustered or {}

    def forgotten(self) -> DataFrame:
        if table_exists(self.spark, self.requests):
            return self.spark.read.parquet(self.requests).distinct()
        return self.spark.createDataFrame([], f"{ID} long")

    def _write(self, table: str, rows: DataFrame) -> str:
        path = self.tables.new_path(table)
        cleared = without_customers(rows, self.forgotten(), table in self.accounts)
        if table in self.clustered:
            key, spread = self.clustered[table]
            return write_clustered(cleared, path, [key], spread_by=[spread])
        cleared.write.parquet(path)
        return path

    def store(self, tables: dict[str, DataFrame]) -> None:
        """Store or replace tables; all of them change at once."""
        self.tables.publish({name: self._write(name, rows) for name, rows in tables.items()})

    def _count(self, path: str) -> tuple[int, int, int]:
        """Rows, rows without a customer, and rows of forgotten customers."""
        per_customer = self.spark.read.parquet(path).groupBy(ID).agg(F.count("*").alias("rows"))
        marked = per_customer.join(self.forgotten().withColumn("asked", F.lit(True)), ID, "left")
        sums = [F.sum("rows"), F.sum(F.when(F.col(ID).isNull(), F.col("rows"))), F.sum(F.when(F.col("asked"), F.col("rows")))]
        return tuple(marked.agg(*[F.coalesce(s, F.lit(0)) for s in sums]).first())

    def forget(self, customers: DataFrame) -> DataFrame:
        """Forget the customers named in ``customer_id``; reports rows per table before and after.

        The requests are stored first, so a repeat after a failure carries all
        of them out; a repeat after success changes nothing. Cleared tables are
        published together, then the replaced files are emptied. Replaced
        folders of earlier runs aren't touched; ``replaced`` lists them.
        """
        asked = customers.select(F.col(ID).cast("long")).where(F.col(ID).isNotNull()).distinct()
        asked.join(self.forgotten(), ID, "left_anti").write.mode("append").parquet(self.requests)
        old = self.tables.paths()
        before = {table: self._count(path) for table, path in old.items()}
        new = {table: self._write(table, self.spark.read.parquet(old[table])) for table, counts in before.items() if counts[2]}
        if new:
            self.tables.publish(new)
            self.tables.empty_replaced([old[table] for table in new])
        report = []
        for table, (rows, blank, _) in before.items():
            rows_after, blank_after, left = self._count(new[table]) if table in new else before[table]
            blanked = 0 if table in self.accounts else blank_after - blank
            report.append((table, rows, rows - rows_after, blanked, rows_after, left))
        columns = "rows_before long, rows_removed long, rows_blanked long, rows_after long, rows_left long"
        return self.spark.createDataFrame(report, f"table_name string, {columns}")

    def replaced(self) -> list[str]:
        """Folders that no table stands for any more; those of earlier runs may still hold rows."""
        current = set(self.tables.paths().values())
        return [r.path for r in self.tables.history().select("path").distinct().collect() if r.path not in current]
