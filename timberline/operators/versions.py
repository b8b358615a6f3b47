"""A sales star that each refresh brings up to date from newly landed rows.

The star is stored in parts of one order month. A refresh computes the lines
that landed and those whose product changed, writes only the months these lie
in, and then appends one record per month to the manifest: the new folder of a
month it wrote, the old folder of any other. The records of a refresh lie in
one file, which appears whole or not at all, so readers see the star before or
after a refresh and nothing between. Folders are never changed once written.

Beside its parts, a refresh leaves the lines that landed and the former content
of stored lines that it changed, so two refreshes are compared by these alone.

The parts also keep lines whose latest version breaks the quality rule, so that
a refresh knows which version of a line it has already seen.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.operators import star
from timberline.operators.changes import apply_changes, table_exists
from timberline.operators.dedupe import latest_per_key
from timberline.operators.quality import SALES_RULES, all_rules_hold

COMPARED = [
    "product_id", "customer_id", "region_id", "channel_id", "mill_id",
    "product_family", "grade", "qty", "net_price", "cogs", "on_time_flag",
]
STORED = [
    "order_line_id", "landed_at", "valid", "order_date", "region_name", "channel_name", "mill_name", *COMPARED,
]
PRODUCTS = "products"
LANDED = "landed"
FORMER = "former"


@dataclass(frozen=True)
class Dimensions:
    """Lookups that do not grow with the data."""

    market_regions: DataFrame
    channels: DataFrame
    mills: DataFrame
    calendar_days: DataFrame


class VersionedStar:
    """The star stored below ``folder``; one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.manifest = f"{folder}/manifest"

    def parts(self, refresh: str | None = None) -> dict[str, str]:
        """Folder of each month (and of the products) after ``refresh``, by default the latest one.

        Holds one record per order month, however many lines there are.
        """
        if not table_exists(self.spark, self.manifest):
            return {}
        records = self.spark.read.parquet(self.manifest)
        chosen = records.where(F.col("refresh") == refresh) if refresh else records
        latest = chosen.agg(F.max("number")).first()[0]
        return {r.part: r.path for r in chosen.where(F.col("number") == latest).collect()}

    def refreshed(self, name: str) -> bool:
        return table_exists(self.spark, self.manifest) and bool(
            self.spark.read.parquet(self.manifest).where(F.col("refresh") == name).head(1)
        )

    def lines(self, parts: dict[str, str]) -> DataFrame | None:
        paths = [path for part, path in parts.items() if part != PRODUCTS]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self, refresh: str | None = None) -> DataFrame:
        """The published star, as ``star.gold_sales`` defines it."""
        lines = self.lines(self.parts(refresh)).where("valid")
        return star.with_line_economics(lines).select(*star.GOLD_SALES_COLUMNS)

    def refresh(self, name: str, new_lines: DataFrame, new_products: DataFrame, dimensions: Dimensions) -> None:
        """Take in the rows that landed since the last refresh.

        ``name`` identifies the delivery. Repeating a finished refresh does
        nothing; after a failure the repeat starts over in new folders, and what
        the failed one wrote is never read. Rows delivered again, or older than
        the stored version of their line, change nothing.
        """
        if self.refreshed(name):
            return
        before, folder = self.parts(), f"{self.folder}/{uuid.uuid4().hex}"
        stored = self.lines(before)
        known = self.spark.read.parquet(before[PRODUCTS]) if before else None
        landed = new_products.where("sku IS NOT NULL").select("product_id", "sku", "family", "grade", "base_cost", "landed_at")
        products = self._kept(apply_changes(known, landed, ["product_id"], "landed_at"), f"{folder}/{PRODUCTS}")
        rows = self._landed_lines(stored, new_lines, products, dimensions)
        if stored is not None:
            rows = self._kept(rows, f"{folder}/{LANDED}")
            former = self._kept(self._former_lines(stored, known, products, rows, folder), f"{folder}/{FORMER}")
            rows = rows.select(*STORED).unionByName(refilled(former))
            touched = {r.part for r in rows.select(month()).union(former.select(month())).distinct().collect()}
            old = self.lines({p: path for p, path in before.items() if p in touched})
            if old is not None:
                # Kept lines are in their month's files already, so they are copied without a shuffle.
                rows = rows.unionByName(old.join(former.select("order_line_id"), "order_line_id", "left_anti"))
            before = {p: path for p, path in before.items() if p not in touched}
        rows = rows.select(*STORED, month())
        rows.write.partitionBy("part").parquet(f"{folder}/lines")
        written = self.spark.read.option("basePath", f"{folder}/lines").schema(rows_schema(rows))
        months = written.parquet(f"{folder}/lines").select("part").distinct().collect()
        after = before | {r.part: f"{folder}/lines/part={r.part}" for r in months} | {PRODUCTS: f"{folder}/{PRODUCTS}"}
        self._publish(name, after)

    def _kept(self, rows: DataFrame, path: str) -> DataFrame:
        """``rows`` as stored at ``path``; joins with them are planned by their true size."""
        rows.write.parquet(path)
        return self.spark.read.parquet(path)

    def _landed_lines(self, stored: DataFrame | None, new_lines: DataFrame, products: DataFrame, dims: Dimensions) -> DataFrame:
        """Content of the lines that landed, by order month; ``again`` marks those with a stored version."""
        newest = latest_per_key(new_lines.select(*star.ORDER_LINE_COLUMNS), ["order_line_id"], "landed_at")
        if stored is None:
            newest = newest.withColumn("again", F.lit(False))
        else:
            held = stored.select("order_line_id", F.col("landed_at").alias("held_at"))
            seen = newest.join(held, "order_line_id", "left").where("held_at IS NULL OR landed_at > held_at")
            newest = seen.withColumn("again", F.col("held_at").isNotNull())
        lines = star.with_order_date(newest.withColumn("valid", all_rules_hold(SALES_RULES)), dims.calendar_days)
        # Names are added after the shuffle, which then moves ids alone.
        lines = lines.withColumn("part", month()).hint("rebalance", F.col("part"))
        lines = star.with_names(lines, market_regions=dims.market_regions, channels=dims.channels, mills=dims.mills)
        return star.with_product(lines, products).select(*STORED, "again")

    def _former_lines(self, stored: DataFrame, known: DataFrame, products: DataFrame, landed: DataFrame, folder: str) -> DataFrame:
        """Stored lines that landed ``again`` or whose product has a new ``look`` (family and grade)."""
        again = self._kept(landed.where("again").select("order_line_id", "again"), f"{folder}/again")
        look = F.struct("family", "grade")
        changed = products.join(known.select("product_id", look.alias("old")), "product_id", "left").where(~look.eqNullSafe(F.col("old")))
        looks = self._kept(changed.select("product_id", look.alias("look")), f"{folder}/looks")
        marked = stored.join(again, "order_line_id", "left").join(looks, "product_id", "left")
        return marked.where("again OR look IS NOT NULL").select(*STORED, F.coalesce("again", F.lit(False)).alias("again"), "look")

    def _publish(self, name: str, parts: dict[str, str]) -> None:
        number = 0
        if table_exists(self.spark, self.manifest):
            number = self.spark.read.parquet(self.manifest).agg(F.max("number")).first()[0] + 1
        records = [(number, name, part, path) for part, path in parts.items()]
        table = self.spark.createDataFrame(records, "number int, refresh string, part string, path string")
        table.coalesce(1).write.mode("append").parquet(self.manifest)

    def restated_dates(self, first: str, second: str) -> DataFrame:
        """Order dates on which two refreshes differ: lines added, removed and changed, and net sales.

        Lines are compared only if a refresh between the two touched them; of the
        others, only the sales in months written since are added up.
        """
        one, two = self.parts(first), self.parts(second)
        old, new = F.col("old"), F.col("new")
        # A line that moved to another date leaves one and joins the other.
        stays = old.isNotNull() & new.isNotNull() & F.col("old.order_date").eqNullSafe(F.col("new.order_date"))
        changes = self._changes(first, second)
        columns = ["lines_added", "lines_removed", "lines_changed", "net_sales_before", "net_sales_after"]

        def counted(rows: DataFrame, date: str, **values: Column) -> DataFrame:
            zeros = {c: F.lit(0.0 if c.startswith("net") else 0) for c in columns}
            return rows.select(F.col(date).alias("order_date"), *[v.alias(c) for c, v in (zeros | values).items()])

        rows = counted(changes.where(old.isNotNull() & ~stays), "old.order_date", lines_removed=F.lit(1)).unionByName(
            counted(changes.where(new.isNotNull()), "new.order_date", lines_added=(~stays).cast("int"), lines_changed=(stays & (old != new)).cast("int"))
        )
        for column, x, y in (("net_sales_before", one, two), ("net_sales_after", two, one)):
            side = self._side({p: path for p, path in x.items() if y.get(p) != path})
            rows = rows.unionByName(counted(side, "order_date", **{column: F.col("net_price") * F.col("qty")}))
        sums = rows.groupBy("order_date").agg(*[F.sum(c).alias(c) for c in columns])
        return sums.where("lines_added + lines_removed + lines_changed > 0")

    def _changes(self, first: str, second: str) -> DataFrame:
        """Valid content of lines at two refreshes, ``old`` and ``new``, for all lines touched between them."""
        runs = {r.refresh: r for r in self.spark.read.parquet(self.manifest).where(F.col("part") == PRODUCTS).collect()}
        low, high = sorted((runs[first].number, runs[second].number))
        content = F.when(F.col("valid"), F.struct("order_date", *COMPARED))
        steps = []
        for run in runs.values():
            if low < run.number <= high:
                folder = run.path.removesuffix(f"/{PRODUCTS}")
                if table_exists(self.spark, f"{folder}/{FORMER}"):
                    landed, former = (self.spark.read.parquet(f"{folder}/{table}") for table in (LANDED, FORMER))
                    new = landed.select(*STORED).unionByName(refilled(former))
                else:  # no line was stored before this refresh
                    new = self._side(self.parts(run.refresh))
                    former = new.limit(0)
                contents = [rows.select("order_line_id", content.alias(name)) for rows, name in ((new, "new"), (former, "old"))]
                steps.append(contents[0].join(contents[1], "order_line_id", "left").withColumn("number", F.lit(run.number)))
        if not steps:
            nothing = self.lines(self.parts()).limit(0)
            return nothing.select("order_line_id", content.alias("old"), content.alias("new"))
        changes = steps[0]
        if len(steps) > 1:
            changes = reduce(DataFrame.unionByName, steps).groupBy("order_line_id").agg(
                F.min_by("old", "number").alias("old"), F.max_by("new", "number").alias("new")
            )
        if runs[first].number > runs[second].number:
            return changes.select("order_line_id", F.col("new").alias("old"), F.col("old").alias("new"))
        return changes

    def _side(self, parts: dict[str, str]) -> DataFrame:
        lines = self.lines(parts)
        return self.lines(self.parts()).limit(0) if lines is None else lines.where("valid")


def month() -> Column:
    return F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit("none")).alias("part")


def refilled(former: DataFrame) -> DataFrame:
    """New content of stored lines that did not land again, but whose product changed."""
    looks = {"product_family": F.col("look.family"), "grade": F.col("look.grade")}
    return former.where("NOT again").withColumns(looks).select(*STORED)


def rows_schema(rows: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
