"""The refresh pipeline: landing -> bronze -> silver -> gold -> published names.

* Bronze: one append-only table per landing set, fed incrementally by a file
  stream (declared schema, recursive listing, checkpoint beside the table).
* Silver and gold: recomputed from bronze on every refresh, written to a new
  folder in dependency order (tables of one level as concurrent jobs), then published under stable view names in one
  catalog swap per name, so readers never see a half-written table.

Every job writes under a new folder of the shared working folder
(``spark.checkpoint.dir``) unless the caller passes its own location.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timberline.operators import star
from timberline.operators.changes import BUCKET
from timberline.operators.metrics import daily_summary
from timberline.operators.quality import (
    SALES_RULE_NAME,
    SALES_RULES,
    expect_or_drop,
    expectation_counts,
    report_from_observation,
)
from timberline.plans.dashboard import sales_tiles
from timberline.plans.sales import GOLD_SALES_SQL, SalesData
from timberline.schemas import (
    DIMENSION_SETS,
    LANDING_SCHEMAS,
    ORDER_LINES,
    PIPELINE_SETS,
    PLANT_FACT_SETS,
)
from timberline.session import run_dir, shared_dir
from timberline.sources.catalog import (
    TableDoc,
    annotations,
    ensure_database,
    parquet_source,
    publish_view,
)
from timberline.sources.files import bootstrap_table, write_clustered
from timberline.sources.landing import landing_path
from timberline.streaming.ingest import BronzeLayout, ingest_files, start_ingest
from timberline.streaming.upsert import stream_merge


def row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``table_name, row_count`` of stored parquet tables, as one lazy DataFrame."""
    frames = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n, p in paths.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- bronze -----------------------------------------------------------------


def ingest_sets(
    spark: SparkSession, root: str, names: tuple[str, ...], layout: BronzeLayout
) -> dict[str, str]:
    """Incrementally load each landing set into its bronze table; returns the paths.

    The streams are independent, so they all start before any is awaited and
    run side by side on the cluster.
    """
    running = {
        name: start_ingest(
            spark, landing_path(root, name), layout.table(name), layout.checkpoint(name),
            LANDING_SCHEMAS[name],
        )
        for name in names
    }
    for query in running.values():
        query.awaitTermination()
    return {name: layout.table(name) for name in names}


def ingest_order_lines(spark: SparkSession, root: str, layout: BronzeLayout | None = None) -> DataFrame:
    """Stream the order-line landing files into the append-only bronze table."""
    layout = layout or BronzeLayout(run_dir(spark, "bronze"))
    path = ingest_sets(spark, root, ("order_lines",), layout)["order_lines"]
    return spark.read.parquet(path)


def ingest_dimensions(spark: SparkSession, root: str, layout: BronzeLayout | None = None) -> DataFrame:
    """Load the six dimension landing sets into bronze; rows per bronze table."""
    layout = layout or BronzeLayout(run_dir(spark, "bronze"))
    return row_counts(spark, ingest_sets(spark, root, DIMENSION_SETS, layout))


def ingest_plant_facts(spark: SparkSession, root: str, layout: BronzeLayout | None = None) -> DataFrame:
    """Load stock, production and shipment landing files into bronze; rows per table."""
    layout = layout or BronzeLayout(run_dir(spark, "bronze"))
    return row_counts(spark, ingest_sets(spark, root, PLANT_FACT_SETS, layout))


# Columns whose type is pinned whatever the files say.
SCHEMA_HINTS: dict[str, dict[str, T.DataType]] = {
    "calendar_days": {"date": T.DateType()},
    "order_lines": {"on_time_flag": T.LongType()},
}
_NARROW_INTEGERS = (T.ByteType, T.ShortType, T.IntegerType)


def hinted_schema(inferred: T.StructType, hints: dict[str, T.DataType]) -> T.StructType:
    """The inferred schema with hinted columns pinned and narrow integers widened."""
    fields = []
    for f in inferred.fields:
        dtype = hints.get(f.name, f.dataType)
        if f.name not in hints and isinstance(dtype, _NARROW_INTEGERS):
            dtype = T.LongType()
        fields.append(T.StructField(f.name, dtype, True))
    return T.StructType(fields)


def ingest_with_hints(
    spark: SparkSession, source: str, layout: BronzeLayout, name: str, hints: dict[str, T.DataType]
) -> str:
    """Infer the landing schema from the files, pin the hinted columns and ingest.

    The stream reads integers as BIGINT, as files may differ in their width,
    and all other columns with their inferred types. Pinned columns are then
    converted with ``try_cast``, so a value that does not fit becomes NULL
    instead of failing the load or dropping its row.
    """
    inferred = hinted_schema(spark.read.option("recursiveFileLookup", "true").parquet(source).schema, {})
    target = hinted_schema(inferred, hints)

    def pin(df: DataFrame) -> DataFrame:
        return df.select(
            *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in target.fields]
        )

    return ingest_files(
        spark, source, layout.table(name), layout.checkpoint(name), inferred, transform=pin
    )


def inferred_schema_with_hints(spark: SparkSession, root: str) -> DataFrame:
    """Column types of the order-line and calendar bronze tables built with hints."""
    layout = BronzeLayout(run_dir(spark, "bronze_hinted"))
    rows = []
    for name in ("order_lines", "calendar_days"):
        path = ingest_with_hints(spark, landing_path(root, name), layout, name, SCHEMA_HINTS[name])
        for i, f in enumerate(spark.read.parquet(path).schema.fields, start=1):
            rows.append((name, i, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, ordinal int, column_name string, data_type string"
    )


def bootstrap_tables(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """One-off copy of every landing set into a managed table; existing tables are kept.

    The default database is named after the landing root, so each root is
    copied once and a rerun over the same root leaves its tables untouched.
    """
    if database is None:
        database = "landing_copy_" + hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]
    if not spark.catalog.databaseExists(database):
        ensure_database(spark, database, run_dir(spark, f"{database}.db"))
    with ThreadPoolExecutor(max_workers=len(PIPELINE_SETS)) as pool:
        copies = [
            pool.submit(
                bootstrap_table, spark, landing_path(root, n), f"{database}.{n}", LANDING_SCHEMAS[n]
            )
            for n in PIPELINE_SETS
        ]
    for copy in copies:
        copy.result()
    frames = [
        spark.table(f"{database}.{n}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in PIPELINE_SETS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stream_apply_line_changes(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge the order-line landing files into a keyed table, micro-batch by micro-batch.

    The table is stored in hash buckets of the line id, which is safe for any
    change (no column of a line is assumed fixed across versions).
    """
    base = run_dir(spark, "order_lines_upserted")
    table = f"{base}/table"
    stream_merge(
        spark, landing_path(root, "order_lines"), ORDER_LINES, table, f"{base}/_checkpoint",
        ["order_line_id"], "landed_at", max_files_per_trigger=max_files_per_trigger, buckets=16,
    )
    return spark.read.parquet(table).drop(BUCKET).select(*ORDER_LINES.fieldNames())


# --- silver, gold and published names ----------------------------------------

# Descriptions, quality tier and tags of the published names.
_SALES_COLUMNS = {
    "order_line_id": "Order line id (one row per current, valid line)",
    "order_date": "Calendar date of the order",
    "net_sales": "Line revenue: net unit price times quantity",
    "cogs_total": "Line cost of goods sold: unit cost times quantity",
    "gross_margin_pct": "Line margin as a fraction of revenue; NULL unless revenue is positive",
    "on_time_flag": "1 when delivered on time, 0 when late",
}
DOCS: dict[str, TableDoc] = {
    "dim_product": TableDoc("Products: latest delivery with a SKU per product", "silver", ("dimension",)),
    "dim_region": TableDoc("Market regions and their price multipliers", "silver", ("dimension",)),
    "dim_channel": TableDoc("Sales channels", "silver", ("dimension",)),
    "dim_mill": TableDoc("Mills with state and baseline yield", "silver", ("dimension",)),
    "dim_customer": TableDoc(
        "Customers: latest delivery per customer", "silver", ("dimension", "personal")
    ),
    "dim_calendar": TableDoc("Calendar days keyed by yyyyMMdd", "silver", ("dimension",)),
    "fact_sales": TableDoc(
        "Sales star: current valid order lines with their attributes", "gold", ("fact", "sales"),
        _SALES_COLUMNS,
    ),
    "fact_inventory": TableDoc("Stock snapshots with mill names", "gold", ("fact", "plant")),
    "fact_production": TableDoc("Production records with mill names", "gold", ("fact", "plant")),
    "fact_logistics": TableDoc("Shipment records with mill names", "gold", ("fact", "plant")),
    "sales_daily": TableDoc(
        "Atomic sales measures per day, region, channel, mill, family and grade; "
        "coarser grains re-add exactly", "gold", ("aggregate", "sales"),
    ),
    "monthly_demand": TableDoc(
        "Monthly units per product and region: the forecaster's training series",
        "gold", ("forecast",),
        {"ds": "First day of the order month", "y": "Units ordered in the month"},
    ),
}
_VIEW_SOURCES = {
    "dim_product": "silver_products",
    "dim_region": "silver_market_regions",
    "dim_channel": "silver_channels",
    "dim_mill": "silver_mills",
    "dim_customer": "silver_accounts",
    "dim_calendar": "silver_calendar_days",
    "fact_sales": "gold_sales",
    "fact_inventory": "gold_inventory",
    "fact_production": "gold_production",
    "fact_logistics": "gold_logistics",
    "sales_daily": "gold_sales_daily",
}
# Spark SQL of the monthly demand view over the cleaned sales lines.
MONTHLY_DEMAND_VIEW = """
SELECT trunc(try_to_date(CAST(order_date_key AS STRING), 'yyyyMMdd'), 'MM') AS ds,
       CAST(product_id AS INT) AS product_id, CAST(region_id AS INT) AS region_id,
       CAST(sum(qty) AS DOUBLE) AS y
FROM parquet.`{path}`
GROUP BY 1, 2, 3
"""


@dataclass
class Refresh:
    """Where one refresh wrote its tables, and what it published."""

    base: str
    paths: dict[str, str] = field(default_factory=dict)
    views: list[str] = field(default_factory=list)
    expectations: list[tuple[str, int, int]] = field(default_factory=list)


def run_refresh(
    spark: SparkSession,
    root: str,
    *,
    suffix: str = ".parquet",
    out: str | None = None,
    database: str = "gold",
) -> Refresh:
    """Rebuild silver and gold from the bronze tables under ``root`` and publish them."""
    data = SalesData(spark, root, suffix=suffix)
    land = data.landing
    refresh = Refresh(out or run_dir(spark, "refresh"))

    def write(name: str, df: DataFrame) -> str:
        path = f"{refresh.base}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def stored(name: str) -> DataFrame:
        return spark.read.parquet(refresh.paths[name])

    def write_all(tables: dict[str, Callable[[], str]]) -> None:
        # Independent tables are written as concurrent Spark jobs, so the
        # small ones do not wait behind the large ones.
        with ThreadPoolExecutor(max_workers=min(8, len(tables))) as pool:
            futures = {name: pool.submit(job) for name, job in tables.items()}
        for name, fut in futures.items():
            refresh.paths[name] = fut.result()

    quality = Observation("sales_quality")
    latest = star.latest_order_lines(land.order_lines).observe(
        quality, *expectation_counts(SALES_RULES, SALES_RULE_NAME)
    )
    silver_lines = expect_or_drop(latest, SALES_RULES).select(*star.ORDER_LINE_COLUMNS)
    write_all({
        "silver_mills": lambda: write("silver_mills", land.mills),
        "silver_market_regions": lambda: write("silver_market_regions", land.market_regions),
        "silver_channels": lambda: write("silver_channels", land.channels),
        "silver_calendar_days": lambda: write("silver_calendar_days", land.calendar_days),
        "silver_products": lambda: write("silver_products", star.clean_products(land.products)),
        "silver_accounts": lambda: write("silver_accounts", star.conform_customers(land.accounts)),
        "silver_order_lines": lambda: write("silver_order_lines", silver_lines),
    })
    refresh.expectations = report_from_observation(
        quality.get, list(SALES_RULES) + [SALES_RULE_NAME]
    )

    mills = stored("silver_mills")
    gold = star.gold_sales(
        stored("silver_order_lines"), stored("silver_products"), stored("silver_market_regions"),
        stored("silver_channels"), mills, stored("silver_calendar_days"),
    )
    report = spark.createDataFrame(refresh.expectations, "rule string, passed bigint, failed bigint")
    write_all({
        "sales_expectations": lambda: write("sales_expectations", report),
        "gold_sales": lambda: write_clustered(
            gold, f"{refresh.base}/gold_sales", ["order_date"], spread_by=["order_line_id"]
        ),
        "gold_inventory": lambda: write("gold_inventory", star.gold_inventory(land.stock_levels, mills)),
        "gold_production": lambda: write("gold_production", star.gold_production(land.mill_output, mills)),
        "gold_logistics": lambda: write("gold_logistics", star.gold_logistics(land.shipments, mills)),
    })
    # The summary reads the stored star rather than recomputing its joins.
    refresh.paths["gold_sales_daily"] = write("gold_sales_daily", daily_summary(stored("gold_sales")))

    refresh.views = publish_refresh(spark, refresh, database)
    return refresh


def publish_refresh(spark: SparkSession, refresh: Refresh, database: str = "gold") -> list[str]:
    """Point the stable names at this refresh's tables, with their annotations."""
    if not spark.catalog.databaseExists(database):
        ensure_database(spark, database, f"{shared_dir(spark)}/catalog/{database}.db")
    views = []
    for view, table in _VIEW_SOURCES.items():
        name = f"{database}.{view}"
        publish_view(spark, name, parquet_source(refresh.paths[table]), DOCS[view])
        views.append(name)
    demand = MONTHLY_DEMAND_VIEW.format(path=refresh.paths["silver_order_lines"])
    views.append(publish_view(spark, f"{database}.monthly_demand", demand, DOCS["monthly_demand"]))
    return views


# Tables a refresh reports, in the order they are written.
REFRESHED_TABLES = [
    "silver_mills",
    "silver_market_regions",
    "silver_channels",
    "silver_calendar_days",
    "silver_products",
    "silver_accounts",
    "silver_order_lines",
    "gold_sales",
    "gold_inventory",
    "gold_production",
    "gold_logistics",
]


def refresh_layers(spark: SparkSession, root: str, suffix: str = ".parquet") -> DataFrame:
    """Rebuild every silver and gold table in one refresh; rows per written table."""
    refresh = run_refresh(spark, root, suffix=suffix)
    return row_counts(spark, {t: refresh.paths[t] for t in REFRESHED_TABLES})


def reports_from_gold(spark: SparkSession, root: str, refresh: Refresh | None = None) -> DataFrame:
    """All sales tiles of the dashboard, read from the published sales star.

    Refreshes the layers first unless a finished ``refresh`` is given.
    """
    refresh = refresh or run_refresh(spark, root)
    star_name = next(name for name in refresh.views if name.endswith(".fact_sales"))
    return sales_tiles(spark, root, spark.table(star_name))


def publish_views(spark: SparkSession, root: str, refresh: Refresh | None = None) -> DataFrame:
    """List the published names with their row counts.

    Refreshes the layers first unless a finished ``refresh`` is given.
    """
    refresh = refresh or run_refresh(spark, root)
    frames = [
        spark.table(v).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(v).alias("view_name"), "row_count"
        )
        for v in refresh.views
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def annotate_tables(spark: SparkSession, root: str, refresh: Refresh | None = None) -> DataFrame:
    """List each published name's description, quality tier, tags and column
    comments as stored in the catalog.

    Refreshes the layers first unless a finished ``refresh`` is given.
    """
    refresh = refresh or run_refresh(spark, root)
    return annotations(spark, refresh.views)


def write_clustered_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales star written in order-date ranges, read back from storage."""
    gold = SalesData(spark, root).gold_sales
    path = write_clustered(
        gold, run_dir(spark, "gold_sales_clustered"), ["order_date"], spread_by=["order_line_id"]
    )
    return spark.read.parquet(path).select(
        "order_line_id", "order_date", "region_name", "channel_name", "mill_name",
        "product_family", "grade", "qty", "net_sales", "cogs_total",
    )


# --- DuckDB twins -----------------------------------------------------------

INGEST_ORDER_LINES_SQL = "SELECT * FROM order_lines"

INGEST_DIMENSIONS_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in DIMENSION_SETS
)

INGEST_PLANT_FACTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in PLANT_FACT_SETS
)

BOOTSTRAP_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in PIPELINE_SETS
)

REFRESH_LAYERS_SQL = """
WITH latest AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY landed_at DESC) = 1
),
valid AS (
    SELECT count(*) AS n FROM latest
    WHERE coalesce(qty > 0, false) AND coalesce(net_price >= 0, false) AND coalesce(cogs >= 0, false)
)
SELECT 'silver_mills' AS table_name, count(*) AS row_count FROM mills
UNION ALL SELECT 'silver_market_regions', count(*) FROM market_regions
UNION ALL SELECT 'silver_channels', count(*) FROM channels
UNION ALL SELECT 'silver_calendar_days', count(*) FROM calendar_days
UNION ALL SELECT 'silver_products', count(DISTINCT product_id) FROM products WHERE sku IS NOT NULL
UNION ALL SELECT 'silver_accounts', count(DISTINCT customer_id) FROM accounts
UNION ALL SELECT 'silver_order_lines', n FROM valid
UNION ALL SELECT 'gold_sales', n FROM valid
UNION ALL SELECT 'gold_inventory', count(*) FROM stock_levels
UNION ALL SELECT 'gold_production', count(*) FROM mill_output
UNION ALL SELECT 'gold_logistics', count(*) FROM shipments
"""

STREAM_APPLY_LINE_CHANGES_SQL = """
SELECT * FROM order_lines
QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY landed_at DESC) = 1
"""

WRITE_CLUSTERED_SALES_SQL = GOLD_SALES_SQL + """
SELECT order_line_id, order_date, region_name, channel_name, mill_name, product_family, grade,
       qty, net_sales, cogs_total
FROM gold_sales
"""

INFERRED_SCHEMA_WITH_HINTS_SQL = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS ordinal, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                      WHEN 'DATE' THEN 'date' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name IN ('order_lines', 'calendar_days')
"""
