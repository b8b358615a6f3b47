"""Ingest, refresh, publish and layout jobs."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, rows_of
from timberline.operators.changes import apply_changes, merge_into_table
from timberline.plans import pipeline as p
from timberline.plans.changes import upsert_accounts
from timberline.schemas import ORDER_LINES
from timberline.sources.landing import read_landing
from timberline.streaming.ingest import BronzeLayout, ingest_files
from timberline.streaming.upsert import stream_merge

CASES = [
    (p.ingest_order_lines, p.INGEST_ORDER_LINES_SQL),
    (p.ingest_dimensions, p.INGEST_DIMENSIONS_SQL),
    (p.ingest_plant_facts, p.INGEST_PLANT_FACTS_SQL),
    (p.refresh_layers, p.REFRESH_LAYERS_SQL),
    (p.write_clustered_sales, p.WRITE_CLUSTERED_SALES_SQL),
    (p.stream_apply_line_changes, p.STREAM_APPLY_LINE_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


def test_bootstrap_keeps_existing_tables(spark, sf0001, tmp_path):
    db = "bootstrap_check"
    first = dict(rows_of(p.bootstrap_tables(spark, sf0001, db)))
    assert first["order_lines"] == read_landing(spark, sf0001, "order_lines").count()
    again = dict(rows_of(p.bootstrap_tables(spark, sf0001, db)))
    assert first == again


def _tiny_lines(spark, ids, landed_day):
    rows = [
        (i, 20240101, None, 1, 1, 1, 1, 1, 5, 10.0, 0.0, 10.0, 6.0, 1, "batch_t",
         dt.datetime(2024, 1, landed_day, tzinfo=dt.timezone.utc))
        for i in ids
    ]
    return spark.createDataFrame(rows, ORDER_LINES)


def test_replayed_merge_restores_what_a_crash_removed(spark, tmp_path):
    table, keys = str(tmp_path / "table"), ["order_line_id"]
    merge_into_table(spark, table, _tiny_lines(spark, range(100), 1), keys, "landed_at", str(tmp_path / "s0"), buckets=4, exists=False)
    change = _tiny_lines(spark, range(50, 120), 2)
    merge_into_table(spark, table, change, keys, "landed_at", str(tmp_path / "s1"), buckets=4)
    expected = sorted(rows_of(spark.read.parquet(table)))
    shutil.rmtree(tmp_path / "table" / "bucket=1")  # as if the swap had stopped half-way
    spark.catalog.refreshByPath(table)
    merge_into_table(spark, table, change, keys, "landed_at", str(tmp_path / "s1"), buckets=4)
    assert len(expected) == 120 and sorted(rows_of(spark.read.parquet(table))) == expected


@pytest.mark.parametrize("narrow_first", [True, False])
def test_files_with_mixed_integer_widths_load(spark, tmp_path, narrow_first):
    source, layout = str(tmp_path / "in"), BronzeLayout(str(tmp_path / "bronze"))
    for kind in ("int", "bigint") if narrow_first else ("bigint", "int"):
        spark.range(3).select(F.col("id").cast(kind).alias("n")).coalesce(1).write.mode("append").parquet(source)
    loaded = spark.read.parquet(p.ingest_with_hints(spark, source, layout, "mixed", {}))
    assert loaded.dtypes == [("n", "bigint")]
    assert sorted(r.n for r in loaded.collect()) == [0, 0, 1, 1, 2, 2]


def test_small_account_delivery_leaves_other_buckets_alone(spark, sf001):
    files = upsert_accounts(spark, sf001).inputFiles()
    writes = {name.rsplit("/", 1)[1].split("-", 2)[2][:36] for name in files}
    assert len(writes) == 2  # some buckets come from the first load, some from the delivery


def test_ingest_loads_only_new_files(spark, tmp_path):
    landing = str(tmp_path / "landing")
    layout = BronzeLayout(str(tmp_path / "bronze"))
    _tiny_lines(spark, range(5), 1).write.parquet(f"{landing}/batch_0001")
    table, ckpt = layout.table("order_lines"), layout.checkpoint("order_lines")
    counts = []
    for extra in (None, None, range(5, 8)):
        if extra is not None:
            _tiny_lines(spark, extra, 2).write.parquet(f"{landing}/batch_0002/part")
        ingest_files(spark, landing, table, ckpt, ORDER_LINES)
        counts.append(spark.read.parquet(table).count())
    assert counts == [5, 5, 8]


def test_hinted_schema_types(spark, sf0001):
    rows = {(t, c): d for t, _, c, d in rows_of(p.inferred_schema_with_hints(spark, sf0001))}
    assert rows[("calendar_days", "date")] == "date"
    assert rows[("calendar_days", "is_month_end")] == "boolean"
    assert rows[("order_lines", "on_time_flag")] == "bigint"
    assert rows[("order_lines", "landed_at")] == "timestamp"
    assert rows[("order_lines", "delivery")] == "string"
    assert rows[("order_lines", "net_price")] == "double"
    assert all(d == "bigint" for (t, c), d in rows.items() if c.endswith(("_id", "_key")) or c == "qty")


def test_refresh_publishes_annotated_views(spark, sf0001):
    refresh = p.run_refresh(spark, sf0001, database="gold_check")
    sales = spark.table("gold_check.fact_sales")
    assert sales.count() == spark.read.parquet(refresh.paths["silver_order_lines"]).count()
    notes = {(t, k, n): v for t, k, n, v in rows_of(p.annotations(spark, refresh.views))}
    assert notes[("gold_check.fact_sales", "property", "quality")] == "gold"
    assert ("gold_check.fact_sales", "column", "net_sales") in notes
    assert notes[("gold_check.dim_product", "property", "comment")].startswith("Products")
    report = dict((r[0], (r[1], r[2])) for r in refresh.expectations)
    assert report["valid_values"][0] == sales.count()
    daily = spark.table("gold_check.sales_daily").agg(F.sum("order_lines")).first()[0]
    assert daily == sales.count()
    demand = spark.table("gold_check.monthly_demand").agg(F.sum("y")).first()[0]
    assert demand == sales.agg(F.sum("qty")).first()[0]


def test_clustered_layout_skips_files(spark, sf001):
    df = p.write_clustered_sales(spark, sf001)
    ranges = (
        df.withColumn("f", F.input_file_name())
        .groupBy("f").agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
        .orderBy("lo").collect()
    )
    assert len(ranges) > 1
    for a, b in zip(ranges, ranges[1:]):
        assert a.hi <= b.lo
    window = df.where(F.col("order_date").between(dt.date(2024, 3, 1), dt.date(2024, 3, 31)))
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "order_date" in plan


def test_stream_merge_matches_batch_in_any_split(spark, sf0001, tmp_path):
    lines = read_landing(spark, sf0001, "order_lines")
    landing = str(tmp_path / "landing")
    # Newer deliveries land first here, so older changes arrive after newer ones.
    lines.orderBy(F.col("landed_at").desc()).repartition(4).write.parquet(landing)
    table = str(tmp_path / "table")
    stream_merge(spark, landing, ORDER_LINES, table, str(tmp_path / "ckpt"),
                 ["order_line_id"], "landed_at", buckets=8, max_files_per_trigger=1)
    merged = spark.read.parquet(table).drop("bucket").select(*ORDER_LINES.fieldNames())
    expected = apply_changes(None, lines, ["order_line_id"], "landed_at")
    assert sorted(rows_of(merged)) == sorted(rows_of(expected))
    # Replaying a batch changes nothing.
    merge_into_table(spark, table, lines.limit(50), ["order_line_id"], "landed_at",
                     str(tmp_path / "replay"), buckets=8)
    again = spark.read.parquet(table).drop("bucket").select(*ORDER_LINES.fieldNames())
    assert sorted(rows_of(again)) == sorted(rows_of(expected))


def test_stream_merge_keeps_no_staged_copies(spark, sf0001, tmp_path):
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "progress")
    read_landing(spark, sf0001, "order_lines").limit(300).repartition(3).write.parquet(landing)
    stream_merge(spark, landing, ORDER_LINES, str(tmp_path / "table"), checkpoint, ["order_line_id"], "landed_at",
                 buckets=4, max_files_per_trigger=1)
    batches = [f"{checkpoint}_staging/batch={i}" for i in range(3)]
    assert [spark.read.parquet(path).count() for path in batches] == [0, 0, 0]


GOLD_READERS = [
    "kpi_summary", "sales_by_month", "sales_by_family", "on_time_by_region",
    "metrics_by_quarter_region", "metrics_by_day", "metrics_by_year_channel_grade",
    "metrics_by_mill_family", "sliced_metrics", "facet_counts", "metric_query_any_grain",
    "sales_by_mill", "top_mills", "top_customers", "bottom_customers", "dimension_values",
]
ANALYSES_ON_GOLD = [
    "family_scorecard", "mix_adjusted_margin", "mill_yield", "on_time_slippage_cells",
    "slipped_customers", "margin_bridge", "fill_rate", "customer_segment_mix",
]


def test_reports_from_the_refreshed_star_match(spark, sf001):
    from tests.conftest import assert_rows_equal
    from timberline.plans import analyses, dashboard

    p.run_refresh(spark, sf001, database="gold_parity")
    gold = spark.table("gold_parity.fact_sales")
    jobs = [getattr(dashboard, n) for n in GOLD_READERS] + [getattr(analyses, n) for n in ANALYSES_ON_GOLD]
    for job in jobs:
        from_raw = job(spark, sf001)
        from_gold = job(spark, sf001, gold=gold)
        assert from_gold.columns == from_raw.columns, job.__name__
        assert_rows_equal(rows_of(from_gold), rows_of(from_raw), rel=1e-9)


def test_stream_merge_resumes_from_checkpoint(spark, sf0001, tmp_path):
    """Stop the merge stream after its first micro-batch, then restart it."""
    lines = read_landing(spark, sf0001, "order_lines")
    landing = str(tmp_path / "landing")
    lines.repartition(3).write.parquet(landing)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")

    from timberline.streaming.upsert import table_exists

    def merge(batch, batch_id):
        merge_into_table(spark, table, batch, ["order_line_id"], "landed_at",
                         f"{ckpt}_staging/batch={batch_id}", buckets=4,
                         exists=table_exists(spark, table))

    first = (
        spark.readStream.schema(ORDER_LINES).option("maxFilesPerTrigger", 1).parquet(landing)
        .writeStream.foreachBatch(merge).option("checkpointLocation", ckpt)
        .trigger(processingTime="1 second").start()
    )
    while not first.recentProgress or first.lastProgress["numInputRows"] == 0:
        first.awaitTermination(1)
    first.stop()
    partial = spark.read.parquet(table).count()
    stream_merge(spark, landing, ORDER_LINES, table, ckpt, ["order_line_id"], "landed_at",
                 buckets=4, max_files_per_trigger=1)
    merged = spark.read.parquet(table).drop("bucket").select(*ORDER_LINES.fieldNames())
    expected = apply_changes(None, lines, ["order_line_id"], "landed_at")
    assert 0 < partial <= merged.count()
    assert sorted(rows_of(merged)) == sorted(rows_of(expected))


def test_tiles_from_the_published_star(spark, sf0001):
    from timberline.plans.dashboard import SALES_TILES_SQL

    refresh = p.run_refresh(spark, sf0001)
    assert_matches_sql(p.reports_from_gold(spark, sf0001, refresh), SALES_TILES_SQL, sf0001)
    assert p.publish_views(spark, sf0001, refresh).count() == len(refresh.views)
