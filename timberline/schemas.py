"""Declared schemas of the landing sets.

A file stream refuses to start without a schema, and declaring one keeps a
scan from sampling files. Integer ids, ``yyyyMMdd`` date keys, quantities and
the 0/1 on-time flag are BIGINT; money, rates and lead times DOUBLE;
landing times TIMESTAMP (UTC).
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MILLS = _struct(("mill_id", _L), ("mill_name", _S), ("state", _S), ("yield_baseline_pct", _D))
MARKET_REGIONS = _struct(("region_id", _L), ("region_name", _S), ("price_multiplier", _D))
CHANNELS = _struct(("channel_id", _L), ("channel_name", _S))
CALENDAR_DAYS = _struct(
    ("date_key", _L),
    ("date", T.DateType()),
    ("year", _L),
    ("quarter", _L),
    ("month", _L),
    ("day", _L),
    ("is_month_end", T.BooleanType()),
)
PRODUCTS = _struct(
    ("product_id", _L),
    ("sku", _S),
    ("family", _S),
    ("grade", _S),
    ("base_cost", _D),
    ("landed_at", T.TimestampType()),
)
ACCOUNTS = _struct(
    ("customer_id", _L), ("customer_name", _S), ("segment", _S), ("landed_at", T.TimestampType())
)
ORDER_LINES = _struct(
    ("order_line_id", _L),
    ("order_date_key", _L),
    ("ship_date_key", _L),
    ("product_id", _L),
    ("region_id", _L),
    ("channel_id", _L),
    ("mill_id", _L),
    ("customer_id", _L),
    ("qty", _L),
    ("list_price", _D),
    ("discount_pct", _D),
    ("net_price", _D),
    ("cogs", _D),
    ("on_time_flag", _L),
    ("delivery", _S),
    ("landed_at", T.TimestampType()),
)
PRICE_LIST = _struct(("sku", _S), ("list_price_usd", _D))
STOCK_LEVELS = _struct(("date_key", _L), ("mill_id", _L), ("product_id", _L), ("qty_on_hand", _L))
MILL_OUTPUT = _struct(
    ("date_key", _L), ("mill_id", _L), ("product_id", _L), ("shift", _S), ("qty_produced", _L)
)
SHIPMENTS = _struct(
    ("date_key", _L),
    ("mill_id", _L),
    ("product_id", _L),
    ("carrier", _S),
    ("lead_time_days", _D),
    ("ship_cost_usd", _D),
)
AUDIT_LOG = T.StructType(
    [
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("service_name", _S, True),
        T.StructField("action_name", _S, True),
        T.StructField("request_params", T.MapType(_S, _S, True), True),
        T.StructField(
            "user_identity",
            T.StructType([T.StructField("email", _S, True), T.StructField("user_id", _L, True)]),
            True,
        ),
    ]
)

LANDING_SCHEMAS: dict[str, T.StructType] = {
    "mills": MILLS,
    "market_regions": MARKET_REGIONS,
    "channels": CHANNELS,
    "calendar_days": CALENDAR_DAYS,
    "products": PRODUCTS,
    "accounts": ACCOUNTS,
    "order_lines": ORDER_LINES,
    "price_list": PRICE_LIST,
    "stock_levels": STOCK_LEVELS,
    "mill_output": MILL_OUTPUT,
    "shipments": SHIPMENTS,
    "audit_log": AUDIT_LOG,
}

DIMENSION_SETS = ("mills", "market_regions", "channels", "calendar_days", "products", "accounts")
PLANT_FACT_SETS = ("stock_levels", "mill_output", "shipments")
# The ten landing sets the pipeline copies into bronze.
PIPELINE_SETS = DIMENSION_SETS + ("order_lines",) + PLANT_FACT_SETS
