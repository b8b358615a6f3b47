"""Stable published names and table annotations in the session catalog.

Refreshed tables are written to new folders; consumers query stable view
names that are repointed with ``CREATE OR REPLACE VIEW`` once a refresh has
completely written its tables. Each swap is a single catalog operation, so a
reader of one view sees the previous refresh or the new one, never a
half-written table. Views are swapped one after another: a query over several
of them can meet both refreshes for a moment. Descriptions, column comments, a
quality tier and tags travel with each view.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableDoc:
    comment: str
    tier: str
    tags: tuple[str, ...] = ()
    columns: Mapping[str, str] = field(default_factory=dict)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create ``name`` if missing (at ``location`` when given); returns the name."""
    if not spark.catalog.databaseExists(name):
        where = f" LOCATION {_quote(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")
    return name


def publish_view(
    spark: SparkSession,
    name: str,
    query: str,
    doc: TableDoc | None = None,
) -> str:
    """``CREATE OR REPLACE VIEW name`` over ``query`` with its annotations."""
    parts = [f"CREATE OR REPLACE VIEW {name}"]
    if doc is not None:
        if doc.columns:
            columns = spark.sql(query).columns
            cols = ", ".join(
                f"`{c}`" + (f" COMMENT {_quote(doc.columns[c])}" if c in doc.columns else "")
                for c in columns
            )
            parts.append(f"({cols})")
        parts.append(f"COMMENT {_quote(doc.comment)}")
        props = {"quality": doc.tier, "tags": ",".join(doc.tags)}
        parts.append(
            "TBLPROPERTIES (" + ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in props.items()) + ")"
        )
    parts.append(f"AS {query}")
    spark.sql("\n".join(parts))
    return name


def parquet_source(path: str) -> str:
    """SQL text selecting every column of the parquet dataset at ``path``."""
    return f"SELECT * FROM parquet.`{path}`"


def annotations(spark: SparkSession, names: list[str]) -> DataFrame:
    """``table_name, kind, name, value`` rows: each view's comment, properties
    and column comments, as the catalog holds them."""
    frames = []
    for view in names:
        props = spark.sql(f"SHOW TBLPROPERTIES {view}").where(
            F.col("key").isin("quality", "tags", "comment")
        ).select(F.lit(view).alias("table_name"), F.lit("property").alias("kind"),
                 F.col("key").alias("name"), F.col("value"))
        desc = spark.sql(f"DESCRIBE TABLE EXTENDED {view}").where(F.col("col_name") == "Comment").select(
            F.lit(view).alias("table_name"), F.lit("property").alias("kind"),
            F.lit("comment").alias("name"), F.col("data_type").alias("value"))
        cols = spark.sql(f"DESCRIBE TABLE {view}").where(
            F.col("comment").isNotNull() & ~F.col("col_name").startswith("#")
        ).select(F.lit(view).alias("table_name"), F.lit("column").alias("kind"),
                 F.col("col_name").alias("name"), F.col("comment").alias("value"))
        frames += [desc, props, cols]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
