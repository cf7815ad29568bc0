"""Batch sources: the five raw tables of the shop, checked on load.

Each source is one Parquet dataset named ``<location>/<name>.parquet``.
Loading checks that every column the KPI jobs read is present and readable
as its type, casts it to that type, and passes extra columns through
unchanged. Timestamps are normalized to instants: a ``timestamp_ntz`` column
is read as UTC wall-clock time. Nothing is scanned at load time; Catalyst
prunes the columns and pushes the filters of each job into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmetrics.functions.time import instant_from_utc_wallclock

ORDERS = "shop_orders"
ITEMS = "order_items"
PRODUCTS = "products"
USERS = "site_users"
EVENTS = "site_events"

SOURCE_NAMES = (ORDERS, ITEMS, PRODUCTS, USERS, EVENTS)

# Columns each job reads, with the type they are read as.
REQUIRED_COLUMNS: dict[str, dict[str, str]] = {
    ORDERS: {"order_id": "bigint", "user_id": "bigint", "status": "string", "created_at": "instant"},
    ITEMS: {
        "order_id": "bigint",
        "product_id": "bigint",
        "inventory_item_id": "bigint",
        "status": "string",
        "sale_price": "double",
    },
    PRODUCTS: {"id": "bigint", "category": "string", "name": "string", "brand": "string", "department": "string"},
    USERS: {"id": "bigint", "country": "string"},
    EVENTS: {"user_id": "bigint", "created_at": "instant"},
}

# Timestamps read as instants wherever a source carries them, required or not.
OPTIONAL_INSTANTS = ("created_at",)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)


class SourceSchemaError(ValueError):
    """A source lacks a required column or holds it in an unreadable type."""


def _readable(kind: str, dtype: T.DataType) -> bool:
    if kind == "bigint":
        return isinstance(dtype, _INTEGRAL)
    if kind == "double":
        return isinstance(dtype, _NUMERIC)
    if kind == "string":
        return isinstance(dtype, T.StringType)
    if kind == "instant":
        return isinstance(dtype, (T.TimestampType, T.TimestampNTZType))
    raise ValueError(f"unknown column kind {kind}")


def _cast(name: str, kind: str, dtype: T.DataType):
    c = F.col(name)
    if kind == "instant":
        return (instant_from_utc_wallclock(c) if isinstance(dtype, T.TimestampNTZType) else c).alias(name)
    if isinstance(dtype, T.StringType) and kind == "string":
        return c
    target = {"bigint": T.LongType(), "double": T.DoubleType()}[kind]
    return c if dtype == target else c.cast(target).alias(name)


def conform(df: DataFrame, name: str, required: Mapping[str, str] | None = None) -> DataFrame:
    """Check and cast the required columns of one source; keep the others as they are."""
    required = REQUIRED_COLUMNS[name] if required is None else required
    fields = {f.name: f.dataType for f in df.schema.fields}
    for column, kind in required.items():
        if column not in fields:
            raise SourceSchemaError(f"source {name!r} lacks required column {column!r}")
        if not _readable(kind, fields[column]):
            raise SourceSchemaError(
                f"source {name!r} column {column!r} has type {fields[column].simpleString()}, "
                f"which cannot be read as {kind}"
            )
    kinds = {c: "instant" for c in OPTIONAL_INSTANTS if c in fields and _readable("instant", fields[c])}
    kinds.update(required)
    exprs = [
        _cast(f.name, kinds[f.name], f.dataType) if f.name in kinds else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*exprs)


def source_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one source from ``location`` and conform it."""
    return conform(spark.read.parquet(source_path(location, name)), name)


def load_sources(
    spark: SparkSession, location: str, names: Iterable[str] = SOURCE_NAMES
) -> dict[str, DataFrame]:
    """Read and check the named sources; returns them keyed by table name."""
    return {name: read_source(spark, location, name) for name in names}


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Expose each source to SQL under its name, without copying data."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def source_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per source with the number of rows read, repeats and nulls kept."""
    parts = [
        df.select(F.lit(name).alias("source"), F.count(F.lit(1)).alias("row_count"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
