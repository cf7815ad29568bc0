"""Sources: checked batch reads of the raw shop tables."""

from shopmetrics.sources.tables import (
    EVENTS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    REQUIRED_COLUMNS,
    SOURCE_NAMES,
    USERS,
    SourceSchemaError,
    conform,
    load_sources,
    read_source,
    register_views,
    source_row_counts,
)

__all__ = [
    "EVENTS",
    "ITEMS",
    "ORDERS",
    "PRODUCTS",
    "REQUIRED_COLUMNS",
    "SOURCE_NAMES",
    "USERS",
    "SourceSchemaError",
    "conform",
    "load_sources",
    "read_source",
    "register_views",
    "source_row_counts",
]
