"""Column-level building blocks: time zones, calendars, segmentation rules."""

from shopmetrics.functions.segments import (
    country_segment,
    detail_user_type,
    has_paid,
    lifecycle,
    live_line,
    pooled_brand,
    retention_flag,
    retention_flag_name,
    spend_tier,
)
from shopmetrics.functions.time import (
    days_between,
    epoch_day,
    local_date,
    local_datetime,
    local_hour,
    month_start,
    recent_days,
    recent_months,
)

__all__ = [
    "country_segment",
    "days_between",
    "detail_user_type",
    "epoch_day",
    "has_paid",
    "lifecycle",
    "live_line",
    "local_date",
    "local_datetime",
    "local_hour",
    "month_start",
    "pooled_brand",
    "recent_days",
    "recent_months",
    "retention_flag",
    "retention_flag_name",
    "spend_tier",
]
