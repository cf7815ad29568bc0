"""Business constants of the shop's KPI definitions.

Every rule of the pipelines reads its thresholds and labels from here, so a
change of policy (another exchange rate, another dormancy gap) is one edit.
The label strings are published output values: dashboards filter on them, so
they are kept exactly as the business defined them, Japanese text included.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Japan Standard Time has no daylight saving, so a fixed offset is exact.
JST_OFFSET_HOURS = 9

# Fixed USD to JPY conversion rate applied to every sale price.
JPY_PER_USD = 150

# Order and line statuses that void revenue (compared exactly, case-sensitive).
VOID_STATUSES = ("Cancelled", "Returned")

# The five statuses the shop documents; anything else is a dirty spelling.
STANDARD_STATUSES = ("Complete", "Shipped", "Processing", "Cancelled", "Returned")

# Lifecycle labels: new, returning (back after a lapse), existing.
USER_TYPE_NEW = "新規"
USER_TYPE_RETURNING = "復帰"
USER_TYPE_EXISTING = "既存"

# A gap of more than this many days since the previous active day is a lapse.
DORMANT_DAYS = 14

# Forward retention horizons, in days, of the four access flags.
RETENTION_HORIZONS = (1, 3, 7, 14)

# Detailed user types: returning and existing users split by whether they
# ever paid before the day (new users stay new).
DETAIL_RETURNING_PAID = "復帰課金経験"
DETAIL_RETURNING_UNPAID = "復帰無課金"
DETAIL_EXISTING_PAID = "既存課金経験"
DETAIL_EXISTING_UNPAID = "既存無課金"

# Prior 30-day spend tiers in yen: (lower bound, label), highest first; the
# first bound the spend reaches wins. The trailing comma of the g tier is part
# of the published label.
SPEND_TIERS = (
    (50001, "a_50,001円~"),
    (30001, "b_30,001円~50,000円"),
    (10001, "c_10,001円~30,000円"),
    (5001, "d_5,001円~10,000円"),
    (3001, "e_3,001円~5,000円"),
    (1001, "f_1,001円~3,000円"),
    (1, "g_1円~1,000円,"),
)
SPEND_TIER_NONE = "h_0円"

# Trailing window of the spend tier, in days before the day itself.
TRAILING_SPEND_DAYS = 30

# Country segments: exact country text to segment label, with a default.
COUNTRY_SEGMENTS = (("Japan", "国内"), ("United States", "US"))
COUNTRY_SEGMENT_OTHER = "その他海外"

# Brands with fewer distinct buyers than this in a month and department are
# pooled under one label.
BRAND_MIN_BUYERS = 10
BRAND_POOLED = "Others"

# Incremental refresh lookbacks.
DAILY_LOOKBACK_DAYS = 7
MONTHLY_LOOKBACK_DAYS = 30

# Freshness thresholds of the orders source and the scope of recent days.
FRESHNESS_WARN_HOURS = 24
FRESHNESS_ERROR_HOURS = 48
FRESHNESS_SCOPE_DAYS = 3

# Accuracy of percentile_approx; 1 / accuracy is its relative rank error.
QUANTILE_ACCURACY = 10000


@dataclass(frozen=True)
class KpiSettings:
    """One bundle of the knobs above, passed to the pipeline builders."""

    offset_hours: int = JST_OFFSET_HOURS
    rate: float = JPY_PER_USD
    void_statuses: tuple[str, ...] = VOID_STATUSES
    dormant_days: int = DORMANT_DAYS
    horizons: tuple[int, ...] = RETENTION_HORIZONS
    trailing_days: int = TRAILING_SPEND_DAYS
    brand_min_buyers: int = BRAND_MIN_BUYERS
    quantile_accuracy: int = QUANTILE_ACCURACY
    spend_tiers: tuple[tuple[int, str], ...] = field(default=SPEND_TIERS)


DEFAULT = KpiSettings()
