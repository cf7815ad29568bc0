"""Segmentation rules as column expressions.

Each rule is a CASE chain of built-in expressions, so it compiles into the
surrounding whole-stage codegen stage instead of calling Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopmetrics import settings as S


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live(status: Column | str, void: tuple[str, ...] = S.VOID_STATUSES) -> Column:
    """True for a non-void status, NULL for a NULL status (three-valued logic)."""
    return ~_col(status).isin(*void)


def live_line(
    item_status: Column | str,
    order_status: Column | str,
    void: tuple[str, ...] = S.VOID_STATUSES,
) -> Column:
    """A line keeps its revenue when either its own or its order's status is live."""
    return is_live(item_status, void) | is_live(order_status, void)


def lifecycle(
    date: Column | str,
    previous: Column | str,
    dormant_days: int = S.DORMANT_DAYS,
) -> Column:
    """New without earlier activity, returning after a lapse, else existing."""
    gap = F.datediff(_col(date), _col(previous))
    return (
        F.when(_col(previous).isNull(), F.lit(S.USER_TYPE_NEW))
        .when(gap > dormant_days, F.lit(S.USER_TYPE_RETURNING))
        .otherwise(F.lit(S.USER_TYPE_EXISTING))
    )


def retention_flag(date: Column | str, nxt: Column | str, horizon: int) -> Column:
    """1 when the next active day falls 1 to horizon days later, else 0 (bigint)."""
    gap = F.datediff(_col(nxt), _col(date))
    return F.when(gap.between(1, horizon), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def retention_flag_name(horizon: int) -> str:
    """Column name of a retention flag: d1_access_flg, d1_3_access_flg, ..."""
    return "d1_access_flg" if horizon == 1 else f"d1_{horizon}_access_flg"


def spend_tier(amount: Column | str, tiers=S.SPEND_TIERS, none_label: str = S.SPEND_TIER_NONE) -> Column:
    """Label of the highest tier whose lower bound the amount reaches."""
    amt = F.round(_col(amount), 4)  # sums of doubles can miss a whole bound by their last digits
    expr = None
    for bound, label in tiers:
        expr = F.when(amt >= bound, F.lit(label)) if expr is None else expr.when(amt >= bound, F.lit(label))
    return expr.otherwise(F.lit(none_label))


def has_paid(prior_total: Column | str) -> Column:
    """1 when the prior spend is above 0, else 0 (bigint)."""
    return F.when(_col(prior_total) > 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def detail_user_type(user_type: Column | str, paid: Column | str) -> Column:
    """New stays new; returning and existing split by payment experience; else NULL."""
    ut, pf = _col(user_type), _col(paid)
    return (
        F.when(ut == S.USER_TYPE_NEW, F.lit(S.USER_TYPE_NEW))
        .when((ut == S.USER_TYPE_RETURNING) & (pf == 1), F.lit(S.DETAIL_RETURNING_PAID))
        .when((ut == S.USER_TYPE_RETURNING) & (pf == 0), F.lit(S.DETAIL_RETURNING_UNPAID))
        .when((ut == S.USER_TYPE_EXISTING) & (pf == 1), F.lit(S.DETAIL_EXISTING_PAID))
        .when((ut == S.USER_TYPE_EXISTING) & (pf == 0), F.lit(S.DETAIL_EXISTING_UNPAID))
    )


def country_segment(
    country: Column | str,
    mapping=S.COUNTRY_SEGMENTS,
    default: str = S.COUNTRY_SEGMENT_OTHER,
) -> Column:
    """Exact country text to its segment; anything else, NULL included, is the default."""
    c = _col(country)
    expr = None
    for name, label in mapping:
        expr = F.when(c == name, F.lit(label)) if expr is None else expr.when(c == name, F.lit(label))
    return expr.otherwise(F.lit(default))


def pooled_brand(
    brand: Column | str,
    buyers: Column | str,
    minimum: int = S.BRAND_MIN_BUYERS,
    pooled: str = S.BRAND_POOLED,
) -> Column:
    """Brand name, or the pooled label when it has fewer than minimum buyers."""
    return F.when(_col(buyers) < minimum, F.lit(pooled)).otherwise(_col(brand))


_TYPE_RANK = {S.USER_TYPE_NEW: 3, S.USER_TYPE_RETURNING: 2, S.USER_TYPE_EXISTING: 1}


def user_type_rank(user_type: Column | str) -> Column:
    """Priority of a lifecycle label for monthly roll-up: new > returning > existing."""
    ut = _col(user_type)
    expr = None
    for label, rank in _TYPE_RANK.items():
        expr = F.when(ut == label, F.lit(rank)) if expr is None else expr.when(ut == label, F.lit(rank))
    return expr.otherwise(F.lit(0))


def user_type_from_rank(rank: Column | str) -> Column:
    """Inverse of user_type_rank; 0 (no recognised label) reads as existing."""
    r = _col(rank)
    return (
        F.when(r == 3, F.lit(S.USER_TYPE_NEW))
        .when(r == 2, F.lit(S.USER_TYPE_RETURNING))
        .otherwise(F.lit(S.USER_TYPE_EXISTING))
    )
