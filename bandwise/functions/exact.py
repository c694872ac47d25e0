"""Exact integer arithmetic for shares, percentages and required headcounts.

Shares are kept as whole basis points (1 bp = 0.0001) and every rounding is
done on integers, so results do not depend on binary floating point: only the
final scaling to a percentage is a double division.  All helpers return NULL
when a denominator is NULL, zero or negative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A share in basis points per whole ratio.
BP = 10000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(n, d) -> Column:
    """Integer division truncating toward zero, NULL when ``d`` is not positive."""
    d = _col(d)
    return F.call_function("div", _col(n), F.when(d > 0, d))


def half_up(n, d) -> Column:
    """``n / d`` rounded half away from zero to an integer, exactly (``d > 0``)."""
    n, d = _col(n), _col(d)
    magnitude = idiv(2 * F.abs(n) + d, 2 * d)
    return F.when(n < 0, -magnitude).otherwise(magnitude)


def ceil_div(n, d) -> Column:
    """``n / d`` rounded up to an integer, exactly (``d > 0``)."""
    n, d = _col(n), _col(d)
    return F.when(n >= 0, idiv(n + d - 1, d)).otherwise(-idiv(-n, d))


def share_bp(national="national_headcount", total="total_headcount") -> Column:
    """National share of the staff in basis points, rounded half away from zero.

    NULL when a count is NULL or the total is not positive.
    """
    return half_up(_col(national) * BP, _col(total))


def threshold_bp(fraction) -> Column:
    """A threshold given as a fraction, as whole basis points."""
    return F.round(_col(fraction) * BP).cast("long")


def bp_pct(bp) -> Column:
    """A share in basis points as a percentage rounded to 1 decimal."""
    return (half_up(bp, F.lit(10)) / 10).cast("double")


def ratio_pct(num, den, digits: int = 1) -> Column:
    """``100 * num / den`` rounded half away from zero to ``digits`` decimals."""
    scale = 10 ** digits
    return (half_up(_col(num) * (100 * scale), den) / scale).cast("double")


def mean_bp_pct(sum_bp, n) -> Column:
    """The mean of ``n`` shares summing to ``sum_bp`` as a 1-decimal percentage."""
    return (half_up(sum_bp, _col(n) * 10) / 10).cast("double")


def change_pp(bp, prev_bp) -> Column:
    """Change between two shares in percentage points."""
    return ((_col(bp) - _col(prev_bp)) / 100).cast("double")


def national_needed(total, green_bp) -> Column:
    """National staff needed to reach ``green_bp`` at an unchanged total."""
    return ceil_div(_col(total) * _col(green_bp), F.lit(BP))


def replacement_gap(total, national, green_bp) -> Column:
    """National hires needed for Green when each hire replaces a current
    employee, so the total stays fixed; never negative."""
    needed, national = national_needed(total, green_bp), _col(national)
    return F.when(needed.isNotNull() & national.isNotNull(),
                  F.greatest(F.lit(0).cast("long"), needed - national))


def addition_gap(total, national, green_bp) -> Column:
    """National hires needed for Green when each hire is added to the staff.

    The least ``x >= 0`` with ``BP * (national + x) >= green_bp * (total + x)``,
    that is ``ceil((green_bp * total - BP * national) / (BP - green_bp))``.
    """
    total, national, green_bp = _col(total), _col(national), _col(green_bp)
    shortfall = green_bp * total - national * BP
    return F.when(shortfall <= 0, F.lit(0)).otherwise(ceil_div(shortfall, F.lit(BP) - green_bp))
