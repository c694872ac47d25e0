"""The band rule, band order and compliance predicates.

Stored band labels are compared as exact text: a mis-cased or padded label is
not a band.  The rule band is computed from the counts and the sector's
thresholds in whole basis points; the Platinum bound is the same for every
sector and is tested first, so a sector whose High Green bound is at or above
it never yields High Green.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bandwise.functions.exact import BP

# The five bands, best first.
BANDS = ["Platinum", "High Green", "Green", "Yellow", "Red"]
# Bands that count as compliant.
COMPLIANT_BANDS = ["Platinum", "High Green", "Green"]
# Bands below Green, the ones that owe hires.
BELOW_GREEN_BANDS = ["Yellow", "Red"]
# Platinum lower bound for every sector, in basis points (40 percent).
PLATINUM_BP = 4000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band_rank(band) -> Column:
    """1 for Platinum through 5 for Red; NULL for any other label."""
    band = _col(band)
    rank = None
    for i, name in enumerate(BANDS, start=1):
        rank = F.when(band == name, F.lit(i)) if rank is None else rank.when(band == name, F.lit(i))
    return rank


def is_compliant(band) -> Column:
    """True when the label is exactly Platinum, High Green or Green; never NULL."""
    return F.coalesce(_col(band).isin(COMPLIANT_BANDS), F.lit(False))


def is_below_green(band) -> Column:
    """True when the label is exactly Yellow or Red; never NULL."""
    return F.coalesce(_col(band).isin(BELOW_GREEN_BANDS), F.lit(False))


def rule_band(national="national_headcount", total="total_headcount", yellow_bp="yellow_bp",
              green_bp="green_bp", high_green_bp="high_green_bp",
              platinum_bp=PLATINUM_BP) -> Column:
    """Band of the exact ratio ``national / total`` under the given thresholds.

    ``r >= t`` is tested as ``BP * national >= t * total``, so no ratio is ever
    rounded.  NULL when a count or a threshold is NULL or the total is not
    positive.
    """
    national, total = _col(national), _col(total)
    scaled = national * BP

    def as_column(bound):
        if isinstance(bound, Column):
            return bound
        return F.col(bound) if isinstance(bound, str) else F.lit(bound)

    bounds = [as_column(b) for b in (platinum_bp, high_green_bp, green_bp, yellow_bp)]
    undefined = national.isNull() | total.isNull() | (total <= 0)
    for bound in bounds:
        undefined = undefined | bound.isNull()
    platinum, high_green, green, yellow = (scaled >= b * total for b in bounds)
    return (F.when(undefined, F.lit(None).cast("string"))
            .when(platinum, F.lit("Platinum"))
            .when(high_green, F.lit("High Green"))
            .when(green, F.lit("Green"))
            .when(yellow, F.lit("Yellow"))
            .otherwise(F.lit("Red")))
