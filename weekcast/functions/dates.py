"""Calendar rules used to align daily feeds to Monday weeks.

Three different Monday rules exist in the feeds and they are not
interchangeable: prices and FX use the Monday on or before a date, store
audits are summed into weeks ending on a Monday, and campaigns start on the
Monday strictly after their start day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_floor(d: Column | str) -> Column:
    """Monday on or before the date."""
    return F.trunc(_col(d), "week")


def week_ceil(d: Column | str) -> Column:
    """Monday on or after the date (Tuesday-to-Monday weeks)."""
    return F.next_day(F.date_sub(_col(d), 1), "MON")


def week_next(d: Column | str) -> Column:
    """Monday strictly after the date; a Monday moves a full week."""
    return F.next_day(_col(d), "MON")


def years_back(d: Column | str, k: Column | int) -> Column:
    """Shift a date k whole years back; 29 February becomes 28 February."""
    k = F.lit(k) if isinstance(k, int) else k
    return F.add_months(_col(d), -12 * k)


def mondays_of_month(month_start: Column | str) -> Column:
    """Array of the 4 or 5 Mondays that fall in the month of month_start."""
    m = _col(month_start)
    return F.sequence(week_ceil(m), F.last_day(m), F.expr("INTERVAL 7 DAYS"))


def run_label(d: Column | str) -> Column:
    """Y{calendar year}_M{month}_WN{ISO week}, unpadded."""
    d = _col(d)
    return F.format_string("Y%d_M%d_WN%d", F.year(d), F.month(d), F.weekofyear(d))
