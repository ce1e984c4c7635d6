"""Column expressions shared by the reports.

All of these are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

import decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUM_MONEY = T.DecimalType(38, 2)
RATE = T.DecimalType(10, 2)


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def money_sum(c: str | Column) -> Column:
    """Sum of money, NULLs skipped, NULL when every value is NULL."""
    return F.sum(_col(c)).cast(SUM_MONEY)


def line_revenue(price: str | Column = "unit_price", qty: str | Column = "quantity") -> Column:
    """Price times quantity as exact decimal(29,2)."""
    return (_col(price) * _col(qty)).cast(T.DecimalType(29, 2))


def rounded_quotient(part: Column, whole: Column, scale: int = 2) -> Column:
    """part / whole rounded once, half away from zero; NULL for a zero whole.

    Decimal division rounds to a few more places first, which can turn a value
    just below a half into one.  The result is then a step too far from zero,
    and multiplying back shows it exactly.  Whole numbers are made decimal
    first, because their quotient would be a binary fraction.
    """
    one = F.lit(decimal.Decimal(1))
    step, size, by = F.lit(decimal.Decimal(1).scaleb(-scale)), F.abs(part) * one, F.abs(whole) * one
    near = F.round(F.try_divide(size, by), scale)
    exact = F.when((near - step / 2) * by > size, near - step).otherwise(near)
    return F.when((part < 0) != (whole < 0), -exact).otherwise(exact)


def percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """100 x part / whole, rounded half away from zero, NULL for a zero whole."""
    return rounded_quotient(part * F.lit(100), whole, scale).cast(T.DecimalType(10, scale))


def ratio_double(part: Column, whole: Column) -> Column:
    """part / whole as a double, NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def whole_months(start: str | Column, end: str | Column) -> Column:
    """Whole calendar months from start to end; a month counts once its day and time are reached."""
    return F.timestamp_diff("MONTH", _col(start), _col(end))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def minus_months(d: str | Column, months: int) -> Column:
    """A date stepped back whole months; a missing day becomes the month's last day."""
    return F.add_months(_col(d), -months)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
