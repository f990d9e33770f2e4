"""Column expressions with the business rules of the invoice-line data.

Money stays decimal until the last step and ratios are rounded with integer
arithmetic, so results never depend on floating-point summation order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: First month of the trading history; month indexes count from here.
ORIGIN_MONTH = _dt.date(2010, 12, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: _dt.datetime) -> Column:
    """A zone-less timestamp literal; built from text so that neither the
    Python process's nor the session's time zone shifts it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def utc_instant(ts_ntz) -> Column:
    """A zone-less timestamp read as UTC, as an instant; never shifted by the
    session time zone or its daylight-saving changes."""
    t = _col(ts_ntz)
    return F.make_timestamp(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.date_part(F.lit("SECOND"), t),
        F.lit("UTC"),
    )


def epoch_seconds(ts_ntz) -> Column:
    """Seconds from 1970-01-01 00:00 to a zone-less timestamp, as a double."""
    return F.unix_micros(utc_instant(ts_ntz)) / 1_000_000


def line_value(quantity="quantity", unit_price="unit_price") -> Column:
    """Exact value of a line, quantity times unit price, as decimal(23,3)."""
    return _col(quantity) * _col(unit_price)


def month_start(ts="invoice_date") -> Column:
    """First instant of the calendar month of a zone-less timestamp.

    Truncating through a date keeps the result a ``timestamp_ntz`` whatever the
    session time zone is.
    """
    return F.trunc(_col(ts).cast("date"), "month").cast("timestamp_ntz")


def month_index(ts="invoice_date", origin: _dt.date = ORIGIN_MONTH) -> Column:
    """Calendar months from ``origin`` to the month of ``ts``.

    Earlier dates give 0 and a null date stays null (``greatest`` alone would
    turn it into 0).
    """
    t = _col(ts)
    months = (F.year(t) - origin.year) * 12 + F.month(t) - origin.month
    return F.when(t.isNotNull(), F.greatest(months, F.lit(0))).cast("int")


def cancellation_invoice(invoice_no="invoice_no", min_length: int = 0) -> Column:
    """Invoice number marks a cancellation: starts with upper-case ``C``."""
    c = _col(invoice_no)
    cond = c.startswith("C")
    if min_length:
        cond = cond & (F.length(c) >= min_length)
    return cond


def cancelled_line() -> Column:
    """A customer's cancelled line: negative quantity on a ``C`` invoice of
    six or more characters, with a known customer."""
    return (
        (F.col("quantity") < 0)
        & cancellation_invoice("invoice_no", 6)
        & F.col("customer_id").isNotNull()
    )


def regular_code(stock_code="stock_code") -> Column:
    """Stock code of five or more characters (product codes, not postage etc.)."""
    return F.length(_col(stock_code)) >= 5


def sales_code(stock_code="stock_code") -> Column:
    """Stock code that can carry a product sale: regular and not an Amazon fee."""
    c = _col(stock_code)
    return regular_code(c) & ~c.startswith("AMAZON")


def is_bank_code(stock_code="stock_code") -> Column:
    return _col(stock_code).startswith("BANK")


def _as_integer_units(c: Column, scale: int) -> Column:
    """Exact integer ``c * 10**scale`` for a decimal or integral column."""
    return (c * F.lit(10**scale)).cast("decimal(38,0)")


def round_ratio(num, den, places: int = 0, num_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, exact.

    ``num`` is a decimal or integer column with at most ``num_scale`` decimal
    places, ``den`` a positive integral column.  The quotient is formed on
    integers, ``sign * floor((2|n| + d) / 2d)``, so a value that is exactly
    half-way is always rounded away from zero.  Returns a long when
    ``places == 0``, else a double.  A zero or null denominator gives null.
    """
    n = _as_integer_units(_col(num), num_scale + places)
    d = _as_integer_units(_col(den), num_scale)
    q = F.abs(n) * 2 + d
    rounded = F.when(d > 0, F.signum(n).cast("long") * integral_div(q, d * 2))
    if places == 0:
        return rounded.cast("long")
    return rounded.cast("double") / F.lit(10.0**places)


def integral_div(a: Column, b: Column) -> Column:
    """SQL's integral division ``a div b`` (exact on decimals), as a long."""
    return F.call_function("div", a, b).cast("long")


def truncated_percent(part, whole) -> Column:
    """``floor(100 * part / whole)`` on non-negative integers, as a long;
    null when ``whole`` is zero or null."""
    p = _col(part).cast("long")
    w = _col(whole).cast("long")
    return F.when(w > 0, integral_div(p * 100, w))
