"""Scalar and aggregate column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales events by revenue class. An order row's status decides which class a
# line amount is booked to; the six remaining events (invoice_in_advance,
# failed_payment, internal_purposes, collective_bill, b2b_offer,
# manual_invoice) book nothing.
INTAKE_EVENTS = ("webshop_order", "manual_order", "re_order")
GROSS_EVENTS = ("shipped",)
RETURN_EVENTS = ("return",)
CREDIT_EVENTS = ("credit_note",)



def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column) -> Column:
    """Calendar date of a date or timestamp as the integer yyyymmdd; NULL stays NULL."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_key(c: str | Column) -> Column:
    """Month of a date or timestamp as the integer yyyymm."""
    c = _col(c)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def surrogate_key(c: str | Column) -> Column:
    """Lower-case hex MD5 of a natural key's text; a NULL key hashes the empty string."""
    return F.md5(F.coalesce(_col(c).cast("string"), F.lit("")))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``; may be negative."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def rounded_ratio(
    num: str | Column,
    den: str | Column,
    scale: int,
    precision: int = 20,
    operand_type: str = "decimal(24,4)",
) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, NULL unless den > 0.

    Both operands are cast to a moderate decimal first so that the quotient
    keeps 14 or more places; a later ``round`` then rounds exactly once in
    practice instead of rounding an already rounded 6-place quotient.
    """
    n = _col(num).cast(operand_type)
    d = _col(den).cast(operand_type)
    q = F.round(n / d, scale)
    return F.when(d > 0, q).cast(f"decimal({precision},{scale})")


CLASS_COLUMNS = ("order_intake_amount", "gross_revenue_amount", "returned_amount", "credit_note_amount")


def class_amounts(event: str | Column, amount: str | Column, signed: bool = False, dtype: str | None = None) -> list[Column]:
    """Route a line amount by event class to four columns; other classes get 0.

    Returns ``order_intake_amount``, ``gross_revenue_amount``, ``returned_amount``
    and ``credit_note_amount``. A NULL amount stays NULL in its own class column.
    With ``signed`` the return and credit-note amounts are negated. ``dtype``
    casts all four to one type.
    """
    e = _col(event)
    a = _col(amount)
    neg = (-a) if signed else a
    routes = (
        (INTAKE_EVENTS, a),
        (GROSS_EVENTS, a),
        (RETURN_EVENTS, neg),
        (CREDIT_EVENTS, neg),
    )
    out = []
    for name, (events, value) in zip(CLASS_COLUMNS, routes):
        c = F.when(e.isin(*events), value).otherwise(F.lit(0))
        out.append((c.cast(dtype) if dtype else c).alias(name))
    return out


def _timestamp_text(value: Column) -> Column:
    """A ``timestamp_ntz`` as yyyy-MM-dd HH:mm:ss.SSSSSS, whatever the session's time zone."""
    text = value.cast("string")
    return F.rpad(F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0")


def sorted_text_list(c: str | Column, sep: str, timestamp: bool = False) -> Column:
    """Aggregate: distinct non-NULL values sorted in their own type, as text joined by ``sep``.

    Sorting happens before the cast to text, so 9 sorts before 10. A group
    without values gives the empty string.
    """
    values = F.array_sort(F.collect_set(_col(c)))
    if timestamp:
        text = F.transform(values, _timestamp_text)
    else:
        text = values.cast("array<string>")
    return F.array_join(text, sep)
