"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation. Untrusted text is parsed with the ``try_``
family, which returns null instead of failing under ANSI mode.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.params import ERROR_FLAG_PATTERNS, TIER_ORDER


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, places: int) -> Column:
    """Round half away from zero on the decimal value of a double."""
    return F.round(col(c), places)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def flag(c: Column) -> Column:
    """Boolean condition as a 0/1 tinyint; a null condition gives 0."""
    return F.when(c, 1).otherwise(0).cast("tinyint")


def micros(ts: str | Column) -> Column:
    """Timestamp as microseconds since the epoch (long)."""
    return F.unix_micros(col(ts).cast("timestamp"))


# --- cleaning of raw fields -------------------------------------------------

def parse_event_time(year: Column, month: Column, day: Column, time_text: Column) -> Column:
    """Timestamp from date parts and an ``H:MM`` or ``H:MM:SS`` text; null when invalid.

    One strict datetime parse: impossible dates (30 February), out-of-range
    clocks (24:10, 23:59:60) and malformed text (12:3x, 9.05, padding) give null.
    """
    date = F.concat_ws("-", year.cast("int"), month.cast("int"), day.cast("int"))
    short_hour = time_text.rlike("^[0-9]{1,2}:")
    return F.when(short_hour, F.try_to_timestamp(F.concat(date, F.lit(" "), time_text), F.lit("y-M-d H:mm[:ss]")))


def parse_money(text: Column) -> Column:
    """``$1,234.50`` → 1234.5; surrounding spaces allowed; null when unparseable."""
    cleaned = F.trim(F.translate(text, "$,", ""))
    return F.round(F.when(cleaned.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), cleaned.cast("double")), 2)


def normalize_channel(c: Column) -> Column:
    """``' Swipe Transaction '`` → ``swipe``; null stays null."""
    return F.lower(F.replace(F.trim(c), F.lit(" Transaction"), F.lit("")))


def normalize_zip(c: Column) -> Column:
    """Trim, remove a trailing ``.0``; null becomes ``0``."""
    return F.coalesce(F.regexp_replace(F.trim(c), r"\.0$", ""), F.lit("0"))


def normalize_errors(c: Column) -> Column:
    """Null becomes ``None``; else trimmed with trailing commas removed."""
    return F.coalesce(F.regexp_replace(F.trim(c), ",+$", ""), F.lit("None"))


def error_flags(errors: Column) -> dict[str, Column]:
    """The four case-sensitive error flags as 0/1 tinyints (null errors give 0)."""
    return {name: flag(errors.contains(text)) for name, text in ERROR_FLAG_PATTERNS.items()}


# --- time features ------------------------------------------------------------

def weekday_monday0(ts: Column) -> Column:
    """0 for Monday … 6 for Sunday."""
    return F.weekday(ts)


def hour_angle(ts: Column) -> Column:
    return F.hour(ts).cast("double") * F.lit(2.0 * math.pi / 24.0)


def half_month(ts: Column) -> Column:
    """Date moved back to the 1st (days 1-14) or the 15th (days 15-31)."""
    first = F.trunc(ts.cast("date"), "month")
    return F.when(F.dayofmonth(ts) < 15, first).otherwise(F.date_add(first, 14))


def tier_rank(tier: Column) -> Column:
    """Severity rank of a tier name compared exactly; null for any other value."""
    expr = None
    for rank, name in enumerate(TIER_ORDER):
        expr = (F.when(tier == name, F.lit(rank)) if expr is None
                else expr.when(tier == name, F.lit(rank)))
    return expr.cast("int")
