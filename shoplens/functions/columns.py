"""Column expressions shared by the operators.

All helpers return ``pyspark.sql.Column`` objects built from Spark built-ins, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Largest signed 64-bit integer: row keys store it minus the epoch milliseconds,
# so that a plain ascending key scan returns the newest rows first.
MAX_LONG = 9223372036854775807

MONEY = DecimalType(18, 2)


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Cast to the shop's money type, decimal(18,2)."""
    return col_or(c).cast(MONEY)


def ratio_half_up(num: Column | str, den: Column | str, digits: int, times: int = 1) -> Column:
    """times * num / den rounded half-up to ``digits`` places, as decimal; null unless den > 0.

    Both sides are whole numbers or money.  The quotient is formed in whole
    numbers and rounded once: a decimal division would cut it to a few places
    first, and rounding that again can end one step too high.
    """
    n, d = ((col_or(c).cast("decimal(20,2)") * 100).cast("decimal(22,0)") for c in (num, den))
    doubled = (F.abs(n) * (2 * times * 10**digits)).cast("decimal(38,0)") + d
    units = F.call_function("div", doubled, (d * 2).cast("decimal(38,0)")) * F.signum(n).cast("int")
    return F.when(d > 0, (units.cast("decimal(20,0)") / 10**digits).cast(f"decimal(22,{digits})"))


def pct(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """num / den * 100 rounded half-up, as double; 0 when the denominator is null or not above zero."""
    return F.coalesce(ratio_half_up(num, den, digits, times=100).cast("double"), F.lit(0.0))


def reversed_millis(ts: Column | str) -> Column:
    """MAX_LONG minus epoch milliseconds: sorts newest first as text-free bigint."""
    return F.lit(MAX_LONG).cast("long") - F.unix_millis(col_or(ts))


def from_reversed_millis(c: Column | str) -> Column:
    return F.timestamp_millis(F.lit(MAX_LONG).cast("long") - col_or(c))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone.

    Epoch microseconds do not depend on the zone, so whole days since the
    epoch give the UTC date directly.
    """
    return F.date_from_unix_date(F.floor(F.unix_micros(col_or(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_wall_clock(ts: Column | str) -> Column:
    """The timestamp shifted so that rendering it in the session zone shows UTC time."""
    return F.to_utc_timestamp(col_or(ts), F.current_timezone())


def iso_seconds(ts: Column | str) -> Column:
    """UTC ISO-8601 text to the second, without zone: 'YYYY-MM-DDTHH:MM:SS'."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss")


def short_name(name: Column | str, limit: int = 25, keep: int = 22) -> Column:
    """Names longer than ``limit`` characters become the first ``keep`` plus '...'."""
    n = col_or(name)
    return F.when(F.char_length(n) > limit, F.concat(F.substring(n, 1, keep), F.lit("..."))).otherwise(n)


def norm_page_type(c: Column | str) -> Column:
    """Tracker page types compared trimmed and lower-cased."""
    return F.lower(F.trim(col_or(c)))


def cart_size(cart: Column | str) -> Column:
    """Number of stored cart entries; 0 for a null map (never null)."""
    return F.coalesce(F.size(col_or(cart)), F.lit(0))
