"""Typing of text fields as the provider sends them.

Raw records carry every number as text, and that text is dirty: padded with
blanks or tabs, in exponent form, or placeholders such as ``n/a``. These
functions turn such text into typed values and map anything unreadable to
NULL instead of failing the job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a decimal number may hold: digits, point, exponent mark and signs.
DECIMAL_CHARS = "0123456789.eE+-"
# Characters an integer may hold: digits and signs.
INTEGER_CHARS = "0123456789+-"
# Layout of the loader's wall-clock text.
CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The loader's clock runs on UTC+3.
LOADER_ZONE = "+03:00"


def strip_blanks(text: Column) -> Column:
    """Remove surrounding blanks and tabs, nothing else."""
    return F.trim(text, F.lit(" \t"))


def _only(text: Column, chars: str) -> Column:
    """True when ``text`` holds nothing but ``chars`` (a cheap character check)."""
    return F.translate(text, chars, "") == F.lit("")


def decimal_from_text(text: Column, precision: int, scale: int) -> Column:
    """Text to ``decimal(precision, scale)``, rounded half away from zero.

    The text, without surrounding blanks and tabs, must be a decimal number:
    an optional sign, digits with an optional point, an optional exponent.
    Anything else ('n/a', 'NaN', '', other white space, non-ASCII digits) and
    values too wide for the type give NULL. The grammar itself is checked by
    the decimal cast; the character check keeps out what that cast would
    otherwise accept.
    """
    body = strip_blanks(text)
    return F.when(_only(body, DECIMAL_CHARS), body.try_cast(f"decimal({precision},{scale})"))


def int_from_text(text: Column) -> Column:
    """Text to a 32-bit int; NULL unless it is a sign and digits that fit."""
    body = strip_blanks(text)
    return F.when(_only(body, INTEGER_CHARS), body.try_cast("int"))


def instant_from_clock(text: Column, zone: str = LOADER_ZONE) -> Column:
    """Wall-clock text ``yyyy-MM-dd HH:mm:ss`` on ``zone`` to a timestamp.

    The zone offset is attached to the text before the cast, so the instant
    does not depend on the session time zone.
    """
    body = strip_blanks(text)
    return F.when(F.length(body) == len(CLOCK_FORMAT),
                  F.concat(body, F.lit(zone)).try_cast("timestamp"))


def clock_from_instant(ts: Column, zone: str = LOADER_ZONE) -> Column:
    """Timestamp to wall-clock text ``yyyy-MM-dd HH:mm:ss`` on ``zone``.

    Cut to whole seconds. Built from epoch seconds so that the text does not
    depend on the session time zone.
    """
    seconds = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    of_day = F.pmod(seconds, F.lit(86400))
    utc_clock = F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        (of_day / 3600).cast("int"), ((of_day / 60) % 60).cast("int"), (of_day % 60).cast("int"),
    )
    # A zone-free timestamp of whole seconds cast to text is exactly CLOCK_FORMAT;
    # date_format would pass it through the session zone.
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_clock).cast("string")
