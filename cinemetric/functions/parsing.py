"""Tolerant parse rules for the all-string raw columns.

Every raw column arrives as text. The rules below turn text into typed values
without ever rejecting a row: text that does not follow a rule becomes NULL.
All of them are plain Catalyst expressions, so they run inside whole-stage
code generation and never leave the JVM.

* ``parse_int``: an optional sign and decimal digits that fit in 64 bits.
  ``'007'`` gives 7; ``' 7'``, ``'4.0'`` and ``'NA'`` give NULL.
* ``parse_num``: decimal number text (optional sign, digits, optional
  fraction). ``'NA'``, ``'NaN'``, ``'1e3'`` give NULL.
* ``parse_ts``: ``YYYY-MM-DD``, optionally followed by ``' '`` or ``'T'`` and
  ``HH:MM:SS[.fraction]``, read as UTC whatever the session time zone is.
  Epoch seconds and impossible dates give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text patterns; ``\\z`` (not ``$``) so a trailing line break never matches.
INT_PATTERN = r"^[+-]?[0-9]+\z"
NUM_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"

# Sentinel used by the source files for "no value" in rating columns.
SENTINEL = -1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """64-bit integer from sign-and-digits text, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("long"))


def parse_num(c: Column | str) -> Column:
    """Double from decimal number text, else NULL."""
    c = _col(c)
    return F.when(c.rlike(NUM_PATTERN), c.try_cast("double"))


def parse_ts(c: Column | str) -> Column:
    """UTC timestamp from ISO-like text, else NULL.

    The text is completed to a full time and suffixed with ``Z`` so the cast
    does not depend on ``spark.sql.session.timeZone``.
    """
    c = _col(c)
    full = F.when(c.rlike(DATE_PATTERN), F.concat(c, F.lit(" 00:00:00"))).otherwise(c)
    return F.when(c.rlike(TS_PATTERN), F.concat(full, F.lit("Z")).try_cast("timestamp"))


def parse_date(c: Column | str) -> Column:
    """Date from exact ``YYYY-MM-DD`` text, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def usable_rating(c: Column | str) -> Column:
    """Parsed rating with the ``-1`` sentinel turned into NULL."""
    return F.nullif(parse_num(c), F.lit(float(SENTINEL)))


def is_usable_rating(c: Column | str) -> Column:
    """True when the text parses as a number that is not the sentinel."""
    return usable_rating(c).isNotNull()
