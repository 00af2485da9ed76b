"""Lenient-but-exact parsing of raw text columns.

Raw extracts arrive as text.  Each parser accepts exactly one documented form
and yields NULL for anything else instead of failing the job, so that bad
values are counted by the audits rather than aborting a load.  With
``strict=True`` a non-NULL value that does not parse raises at run time.
All parsers are built from Spark built-ins and stay inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.  No grouping commas, currency signs, NaN or
# Infinity.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# M/d/yyyy: one or two digit month and day, four digit year.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# yyyy-MM-dd HH:mm:ss, optional T separator, fraction and Z or +-hh:mm offset.
INSTANT_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
                   r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z")
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _session_is_utc() -> bool:
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    if spark is None:
        return False
    return spark.conf.get("spark.sql.session.timeZone") in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict(raw: Column, parsed: Column, strict: bool, what: str) -> Column:
    if not strict:
        return parsed
    return F.when(raw.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"not a valid {what}: "), raw))
                  ).otherwise(parsed)


def parse_number_unchecked(c: Column | str) -> Column:
    """Trimmed plain decimal text as a double (possibly infinite on overflow), else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text).try_cast("double")


def finite(c: Column | str) -> Column:
    """NULL for infinite values.  Only an exponent overflow can produce one."""
    value = _col(c)
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_number(c: Column | str, strict: bool = False) -> Column:
    """Trimmed plain decimal text as a finite double, else NULL.

    In wide projections prefer ``parse_number_unchecked`` in one select and
    ``finite`` in the next: Catalyst then evaluates the pattern match once
    per row instead of once per reference.
    """
    raw = _col(c)
    return _strict(raw, finite(parse_number_unchecked(raw)), strict, "number")


def parse_int(c: Column | str, strict: bool = False) -> Column:
    """Trimmed sign-and-digits text that fits a 32-bit integer, else NULL."""
    raw = _col(c)
    text = F.trim(raw)
    value = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
    return _strict(raw, value, strict, "integer")


def parse_mdy_date(c: Column | str, strict: bool = False) -> Column:
    """M/d/yyyy text naming a real calendar day, as a date; else NULL."""
    raw = _col(c)
    value = F.when(raw.rlike(MDY_PATTERN), F.try_to_date(raw, "M/d/yyyy"))
    return _strict(raw, value, strict, "M/d/yyyy date")


def parse_instant(c: Column | str, strict: bool = False) -> Column:
    """ISO-like date-time text as a timestamp instant; zone-less text is UTC.

    A cast reads zone-less text in the session time zone, which Spark fixes
    when the expression is analysed.  In a UTC session the text is cast as
    is; otherwise zone-less text gets an explicit ``Z`` first.
    """
    raw = _col(c)
    if _session_is_utc():
        zoned = raw
    else:
        zoned = F.when(raw.rlike(_ZONE_SUFFIX), raw).otherwise(F.concat(raw, F.lit("Z")))
    value = F.when(raw.rlike(INSTANT_PATTERN), zoned).try_cast("timestamp")
    return _strict(raw, value, strict, "timestamp")
