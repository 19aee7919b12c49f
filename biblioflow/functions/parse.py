"""Strict parsing of text cells and timestamp formatting.

ANSI mode makes plain casts fail the whole job on one bad cell, so every
conversion of untrusted text goes through a ``try_`` function guarded by
an exact pattern.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_PATTERN = "^[+-]?[0-9]+$"
_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_int(col: Column, type_name: str = "int") -> Column:
    """An optional sign then ASCII digits within range, else NULL.

    ``3.0``, ``2,5``, ``1_000``, ``abc``, the empty string and values out of
    range give NULL; ``-1`` and ``0`` are kept.  The caller strips white
    space first when padding is allowed.
    """
    return F.when(col.rlike(_INT_PATTERN), col.try_cast(type_name))


def strict_date(col: Column) -> Column:
    """A DATE when the text is exactly ``yyyy-MM-dd`` and a real calendar day."""
    return F.when(col.rlike(_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def utc_iso_text(ts: Column) -> Column:
    """ISO-8601 text of an instant in UTC, without offset.

    ``yyyy-MM-ddTHH:mm:ss``, followed by ``.ffffff`` only when the
    fraction of a second is not zero.  The result does not depend on the
    session time zone.
    """
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    none = F.lit(0)
    wall = F.lit("1970-01-01T00:00:00").cast("timestamp_ntz") + F.make_dt_interval(none, none, none, seconds)
    base = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.when(
        micros == 0, base
    ).otherwise(F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


_DAY = "^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def utc_timestamp_from_text(text: Column) -> Column:
    """Read ISO-8601 text without offset as a UTC instant.

    NULL if unreadable, with an offset, or without a date in front: a time
    alone would otherwise be taken for one of the current day.
    """
    has_zone = text.rlike("T.*(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")
    clock = F.when(text.rlike(_DAY + "$"), "T00:00:00Z").otherwise("Z")
    return F.when(text.rlike(_DAY) & ~has_zone, F.concat(F.trim(text), clock).try_cast("timestamp"))
