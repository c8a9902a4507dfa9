"""Parsing and printing instants. The session time zone must be UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.text import whole_match

# An ISO 8601 date and time with an explicit zone: Z or +hh:mm / -hh:mm.
# A bare time or a zone like +0530 does not qualify.
ZONED_ISO_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})"
)


def parse_instant(text: Column) -> Column:
    """The instant named by a zoned ISO 8601 text, else null (never an error)."""
    return F.when(whole_match(text, ZONED_ISO_PATTERN), text.try_cast("timestamp"))


MICROS_PER_DAY = 86_400_000_000


def utc_date(instant: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(instant) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def iso_utc_text(instant: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, with six fractional digits instead of
    three only when the instant has non-zero digits below the millisecond."""
    has_micros = (F.unix_micros(instant) % F.lit(1000)) != F.lit(0)
    return F.when(
        has_micros, F.date_format(instant, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    ).otherwise(F.date_format(instant, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))
