"""UUID expressions: validation and the timestamp inside a version-1 time UUID."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.numbers import floor_div

# 8-4-4-4-12 hexadecimal digits separated by dashes, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# 100-nanosecond ticks from the UUID epoch (1582-10-15 00:00 UTC) to 1970-01-01 UTC.
GREGORIAN_TO_UNIX_TICKS = 122192928000000000
TICKS_PER_MILLI = 10000


def is_uuid(c: Column) -> Column:
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def time_uuid_ticks(c: Column) -> Column:
    """The 60-bit timestamp of a version-1 UUID: hex digits 16-18, 10-13 and 1-8."""
    hex_ticks = F.concat(F.substring(c, 16, 3), F.substring(c, 10, 4), F.substring(c, 1, 8))
    return F.conv(hex_ticks, 16, 10).cast("long")


def time_uuid_timestamp(c: Column) -> Column:
    """The instant a version-1 time UUID encodes, truncated to milliseconds."""
    millis = floor_div(time_uuid_ticks(c) - F.lit(GREGORIAN_TO_UNIX_TICKS), F.lit(TICKS_PER_MILLI))
    return F.timestamp_millis(millis)
