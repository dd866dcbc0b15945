"""Sensor payloads and readings: parsing, quarantine, averages, time UUIDs.

A payload is 'sensor-uuid|temperature'. Fields are split at every '|' and
stripped of ASCII blanks; fields after the temperature are ignored. The same
parsing runs on batch tables and on streams.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import floor_div
from marquee.functions.text import trim_ascii_whitespace
from marquee.functions.uuids import is_uuid, time_uuid_timestamp

# A finite decimal number: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent. NaN, Infinity and '20,5' do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Temperatures are summed exactly in the first of these types that holds them, and
# as doubles beyond: there a double's own rounding far exceeds a hundredth.
EXACT_DECIMAL = "decimal(37,24)"
WIDE_DECIMAL = "decimal(38,4)"
_MAX_TOTAL = 10**31


def _fields(value: Column):
    parts = F.split(value, r"[|]", -1)
    sensor = trim_ascii_whitespace(F.get(parts, 0))
    reading = trim_ascii_whitespace(F.get(parts, 1))
    return sensor, reading


def _is_temperature(reading: Column) -> Column:
    finite = F.abs(reading.try_cast("double")) < float("inf")
    return F.coalesce(reading.rlike(DECIMAL_PATTERN) & finite, F.lit(False))


def _valid_fields(messages: DataFrame, *columns: str) -> DataFrame:
    """(seq, further ``columns``, _sensor, _reading) of the messages whose two fields are valid."""
    sensor, reading = _fields(F.col("value"))
    parsed = messages.select("seq", *columns, sensor.alias("_sensor"), reading.alias("_reading"))
    return parsed.where(is_uuid(F.col("_sensor")) & _is_temperature(F.col("_reading")))


def valid_sensor() -> Column:
    """The sensor id of a valid message, NULL for others."""
    sensor, reading = _fields(F.col("value"))
    return F.when(is_uuid(sensor) & _is_temperature(reading), F.lower(sensor))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Valid payloads as (seq, sensorid, temperature); duplicates stay separate rows."""
    return _valid_fields(messages).select(
        "seq",
        F.lower("_sensor").alias("sensorid"),
        F.col("_reading").cast("double").alias("temperature"),
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Payloads that cannot be parsed, with 'bad_sensor', 'no_temperature' or 'bad_temperature'."""
    sensor, reading = _fields(F.col("value"))
    reason = (
        F.when(~is_uuid(sensor), F.lit("bad_sensor"))
        .when(reading.isNull(), F.lit("no_temperature"))
        .when(~_is_temperature(reading), F.lit("bad_temperature"))
    )
    flagged = messages.select("seq", "value", reason.alias("reason"))
    return flagged.where(F.col("reason").isNotNull())


def parse_with_decimal(messages: DataFrame, *columns: str) -> DataFrame:
    """Valid payloads with the temperature also as its text, for exact averaging, and further ``columns``."""
    return _valid_fields(messages, *columns).select(
        "seq",
        *columns,
        F.lower("_sensor").alias("sensorid"),
        F.col("_reading").cast("double").alias("temperature"),
        F.col("_reading").alias("temperature_text"),
    )


def half_up_mean(whole_total: Column, fraction_total: Column, n: Column) -> Column:
    """floor(100 * mean + 0.5) / 100 of values summed exactly as floors and fractions; n > 0.

    With W = a * n + b (0 <= b < n), the mean is a + (b + fraction_total) / n, so the
    rounding needs an exact decimal floor division for ``a`` and long arithmetic on
    the small remainder only. -0.125 gives -0.12 and 20.335 gives 20.34.
    """
    b = F.pmod(whole_total, n)
    a = ((whole_total - b) / n).cast("decimal(38,0)")
    units = F.floor(fraction_total).cast("long")
    part = (fraction_total - F.floor(fraction_total)).cast("decimal(25,24)")
    num = F.lit(200) * (b.cast("long") + units) + F.floor(part * F.lit(200).cast("decimal(3,0)")).cast("long") + n
    q = a * F.lit(100) + floor_div(num, F.lit(2) * n)
    return (q.cast("decimal(38,0)") * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(38,2)").cast("double")


def _total_aggs(value: Column, text: Column) -> list[Column]:
    """Count, exact sum as floors and fractions, and plain sum of ``value``, which ``text`` spells out."""
    exact, wide = text.try_cast(EXACT_DECIMAL), text.try_cast(WIDE_DECIMAL)
    part = (exact - F.floor(exact).cast("decimal(13,0)")).cast("decimal(28,24)")
    wide_part = (wide - F.floor(wide)).cast("decimal(28,24)")
    return [
        F.count(value).alias("n"),
        F.try_sum(F.coalesce(F.floor(exact).cast("decimal(38,0)"), F.floor(wide).cast("decimal(38,0)"))).alias("whole_total"),
        F.sum(F.coalesce(part, wide_part)).alias("fraction_total"),
        F.sum(value).alias("plain_total"),
        F.count_if(value.isNotNull() & wide.isNull()).alias("n_large"),
    ]


def _mean_from_totals() -> Column:
    exact = half_up_mean(F.col("whole_total"), F.col("fraction_total"), F.col("n"))
    mean = F.when((F.col("n_large") == 0) & (F.abs("whole_total") < F.lit(Decimal(_MAX_TOTAL))), exact).otherwise(F.col("plain_total") / F.col("n"))
    return F.when(F.col("n") > 0, mean)


def _stored_means(readings: DataFrame, keys) -> DataFrame:
    """Per ``keys``: usable readings (neither NULL nor NaN) and their mean rounded half up to 0.01."""
    value = F.when(~F.isnan("temperature"), F.col("temperature"))
    # The shortest decimal text of a double is the value that was stored.
    grouped = readings.groupBy(*keys).agg(*_total_aggs(value, value.cast("string")))
    return grouped.select(*keys, "n", _mean_from_totals().alias("avg_temperature"))


def sensor_averages(readings: DataFrame) -> DataFrame:
    """Per sensor: readings with a usable temperature and their mean rounded half up to 0.01.

    Stored values are summed exactly, extreme ones as doubles; NULL and NaN
    temperatures are not counted.
    """
    return _stored_means(readings, ["sensorid"])


def message_totals(parsed: DataFrame) -> DataFrame:
    """Per sensor: valid message count and the sums of the payload values."""
    return parsed.groupBy("sensorid").agg(*_total_aggs(F.col("temperature"), F.col("temperature_text")))


def averages_from_totals(totals: DataFrame) -> DataFrame:
    """(sensorid, n, avg_temperature) from per-sensor counts and totals."""
    return totals.select("sensorid", "n", _mean_from_totals().alias("avg_temperature"))


def message_averages(parsed: DataFrame) -> DataFrame:
    """Per sensor: valid message count and mean payload value rounded half up to 0.01."""
    return averages_from_totals(message_totals(parsed))


def reading_times(readings: DataFrame) -> DataFrame:
    """Stored readings keyed by a time UUID, with the millisecond instant it encodes."""
    return readings.select(
        "sensorid",
        time_uuid_timestamp(F.col("time")).alias("time"),
        F.col("time").alias("reading_id"),
        "temperature",
    )


def stamp_readings(parsed: DataFrame) -> DataFrame:
    """Give each parsed reading its processing time and a unique reading id."""
    return parsed.select(
        "seq",
        "sensorid",
        "temperature",
        F.current_timestamp().alias("time"),
        F.expr("uuid()").alias("reading_id"),
    )


def daily_averages(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day of the reading's time UUID: usable readings and their rounded mean."""
    millis_per_day = F.lit(86_400_000)
    utc_day = F.date_from_unix_date(floor_div(F.unix_millis("time"), millis_per_day).cast("int"))
    return _stored_means(reading_times(readings).withColumn("day", utc_day), ["sensorid", "day"])
