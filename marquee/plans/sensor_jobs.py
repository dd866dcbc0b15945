"""Sensor jobs: parse and quarantine payloads, average readings, convert time UUIDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import sensors as sn
from marquee.session import table_path, work_dir
from marquee.sources.tables import read_raw

_FIELDS = r"""fields AS (
  SELECT seq, value,
         regexp_replace(parts[1], '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS s,
         CASE WHEN len(parts) >= 2 THEN regexp_replace(parts[2], '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') END AS t
  FROM (SELECT seq, value, string_split(value, '|') AS parts FROM sensor_messages) AS split_up
), checked AS (
  SELECT *, coalesce(regexp_matches(s, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'), false) AS good_sensor,
         coalesce(regexp_matches(t, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'), false) AS good_temperature
  FROM fields
)"""

# floor((200 * total + n) / (2 * n)) / 100 with exact integer arithmetic, converted to
# double through text so that the conversion is correctly rounded.
_HALF_UP = """CAST(CAST(CAST((x - ((x % d) + d) % d) // d AS DECIMAL(38,0)) * 0.01 AS VARCHAR) AS DOUBLE)"""


def parse_sensor_messages(spark: SparkSession, root: str) -> DataFrame:
    """Valid payloads as (seq, sensorid, temperature), duplicates included."""
    return sn.parse_messages(read_raw(spark, root, "sensor_messages"))


PARSE_SENSOR_MESSAGES_SQL = "WITH " + _FIELDS + """
SELECT seq, lower(s) AS sensorid, CAST(t AS DOUBLE) AS temperature FROM checked WHERE good_sensor AND good_temperature"""


def rejected_sensor_messages(spark: SparkSession, root: str) -> DataFrame:
    """Payloads that cannot be parsed, with the reason."""
    return sn.rejected_messages(read_raw(spark, root, "sensor_messages"))


REJECTED_SENSOR_MESSAGES_SQL = "WITH " + _FIELDS + """
SELECT seq, value, CASE WHEN NOT good_sensor THEN 'bad_sensor' WHEN t IS NULL THEN 'no_temperature'
                        ELSE 'bad_temperature' END AS reason
FROM checked WHERE NOT (good_sensor AND good_temperature)"""


def sensor_message_averages_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per-sensor count and rounded mean over all valid messages, computed as one batch."""
    return sn.message_averages(sn.parse_with_decimal(read_raw(spark, root, "sensor_messages")))


SENSOR_MESSAGE_AVERAGES_SQL = "WITH " + _FIELDS + """, totals AS (
  SELECT lower(s) AS sensorid, count(*) AS n,
         CAST(replace(CAST(sum(CAST(t AS DECIMAL(38,4))) AS VARCHAR), '.', '') AS HUGEINT) AS t4
  FROM checked WHERE good_sensor AND good_temperature GROUP BY lower(s)
), parts AS (SELECT sensorid, n, 2 * t4 + 100 * n AS x, 200 * n AS d FROM totals)
SELECT sensorid, n, CAST(CAST((x - ((x % d) + d) % d) // d AS VARCHAR) || 'e-2' AS DOUBLE) AS avg_temperature
FROM parts"""


def sensor_averages(spark: SparkSession, root: str) -> DataFrame:
    """Each stored sensor's all-time mean temperature, rounded half up to two decimals."""
    return sn.sensor_averages(read_raw(spark, root, "sensor_readings"))


SENSOR_AVERAGES_SQL = """WITH totals AS (
  SELECT sensorid, count(v) AS n, sum(v) AS total FROM (
    SELECT sensorid, CASE WHEN temperature IS NOT NULL AND NOT isnan(temperature)
                          THEN CAST(temperature AS DECIMAL(38,2)) END AS v FROM sensor_readings) AS usable
  GROUP BY sensorid
), parts AS (SELECT sensorid, n, CAST(200 * total + n AS DECIMAL(38,2)) AS x, 2 * n AS d FROM totals)
SELECT sensorid, n, CASE WHEN n > 0 THEN """ + _HALF_UP + " END AS avg_temperature FROM parts"


def reading_times(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings with the millisecond instant their time UUID encodes."""
    return sn.reading_times(read_raw(spark, root, "sensor_readings"))


READING_TIMES_SQL = """WITH ticks AS (
  SELECT sensorid, "time" AS reading_id, temperature,
         CAST('0x' || substr("time", 16, 3) || substr("time", 10, 4) || substr("time", 1, 8) AS BIGINT)
           - 122192928000000000 AS t
  FROM sensor_readings
)
SELECT sensorid, CAST(epoch_ms((t - ((t % 10000) + 10000) % 10000) // 10000) AS TIMESTAMPTZ) AS "time",
       reading_id, temperature
FROM ticks"""


def sensor_daily_averages(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and UTC day of its readings: usable readings and mean, rounded half up."""
    return sn.daily_averages(read_raw(spark, root, "sensor_readings"))


SENSOR_DAILY_AVERAGES_SQL = """WITH ticks AS (
  SELECT sensorid, temperature,
         CAST('0x' || substr("time", 16, 3) || substr("time", 10, 4) || substr("time", 1, 8) AS BIGINT)
           - 122192928000000000 AS t
  FROM sensor_readings
), days AS (
  SELECT sensorid, CAST(epoch_ms((t - ((t % 10000) + 10000) % 10000) // 10000) AS DATE) AS day,
         CASE WHEN temperature IS NOT NULL AND NOT isnan(temperature) THEN CAST(temperature AS DECIMAL(38,2)) END AS v
  FROM ticks
), totals AS (SELECT sensorid, day, count(v) AS n, sum(v) AS total FROM days GROUP BY sensorid, day),
parts AS (SELECT sensorid, day, n, CAST(200 * total + n AS DECIMAL(38,2)) AS x, 2 * n AS d FROM totals)
SELECT sensorid, day, n, CASE WHEN n > 0 THEN """ + _HALF_UP + """ END AS avg_temperature FROM parts"""


def _message_stream(spark: SparkSession, root: str, **options) -> DataFrame:
    from marquee.streaming.sensor_stream import read_message_table

    return read_message_table(spark, table_path(root, "sensor_messages"), **options)


def ingest_sensor_stream(
    spark: SparkSession, root: str, out: str | None = None, available_now: bool = True
) -> DataFrame:
    """Stream the temperature topic into the sensor table; return the stored table.

    With ``available_now`` the query processes everything delivered so far
    and stops; rerunning with the same ``out`` resumes from its checkpoint.
    """
    from marquee.streaming import sensor_stream as ss

    tables = ss.SensorTables.under(out or work_dir(spark, "sensor-stream"))
    query = ss.start_ingest(_message_stream(spark, root), tables, available_now=available_now)
    query.awaitTermination()
    return ss.stored_readings(spark, tables)


def sensor_batch_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Readings stored by each micro-batch of the ingest stream."""
    from marquee.streaming.sensor_stream import batch_counts

    return batch_counts(ingest_sensor_stream(spark, root, out))



def sensor_message_averages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running per-sensor count and mean over the message stream, read after the stream is consumed."""
    from marquee.streaming import sensor_stream as ss

    base = out or work_dir(spark, "sensor-averages")
    query = ss.start_running_averages(
        _message_stream(spark, root), f"{base}/state_updates", f"{base}/_checkpoint", available_now=True
    )
    query.awaitTermination()
    return ss.running_averages(spark, f"{base}/state_updates")


def sensor_jumps(spark: SparkSession, root: str, max_jump: float = 4.0, out: str | None = None) -> DataFrame:
    """Stream the messages and list readings that jump away from their sensor's previous one."""
    from marquee.streaming import sensor_state as state

    base = out or work_dir(spark, "sensor-jumps")
    query = state.start_jump_watch(_message_stream(spark, root, max_batch_bytes=state.MAX_BATCH_BYTES), f"{base}/jumps", f"{base}/_checkpoint", max_jump, available_now=True)
    query.awaitTermination()
    return state.stored_jumps(spark, f"{base}/jumps")


SENSOR_JUMPS_SQL = "WITH " + _FIELDS + """, readings AS (
  SELECT seq, lower(s) AS sensorid, CAST(t AS DOUBLE) AS temperature FROM checked WHERE good_sensor AND good_temperature
), paired AS (SELECT *, lag(temperature) OVER (PARTITION BY sensorid ORDER BY seq) AS previous FROM readings)
SELECT seq, sensorid, temperature, previous, temperature - previous AS jump FROM paired
WHERE abs(temperature - previous) > 4"""


def silent_sensors(spark: SparkSession, root: str, max_silence: str = "10 minutes", out: str | None = None) -> DataFrame:
    """Stream the messages and list when sensors stopped sending for too long, and when they resumed."""
    from marquee.streaming import sensor_state as state

    base = out or work_dir(spark, "silent-sensors")
    query = state.start_silence_watch(_message_stream(spark, root, max_batch_bytes=state.MAX_BATCH_BYTES), f"{base}/silences", f"{base}/_checkpoint", max_silence, available_now=True)
    query.awaitTermination()
    return state.stored_silences(spark, f"{base}/silences", max_silence)


# Each valid message with the latest time among the same sensor's earlier ones.
_CLOCKS = _FIELDS + """, timed AS (
  SELECT seq, lower(s) AS sensorid, received, t FROM checked JOIN sensor_messages USING (seq) WHERE good_sensor AND good_temperature
), clocks AS (
  SELECT *, max(received) OVER (PARTITION BY sensorid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock FROM timed
)"""

SILENT_SENSORS_SQL = "WITH " + _CLOCKS + """
SELECT sensorid, clock AS last_received, received AS resumed FROM clocks WHERE received > clock + INTERVAL 10 MINUTE
UNION ALL
SELECT sensorid, max(received), NULL FROM timed GROUP BY sensorid
HAVING max(received) + INTERVAL 10 MINUTE < (SELECT max(received) FROM sensor_messages)"""


def sensor_windows(spark: SparkSession, root: str, max_delay: str = "1 minute", out: str | None = None) -> DataFrame:
    """Stream the messages and average each sensor's temperature over ten-minute windows, late messages set aside."""
    from marquee.streaming import sensor_state as state

    base = out or work_dir(spark, "sensor-windows")
    state.start_window_averages(_message_stream(spark, root, max_batch_bytes=state.MAX_BATCH_BYTES), base, max_delay, available_now=True).awaitTermination()
    return state.stored_windows(spark, base)


SENSOR_WINDOWS_SQL = "WITH " + _CLOCKS + """, placed AS (
  SELECT *, time_bucket(INTERVAL 10 MINUTE, received, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start FROM clocks
), totals AS (
  SELECT sensorid, window_start, count(*) AS n,
         CAST(replace(CAST(sum(CAST(t AS DECIMAL(38,4))) AS VARCHAR), '.', '') AS HUGEINT) AS t4
  FROM placed WHERE clock IS NULL OR window_start + INTERVAL 11 MINUTE > clock GROUP BY sensorid, window_start
), parts AS (SELECT sensorid, window_start, n, 2 * t4 + 100 * n AS x, 200 * n AS d FROM totals)
SELECT sensorid, window_start, n, CAST(CAST((x - ((x % d) + d) % d) // d AS VARCHAR) || 'e-2' AS DOUBLE) AS avg_temperature
FROM parts"""
