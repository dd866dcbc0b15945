"""What a stream must remember of each sensor: its last reading, its clock, its open windows.

The state lives in the stream's checkpoint, so a micro-batch costs as much as its own
messages, however many sensors there are. One task takes the messages of one sensor, in
seq order; the size of a micro-batch bounds their number. Messages are expected in seq
order from one micro-batch to the next. However the stream is split into batches or
restarted, the results are the same. All times are microseconds since 1970.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Context, Decimal
from fractions import Fraction
from math import floor

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from marquee.operators import sensors as sn
from marquee.sources.batches import committed_rows, publish_batch

DEFAULT_TRIGGER = "500 milliseconds"
# Bytes of a micro-batch, about. They bound what one task takes from a busy sensor.
MAX_BATCH_BYTES = 1024**3
Rows = Iterator[pd.DataFrame]


def _start(rows: DataFrame, store: Callable[[DataFrame, int], None], checkpoint: str, trigger: str | None, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.outputMode("append").foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def _in_order(parts: Rows) -> pd.DataFrame:
    return pd.concat(list(parts), ignore_index=True).sort_values("seq", kind="stable", ignore_index=True)


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    """Rows whose numbers stay whole numbers beside missing ones."""
    return pd.DataFrame(rows, columns=[column.split()[0] for column in schema.split(", ")], dtype=object)


def _micros(length: str) -> int:
    return pd.Timedelta(length).value // 1000


def _time(column: str) -> Column:
    return F.timestamp_micros(column).alias(column)


_JUMPS = "seq long, sensorid string, temperature double, previous double, jump double"


def start_jump_watch(
    messages: DataFrame, table: str, checkpoint: str, max_jump: float = 4.0, trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False
) -> StreamingQuery:
    """Store readings more than ``max_jump`` degrees away from the same sensor's previous one."""

    def compare(key: tuple, parts: Rows, state: GroupState) -> Rows:
        rows = _in_order(parts)
        rows["previous"] = rows["temperature"].shift(fill_value=state.get[0] if state.exists else np.nan)
        rows["jump"] = rows["temperature"] - rows["previous"]
        state.update((float(rows["temperature"].iloc[-1]),))
        yield rows.loc[rows["jump"].abs() > max_jump, ["seq", "sensorid", "temperature", "previous", "jump"]]

    def store(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch.sparkSession, batch, table, batch_id)

    readings = sn.parse_messages(messages).groupBy("sensorid")
    found = readings.applyInPandasWithState(compare, _JUMPS, "temperature double", "append", GroupStateTimeout.NoTimeout)
    return _start(found, store, checkpoint, trigger, available_now)


def stored_jumps(spark: SparkSession, table: str) -> DataFrame:
    """All jumps found so far."""
    return committed_rows(spark, table, StructType.fromDDL(f"{_JUMPS}, batch_id long")).drop("batch_id")


_SILENCES = "sensorid string, last_received long, resumed long, seen long"
# Spark drops rows that lie behind the stream's clock and takes a delay off that clock. The
# column that drives it runs ahead by the same time, so the clock is right and no row is dropped.
_AHEAD_DAYS = 36_500
# Messages without a valid sensor move the clock too. They are dealt to so many groups.
_OTHERS = 64


def start_silence_watch(
    messages: DataFrame, table: str, checkpoint: str, max_silence: str = "10 minutes", trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False
) -> StreamingQuery:
    """Store when sensors fell silent for more than ``max_silence``, and when they resumed.

    A silence is stored as soon as the time of any later message shows it, without
    waiting for the sensor. Messages without a time are ignored.
    """
    silence = _micros(max_silence)

    def watch(key: tuple, parts: Rows, state: GroupState) -> Rows:
        sensor, (clock, reported) = key[0], state.get if state.exists else (None, False)
        if state.hasTimedOut:
            state.update((clock, True))
            yield _frame([(sensor, clock, None, None)], _SILENCES)
            return
        rows = _in_order(parts)
        found = [(None, None, None, int(rows["received"].max()))]
        if not sensor.startswith("other"):
            for time in rows["received"].tolist():
                if clock is not None and (time > clock + silence or reported and time > clock):
                    found.append((sensor, clock, time, None))
                    reported = False
                clock = time if clock is None else max(clock, time)
            if not reported:
                due = (clock + silence) // 1000 - 1  # the stream's clock counts milliseconds
                if due < state.getCurrentWatermarkMs():
                    found.append((sensor, clock, None, None))
                    reported = True
                else:
                    state.setTimeoutTimestamp(due)
            state.update((clock, reported))
        yield _frame(found, _SILENCES)

    def store(batch: DataFrame, batch_id: int) -> None:
        # One row holds the latest time that the batch has seen.
        rows = batch.groupBy("sensorid", "last_received", "resumed").agg(F.max("seen").alias("seen"))
        publish_batch(batch.sparkSession, rows, table, batch_id)

    ahead = F.col("received") + F.expr(f"INTERVAL '{_AHEAD_DAYS}' DAY")
    timed = messages.where("received is not null").withColumn("ahead", ahead).withWatermark("ahead", f"{_AHEAD_DAYS} days")
    sensor = F.coalesce(sn.valid_sensor(), F.concat(F.lit("other"), F.pmod("seq", F.lit(_OTHERS))))
    keyed = timed.select(sensor.alias("sensorid"), "seq", F.unix_micros("received").alias("received"), "ahead").groupBy("sensorid")
    found = keyed.applyInPandasWithState(watch, _SILENCES, "clock long, reported boolean", "append", GroupStateTimeout.EventTimeTimeout)
    return _start(found, store, checkpoint, trigger, available_now)


def stored_silences(spark: SparkSession, table: str, max_silence: str = "10 minutes") -> DataFrame:
    """All silences so far: sensorid, last_received and resumed, which is NULL while a silence lasts."""
    rows = committed_rows(spark, table, StructType.fromDDL(f"{_SILENCES}, batch_id long"))
    now = F.lit(rows.agg(F.max("seen")).first()[0]).cast("long")
    found = rows.where("sensorid is not null").groupBy("sensorid", "last_received").agg(F.max("resumed").alias("resumed"))
    # A reported sensor may prove to have sent in time when its message arrives late.
    lasted = F.coalesce("resumed", now) - F.col("last_received") > _micros(max_silence)
    return found.where(lasted).select("sensorid", _time("last_received"), _time("resumed"))


WINDOW = "10 minutes"
_WINDOWS = "sensorid string, window_start long, n long, avg_temperature double, closed boolean, seq long, received long, temperature double"
_MEANS = "sensorid string, window_start long, n long, avg_temperature double"
_LATE = "seq long, sensorid string, received long, temperature double"
# Digits of a window's sum: enough for exact sums of any two doubles' decimal texts.
_EXACT = Context(prec=700)


def _half_up_mean(total: Decimal, n: int) -> float:
    """The mean of ``n`` values rounded half up to two decimals."""
    return float(Fraction(floor(Fraction(total) * 100 / n + Fraction(1, 2)), 100))


def start_window_averages(
    messages: DataFrame, base: str, max_delay: str = "1 minute", window: str = WINDOW, trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False
) -> StreamingQuery:
    """Average each sensor's temperature over windows of the time at which messages were received.

    A window closes when its sensor sends a message ``max_delay`` or more after its end.
    Under the folder ``base``, each closed window is stored once, later messages of it
    go to a table of their own, and windows still open are stored as they stand.
    Messages without a time are ignored.
    """
    length, delay = _micros(window), _micros(max_delay)

    def average(key: tuple, parts: Rows, state: GroupState) -> Rows:
        (sensor,), (clock, kept) = key, state.get if state.exists else (None, [])
        windows = {start: (n, Decimal(total)) for start, n, total in kept}
        rows, changed, late = _in_order(parts), set(), []
        for seq, time, value, text in zip(rows["seq"].tolist(), rows["received"].tolist(), rows["temperature"].tolist(), rows["temperature_text"]):
            start = time // length * length
            if clock is not None and start + length + delay <= clock:
                late.append((sensor, None, None, None, None, seq, time, value))
                continue
            n, total = windows.get(start, (0, Decimal(0)))
            windows[start] = n + 1, _EXACT.add(total, Decimal(text))
            changed.add(start)
            clock = time if clock is None else max(clock, time)
        closed = {start for start in windows if start + length + delay <= clock}
        means = [(sensor, start, windows[start][0], _half_up_mean(windows[start][1], windows[start][0]), start in closed, None, None, None) for start in sorted(changed | closed)]
        state.update((clock, [(start, n, str(total)) for start, (n, total) in windows.items() if start not in closed]))
        yield _frame(means + late, _WINDOWS)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for name, rows, schema in (("closed", "closed", _MEANS), ("open", "not closed", _MEANS), ("late", "seq is not null", _LATE)):
            publish_batch(batch.sparkSession, batch.where(rows).select(StructType.fromDDL(schema).names), f"{base}/{name}", batch_id)
        batch.unpersist()

    timed = sn.parse_with_decimal(messages.where("received is not null"), "received").withColumn("received", F.unix_micros("received"))
    state = "clock long, windows array<struct<start: long, n: long, total: string>>"
    found = timed.groupBy("sensorid").applyInPandasWithState(average, _WINDOWS, state, "append", GroupStateTimeout.NoTimeout)
    return _start(found, store, f"{base}/_checkpoint", trigger, available_now)


def stored_windows(spark: SparkSession, base: str) -> DataFrame:
    """Mean and number of messages per sensor and window, of closed windows and of open ones as they stand."""
    schema = StructType.fromDDL(f"{_MEANS}, batch_id long")
    closed = committed_rows(spark, f"{base}/closed", schema).drop("batch_id")
    latest = committed_rows(spark, f"{base}/open", schema).groupBy("sensorid", "window_start").agg(F.max_by(F.struct("n", "avg_temperature"), "batch_id").alias("mean"))
    still_open = latest.join(closed, ["sensorid", "window_start"], "left_anti").select("sensorid", "window_start", "mean.*")
    return closed.unionByName(still_open).withColumn("window_start", _time("window_start"))


def late_messages(spark: SparkSession, base: str) -> DataFrame:
    """The messages that came after their window had closed."""
    return committed_rows(spark, f"{base}/late", StructType.fromDDL(f"{_LATE}, batch_id long")).drop("batch_id").withColumn("received", _time("received"))
