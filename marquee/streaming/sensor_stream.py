"""The temperature topic as a stream: validate, stamp, store, count, average.

Messages arrive as rows (seq, received, value) with a 'sensor-uuid|temperature'
payload. Any Structured Streaming source that yields such rows can feed these
jobs; here the file source reads delivered Parquet files with a declared
schema. Each micro-batch is validated, stamped with its processing time and
a unique reading id, and appended to the sensor table; invalid messages go to
a rejects table and the row count of each micro-batch is recorded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marquee.operators import sensors as sn
from marquee.schemas import READINGS, SENSOR_MESSAGES
from marquee.sources.paths import is_directory
from marquee.sources.batches import batch_rows, commits, committed_rows, merge_batches, publish_batch, rows_after

DEFAULT_TRIGGER = "500 milliseconds"
# A backlog is taken in micro-batches of about this size; no file is left out.
MAX_BATCH_BYTES = 10 * 1024**3


def read_messages(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: StructType = SENSOR_MESSAGES,
    file_name: str | None = None,
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """A stream of message rows from the files arriving under ``path``.

    ``file_name`` restricts the source to files of that name (a glob), for a
    folder that also holds other tables.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif not {"maxfilespertrigger", "maxbytespertrigger"} & {key.lower() for key in options or {}}:
        reader = reader.option("maxBytesPerTrigger", str(MAX_BATCH_BYTES))
    for key, value in (options or {}).items():
        reader = reader.option(key, str(value))
    return reader.load(path)


def messages_from_records(records: DataFrame) -> DataFrame:
    """(seq, received, value) from message-broker records with partition, offset, timestamp, value.

    This is the row shape of Spark's Kafka source. The sequence number puts
    the partition in the upper 16 bits and the offset below, so it is unique
    across partitions and increasing within one.
    """
    seq = F.shiftleft(F.col("partition").cast("long"), 48) + F.col("offset")
    return records.select(
        seq.alias("seq"), F.col("timestamp").alias("received"), F.col("value").cast("string").alias("value")
    )


def read_message_table(spark: SparkSession, path: str, fmt: str = "parquet", max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
    """A stream over one delivered table, given either as a folder of files or as a single file."""
    options = {"maxBytesPerTrigger": max_batch_bytes}
    if is_directory(spark, path):
        return read_messages(spark, path, fmt, options=options)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return read_messages(spark, parent, fmt, file_name=name, options=options)


@dataclass(frozen=True)
class SensorTables:
    """Where the ingest job keeps its outputs."""

    readings: str
    rejects: str
    checkpoint: str

    @classmethod
    def under(cls, base: str) -> "SensorTables":
        base = base.rstrip("/")
        return cls(f"{base}/readings", f"{base}/rejects", f"{base}/_checkpoint")


class _IngestBatch:
    """foreachBatch body: store valid readings with their count and quarantine the rest."""

    def __init__(self, tables: SensorTables):
        self.tables = tables

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        publish_batch(spark, sn.stamp_readings(sn.parse_messages(batch)), self.tables.readings, batch_id)
        publish_batch(spark, sn.rejected_messages(batch), self.tables.rejects, batch_id)


def start_ingest(
    messages: DataFrame,
    tables: SensorTables,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the ingest query; ``available_now`` processes what is there and stops."""
    writer = messages.writeStream.foreachBatch(_IngestBatch(tables)).option(
        "checkpointLocation", tables.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def stored_readings(spark: SparkSession, tables: SensorTables) -> DataFrame:
    """The sensor table: one row per stored reading, with its micro-batch id."""
    return committed_rows(spark, tables.readings, READINGS)


def merge_readings(spark: SparkSession, tables: SensorTables) -> bool:
    """Merge the small files of finished micro-batches, also while the stream runs; see ``merge_batches``."""
    return merge_batches(spark, tables.readings, READINGS)


def recorded_batch_counts(spark: SparkSession, tables: SensorTables) -> DataFrame:
    """The row counts the ingest job recorded, one row per committed micro-batch."""
    return commits(spark, tables.readings).select("batch_id", "n")


def batch_counts(readings: DataFrame) -> DataFrame:
    """Stored readings per micro-batch (per batch, not a running total)."""
    return readings.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))


#: Running averages are gathered into a snapshot after so many micro-batches.
SNAPSHOT_BATCHES = 100
_TOTALS = "n long, whole_total decimal(38,0), fraction_total decimal(38,24), plain_total double, n_large long"


def _latest_totals(spark: SparkSession, table: str) -> DataFrame:
    """Each sensor's newest totals, from the newest snapshot and the updates after it."""
    schema = StructType.fromDDL(f"sensorid string, {_TOTALS}, batch_id long")
    snapshots = f"{table}_snapshots"
    newest = commits(spark, snapshots).agg(F.max("batch_id")).first()[0]
    updates = rows_after(spark, table, schema, -1 if newest is None else newest)
    if newest is not None:
        updates = updates.unionByName(batch_rows(spark, snapshots, schema, newest))
    names = [part.split()[0] for part in _TOTALS.split(", ")]
    latest = updates.groupBy("sensorid").agg(F.max_by(F.struct(*names), "batch_id").alias("s"))
    return latest.select("sensorid", "s.*")


class _AveragesBatch:
    """foreachBatch body for running averages: store the updated per-sensor totals, and at times all of them."""

    def __init__(self, table: str):
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        publish_batch(spark, batch, self.table, batch_id)
        if (batch_id + 1) % SNAPSHOT_BATCHES == 0:
            publish_batch(spark, _latest_totals(spark, self.table), f"{self.table}_snapshots", batch_id)


def start_running_averages(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep per-sensor count and exact total as checkpointed streaming state.

    Each micro-batch emits only the sensors it updated (update mode), so the
    work per batch follows the batch, not the number of sensors ever seen.
    """
    totals = sn.message_totals(sn.parse_with_decimal(messages))
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(_AveragesBatch(table))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def running_averages(spark: SparkSession, table: str) -> DataFrame:
    """The latest state of each sensor: count and mean rounded half up to 0.01."""
    return sn.averages_from_totals(_latest_totals(spark, table))
