"""Silences and windows of the message stream, and merges of its files, however the stream is split."""

import datetime as dt

import pytest

from marquee.plans import sensor_jobs
from marquee.schemas import SENSOR_MESSAGES
from marquee.sources import batches
from marquee.streaming import sensor_state, sensor_stream as ss
from tests.conftest import data_dir
from tests.oracle import assert_same

SENSORS = [f"00000000-0000-0000-0000-00000000000{i}" for i in range(3)]
START = dt.datetime(2026, 3, 1)

# (minute, sensor, temperature), made up for the tests; sensor None stands for an unreadable message.
MESSAGES = [
    (0, 0, "1"), (1, 1, "2"), (2, 2, "3"), (9, 0, "4"), (20, 0, "0.005"), (19.5, 0, "6"), (12, 1, "7"), (11, 1, "8"),
    (30, 0, "9"), (21, 1, "1"), (9, 0, "5"), (23, 1, "2"), (40, 0, "3"), (40.1, 0, "0.01"), (50, None, "0"), (45, 1, "1e1"),
]


@pytest.mark.parametrize("size", [2, 5, 16])
def test_silences_and_windows_do_not_depend_on_the_batches(spark, tmp_path, size):
    folder, base = str(tmp_path / "in"), str(tmp_path)
    for low in range(0, len(MESSAGES), size):
        rows = [(low + i, START + dt.timedelta(minutes=m), "?" if s is None else f"{SENSORS[s]}|{t}") for i, (m, s, t) in enumerate(MESSAGES[low : low + size])]
        spark.createDataFrame(rows, SENSOR_MESSAGES).coalesce(1).write.mode("append").parquet(folder)
        if size > 2 or low % 4 == 2:  # the streams restart after every file, or with two waiting
            stream = lambda: ss.read_messages(spark, folder, max_files_per_trigger=1)
            sensor_state.start_silence_watch(stream(), f"{base}/silences", f"{base}/state", available_now=True).awaitTermination()
            sensor_state.start_window_averages(stream(), f"{base}/windows", available_now=True).awaitTermination()

    def minute(time):
        return time and (time - START).total_seconds() / 60

    silences = [(SENSORS.index(r.sensorid), minute(r.last_received), minute(r.resumed)) for r in sensor_state.stored_silences(spark, f"{base}/silences").collect()]
    assert sorted(silences, key=str) == [(0, 9.0, 20.0), (1, 1.0, 12.0), (1, 23.0, 45.0), (2, 2.0, None)]
    windows = sensor_state.stored_windows(spark, f"{base}/windows").collect()
    found = sorted((SENSORS.index(r.sensorid), minute(r.window_start), r.n, r.avg_temperature) for r in windows)
    assert found == [(0, 0, 2, 2.5), (0, 10, 1, 6.0), (0, 20, 1, 0.01), (0, 30, 1, 9.0), (0, 40, 2, 1.51), (1, 0, 1, 2.0), (1, 10, 2, 7.5), (1, 20, 2, 1.5), (1, 40, 1, 10.0), (2, 0, 1, 3.0)]
    assert [r.seq for r in sensor_state.late_messages(spark, f"{base}/windows").collect()] == [10]


@pytest.mark.parametrize("job,sql", [(sensor_jobs.silent_sensors, sensor_jobs.SILENT_SENSORS_SQL), (sensor_jobs.sensor_windows, sensor_jobs.SENSOR_WINDOWS_SQL)])
def test_stream_results_equal_a_batch_over_all_messages(spark, job, sql):
    root = data_dir("sf0.001")
    assert assert_same(job(spark, root), root, sql) > 0


def test_merges_keep_every_row_and_count(spark, tmp_path, monkeypatch):
    table, schema = str(tmp_path / "table"), spark.range(1).schema.add("batch_id", "long")

    def add(numbers):
        for b in numbers:
            batches.publish_batch(spark, spark.range(10 * b, 10 * b + 2 + b % 2), table, b)

    def state():
        return sorted(map(tuple, batches.committed_rows(spark, table, schema).collect())), sorted((r.batch_id, r.n) for r in batches.commits(spark, table).collect())

    def files():
        return len(batches.committed_rows(spark, table, schema).inputFiles())

    assert not batches.merge_batches(spark, table, schema)
    add(range(5))
    before, many = state(), files()
    real = batches._write_record
    monkeypatch.setattr(batches, "_write_record", lambda *args, **fields: None)  # a crash just before the merge counts
    batches.merge_batches(spark, table, schema)
    assert state() == before and not batches.merges(spark, table)
    monkeypatch.setattr(batches, "_write_record", real)
    assert batches.merge_batches(spark, table, schema) and not batches.merge_batches(spark, table, schema)
    assert state() == before and files() < many
    assert not batches.publish_batch(spark, spark.range(1), table, 4)  # the stream repeats its last batch
    add(range(5, 12))
    before = state()
    assert before[1] == [(b, 2 + b % 2) for b in range(12)]
    assert batches.merge_batches(spark, table, schema) and state() == before
    assert [(m.first, m.last) for m in batches.merges(spark, table)] == [(0, 10)]
    replaced = {r.path for r in batches.merged_files(spark, table).collect()}
    assert len(replaced) == 2 * 11 + 1 and f"{table}/batch_id=10" in replaced and f"{table}/batch_id=11" not in replaced
