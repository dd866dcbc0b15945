"""The command-line applications run in-process against the small tables."""

import os

from marquee.apps import export_most_rated, run, sensor_averages
from tests.conftest import data_dir


def test_run_writes_a_job_result(spark, tmp_path):
    out = str(tmp_path / "best")
    run.main(["best_rated_movies", "--tables", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).columns == ["movieid", "title", "avg_rating", "n", "rating_label"]


def test_export_writes_one_text_file(tmp_path):
    out = tmp_path / "ranking"
    export_most_rated.main(["--tables", data_dir("sf0.001"), "--out", str(out)])
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1


def test_sensor_averages_app(spark, tmp_path):
    out = str(tmp_path / "avg")
    sensor_averages.main(["--tables", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_ingest_app_processes_a_message_table_and_stops(spark, tmp_path, capsys):
    from marquee.apps import ingest_sensor_stream, merge_readings
    from marquee.streaming import sensor_stream as ss

    table = os.path.join(data_dir("sf0.001"), "sensor_messages.parquet")
    out = str(tmp_path / "sensors")
    ingest_sensor_stream.main(["--tables", table, "--out", out, "--available-now"])
    stored = ss.stored_readings(spark, ss.SensorTables.under(out))
    assert stored.count() > 0 and stored.select("reading_id").distinct().count() == stored.count()
    merge_readings.main(["--out", out, "--replaced", str(tmp_path / "replaced")])
    assert capsys.readouterr().out == "nothing to merge\n"  # the newest micro-batch is never merged
    assert spark.read.parquet(str(tmp_path / "replaced")).count() == 0


def test_run_prints_stored_table_paths(capsys, tmp_path):
    run.main(["build_warehouse", "--tables", data_dir("sf0.001")])
    assert "ratings_by_movie=" in capsys.readouterr().out
