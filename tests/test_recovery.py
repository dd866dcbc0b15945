"""Exact means of any finite temperature, micro-batches after a crash, and unreadable input."""

from fractions import Fraction

import pytest

from marquee.operators import sensors as sn
from marquee.operators.catalog import normalize_movies
from marquee.sources import csv_files
from marquee.sources.ranking_file import read_ranking_file
from marquee.sources import batches

SENSOR = "00000000-0000-0000-0000-00000000000%d"


def test_means_of_long_and_extreme_values_are_exact(spark):
    payloads = [["20.334999"], ["0.00499999999999999999", "0.005"], ["-0.125"], ["1e33"], ["1e40", "1"], ["-7.5", "123456789012.25"], ["20.335"]]
    rows = [(i, f"{SENSOR % i}|{v}") for i, values in enumerate(payloads) for v in values]
    messages = spark.createDataFrame(rows, "seq long, value string")
    found = {r.sensorid: r.avg_temperature for r in sn.message_averages(sn.parse_with_decimal(messages)).collect()}
    stored = {r.sensorid: r.avg_temperature for r in sn.sensor_averages(sn.parse_messages(messages)).collect()}
    for i, values in enumerate(payloads):
        mean = sum(map(Fraction, values)) / len(values)
        want = float(Fraction((mean * 100 + Fraction(1, 2)).__floor__(), 100))
        assert found[SENSOR % i] == pytest.approx(want, rel=1e-15)
        if i != 1:  # twenty decimal places are more than a stored double keeps
            assert stored[SENSOR % i] == pytest.approx(want, rel=1e-15)


def test_a_number_too_large_for_a_double_is_rejected(spark):
    messages = spark.createDataFrame([(1, SENSOR % 1 + "|1e400")], "seq long, value string")
    assert [r.reason for r in sn.rejected_messages(messages).collect()] == ["bad_temperature"]


def test_a_batch_counts_once_wherever_a_crash_stopped_it(spark, tmp_path, monkeypatch):
    table, rows = str(tmp_path / "table"), spark.range(5).withColumnRenamed("id", "v")
    schema = rows.schema.add("batch_id", "long")
    real = batches.commit

    def crash(*args):
        raise RuntimeError("made-up crash before the record")

    monkeypatch.setattr(batches, "commit", crash)
    with pytest.raises(RuntimeError):
        batches.publish_batch(spark, rows, table, 0)
    assert batches.committed_rows(spark, table, schema).count() == 0
    (tmp_path / "table_commits" / "0").mkdir(parents=True)
    (tmp_path / "table_commits" / "0" / "batch-0.json").write_text('{"batch_id": 0, "att')  # a record cut short
    monkeypatch.setattr(batches, "commit", real)
    assert batches.publish_batch(spark, rows, table, 0)
    assert not batches.publish_batch(spark, rows, table, 0)
    assert sorted(r.v for r in batches.committed_rows(spark, table, schema).collect()) == list(range(5))
    assert [(r.batch_id, r.n) for r in batches.commits(spark, table).collect()] == [(0, 5)]


def test_unreadable_csv_records_are_set_aside(spark, tmp_path):
    path = tmp_path / "ratings.csv"
    path.write_text("userId,movieId,rating,timestamp\n1,2,3.5,100\nabc,2,4.0,100\n5,6,7.0,x\n")
    loaded = csv_files.load_ratings_csv(spark, str(path))
    assert [(r.userid, r.rating) for r in loaded.collect()] == [(1, 3.5)] and loaded.count() == 1
    rejected = csv_files.rejected_csv_records(spark, str(path), "ratings")
    assert sorted(r.record for r in rejected.collect()) == ["5,6,7.0,x", "abc,2,4.0,100"]


def test_a_carriage_return_inside_a_title_stays_in_its_line(spark, tmp_path):
    (tmp_path / "ranking.txt").write_bytes(b"(3,One\rTwo)\n(1,Other)\n")
    found = read_ranking_file(spark, str(tmp_path)).orderBy("rank").collect()
    assert [(r.rank, r.movieid, r.title) for r in found] == [(1, 3, "One\rTwo"), (2, 1, "Other")]


def test_strict_normalization_fails_without_a_year(spark):
    good, bad = ([(1, title, "Drama")] for title in ("A (1999)", "A"))
    assert normalize_movies(spark.createDataFrame(good, "movieid long, title string, genres string"), strict=True).first().year == 1999
    with pytest.raises(Exception, match="no release year"):
        normalize_movies(spark.createDataFrame(bad, "movieid long, title string, genres string"), strict=True).collect()
