"""End-to-end load jobs over the test tables: reruns, merges, first batches."""

from pyspark.sql import functions as F

from marquee.plans import catalog_jobs, inputs, rating_jobs
from marquee.sources.tables import read_raw
from tests.conftest import data_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_reloading_on_a_stored_version_changes_nothing(spark, tmp_path):
    root = data_dir("sf0.001")
    first = rating_jobs.load_ratings(spark, root, out=str(tmp_path / "v1"))
    second = rating_jobs.load_ratings(spark, root, stored=str(tmp_path / "v1"), out=str(tmp_path / "v2"))
    assert rows(first) == rows(second) == rows(inputs.ratings(spark, root))
    movies1 = catalog_jobs.load_movie_catalog(spark, root, out=str(tmp_path / "m1"))
    movies2 = catalog_jobs.load_movie_catalog(spark, root, stored=str(tmp_path / "m1"), out=str(tmp_path / "m2"))
    assert movies1.count() == movies2.count() == read_raw(spark, root, "movies_raw").count()


def test_merging_each_batch_in_turn(spark, tmp_path):
    root = data_dir("sf0.001")
    log = read_raw(spark, root, "rating_log")
    batches = sorted(r[0] for r in log.select("load_batch").distinct().collect())
    stored = None
    for b in batches[:4]:
        out = str(tmp_path / f"b{b}")
        merged = rating_jobs.merge_rating_batch(spark, root, b=b, stored=stored, out=out)
        stored = out
    from marquee.operators.ratings import current_ratings

    expected = current_ratings(log.where(F.col("load_batch") <= batches[3]))
    assert rows(merged) == rows(expected)
    first_only = rating_jobs.merge_rating_batch(spark, root, b=batches[0], out=str(tmp_path / "first"))
    assert rows(first_only) == rows(current_ratings(log.where(F.col("load_batch") == batches[0])))


def test_sample_popular_movies_laws(spark):
    from marquee.plans import analytics

    root = data_dir("sf0.01")
    pool = {r.movieid for r in analytics.most_rated_movies(spark, root, k=50).collect()}
    first = sorted(map(tuple, analytics.sample_popular_movies(spark, root).collect()))
    again = sorted(map(tuple, analytics.sample_popular_movies(spark, root).collect()))
    other = sorted(map(tuple, analytics.sample_popular_movies(spark, root, seed=7).collect()))
    assert first == again and len(first) == 10 and len({m for m, _ in first}) == 10
    assert {m for m, _ in first} <= pool and {m for m, _ in other} <= pool
    assert first != other


def test_ingest_stream_laws_on_the_message_table(spark, tmp_path):
    from marquee.plans import sensor_jobs

    root = data_dir("sf0.001")
    stored = sensor_jobs.ingest_sensor_stream(spark, root, out=str(tmp_path / "s"))
    valid = sensor_jobs.parse_sensor_messages(spark, root)
    assert rows(stored.select("seq", "sensorid", "temperature")) == rows(valid)
    assert stored.select("reading_id").distinct().count() == stored.count()
    received = read_raw(spark, root, "sensor_messages").select("seq", "received")
    assert stored.join(received, "seq").where(F.col("time") < F.col("received")).count() == 0
    counts = sensor_jobs.sensor_batch_counts(spark, root, out=str(tmp_path / "s2"))
    assert counts.agg(F.sum("n")).first()[0] == valid.count()
    assert counts.where("n <= 0").count() == 0
