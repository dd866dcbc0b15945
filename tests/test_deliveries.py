"""CSV deliveries, merges and lookups on stored tables, and state that streams carry from batch to batch."""

import datetime as dt

import pytest

from marquee.apps import load_csv, run
from marquee.operators.ratings import current_ratings, kept_ratings, rating_history
from marquee.operators.tags import unify_spellings
from marquee.plans import analytics, csv_load, rating_jobs
from marquee.plans.warehouse import build_warehouse
from marquee.schemas import RATING_LOG, RATINGS, SENSOR_MESSAGES, TAG_LOG
from marquee.sources import batches
from marquee.sources.tables import read_raw
from marquee.streaming import sensor_state, sensor_stream as ss
from tests.conftest import data_dir, ts

SENSORS = [f"00000000-0000-0000-0000-00000000000{i}" for i in range(3)]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_csv_application_keeps_texts_and_a_rerun_adds_nothing(spark, tmp_path):
    # Made-up records: a line break, quotes, outer blanks, an empty text, a NULL and a broken user id.
    (tmp_path / "movies.csv").write_text('movieid,title,genres\n1,"Two\nlines ""q"" (1999)",""\n2,"  A, \\b (2000) ",\n')
    (tmp_path / "tags.csv").write_text("userid,movieid,tag,time\n5,1,good,100\nx5,1,bad,100\n")
    (tmp_path / "r1.csv").write_text("userid,movieid,rating,time\n5,1,4.5,100\n")
    (tmp_path / "r2.csv").write_text("userid,movieid,rating,time\n5,1,NaN,\n")
    files = [f"{tmp_path}/{name}" for name in ("movies.csv", "tags.csv", "r1.csv", "r2.csv")]
    args = ["--movies", files[0], "--tags", files[1], "--ratings", files[2], "--ratings", files[3], "--out", f"{tmp_path}/out", "--strict"]
    for _ in range(2):
        load_csv.main(args)
        movies = read_raw(spark, f"{tmp_path}/out", "movies_raw").orderBy("movieid").collect()
        assert [tuple(r) for r in movies] == [(1, 'Two\nlines "q" (1999)', ""), (2, "  A, \\b (2000) ", None)]
        log = read_raw(spark, f"{tmp_path}/out", "rating_log").orderBy("load_batch").collect()
        assert [(str(r.rating), r.load_batch, r.time is None) for r in log] == [("4.5", 1, False), ("nan", 2, True)]
        assert [r.tag for r in read_raw(spark, f"{tmp_path}/out", "tag_log").collect()] == ["good"]
        rejects = csv_load.rejected_records(spark, f"{tmp_path}/out").collect()
        assert [(r.file, r.record) for r in rejects] == [("tags", "x5,1,bad,100")]


def test_a_later_load_adds_its_new_files_and_finishes_a_broken_one(spark, tmp_path, monkeypatch):
    # Made-up records: a broken id between quotes, a field too many, a field too few.
    (tmp_path / "movies.csv").write_text('movieid,title,genres\n1,A (1999),Drama\n"x2","B, ""b""\n(2000)",Drama\n')
    (tmp_path / "tags.csv").write_text("userid,movieid,tag,time\n5,1,good,100\n5,1,bad,100,7\n")
    for batch in (1, 2, 3):
        (tmp_path / f"r{batch}.csv").write_text(f'userid,movieid,rating,time\n{batch},1,4.5,100\n"x5","25",4.0,1\n5,1,3.0\n')

    def load(*numbers):
        found = csv_load.load_csv_files(spark, f"{tmp_path}/movies.csv", f"{tmp_path}/tags.csv", {b: f"{tmp_path}/r{b}.csv" for b in numbers}, f"{tmp_path}/out")
        return sorted((r.file, r.userid or 0, r.load_batch or 0) for r in found.collect())

    known = [("movies", 0, 0), ("ratings", 1, 1), ("tags", 5, 0)]
    assert load(1) == known == load(1)
    real = batches.commit
    monkeypatch.setattr(batches, "commit", lambda *args: 1 / 0)  # a crash before the new file counts
    with pytest.raises(ZeroDivisionError):
        load(1, 2)
    monkeypatch.setattr(batches, "commit", real)
    assert load(1, 2, 3) == sorted([*known, ("ratings", 2, 2), ("ratings", 3, 3)]) == load(3)
    rejects = csv_load.rejected_records(spark, f"{tmp_path}/out").collect()
    wanted = [("movies", None, '"x2","B, ""b""\n(2000)",Drama'), ("tags", None, "5,1,bad,100,7")] + [("ratings", b, text) for b in (1, 2, 3) for text in ('"x5","25",4.0,1', "5,1,3.0")]
    assert sorted(map(tuple, rejects), key=str) == sorted(wanted, key=str)


def test_jobs_read_stored_tables_without_deduplicating(spark, tmp_path):
    root, out = data_dir("sf0.001"), str(tmp_path / "tables")
    stored = build_warehouse(spark, root, out, num_files=2)
    busiest = analytics.top_raters(spark, root).first().userid
    for job, args in (
        (rating_jobs.ratings_of_user, (busiest,)),
        (rating_jobs.ratings_of_movie, ()),
        (rating_jobs.tags_of_movie, ()),
        (analytics.user_activity, ()),
        (analytics.movies_without_tags, ()),
    ):
        found = job(spark, stored, *args)
        assert sorted(map(str, found.collect())) == sorted(map(str, job(spark, root, *args).collect()))
    lookup = rating_jobs.ratings_of_user(spark, stored, busiest)
    assert lookup.count() > 0 and f"EqualTo(userid,{busiest})" in plan(lookup) and "Window" not in plan(lookup)
    run.main(["most_rated_movies", "--warehouse", out, "--out", str(tmp_path / "most")])
    assert spark.read.parquet(str(tmp_path / "most")).count() > 0


def test_a_small_batch_merges_without_a_shuffle_of_the_stored_rows(spark, tmp_path, rating_log):
    current_ratings(rating_log).write.parquet(str(tmp_path / "stored"))
    spark.createDataFrame([(1, 1, 1.0, None)], RATINGS).write.parquet(str(tmp_path / "new"))
    stored, new = (spark.read.schema(RATINGS).parquet(str(tmp_path / name)) for name in ("stored", "new"))
    kept = kept_ratings(stored, new)
    assert kept.count() == stored.count() - 1 and "Exchange hashpartitioning" not in plan(kept)


def test_history_gives_the_ratings_after_every_batch(spark):
    rows = [(1, 1, 3.0, 5, 1), (1, 1, 3.0, 5, 2), (1, 1, 4.0, 1, 3), (1, 1, 3.0, 5, 4), (1, 1, 9.0, 5, 5), (2, 1, 2.0, None, 1), (2, 1, 2.0, None, 4)]
    log = spark.createDataFrame([(u, m, r, ts(t), b) for u, m, r, t, b in rows], RATING_LOG)
    history = rating_history(log)
    assert sorted((r.userid, r.from_batch, r.to_batch or 0) for r in history.collect()) == [(1, 1, 3), (1, 3, 4), (1, 4, 0), (2, 1, 0)]
    for b in range(6):
        then = history.where(f"from_batch <= {b} and (to_batch is null or to_batch > {b})").drop("from_batch", "to_batch")
        assert sorted(map(str, then.collect())) == sorted(map(str, current_ratings(log.where(f"load_batch <= {b}")).collect()))


def test_spellings_of_one_tag_agree_on_the_most_used(spark):
    tags = ["Café  noir", "café noir", "café noir", " CAFÉ NOIR\t", "cafe noir", "", " "]
    rows = [(i, 1, tag, dt.datetime(2020, 1, 1)) for i, tag in enumerate(tags)]
    found = {r.userid: r.clean_tag for r in unify_spellings(spark.createDataFrame(rows, TAG_LOG)).collect()}
    assert found == {**dict.fromkeys(range(4), "café noir"), 4: "cafe noir", 5: "", 6: ""}


def message_files(spark, folder, values, size):
    """Deliver (sensor, temperature) payloads as files of ``size`` messages, in order."""
    for low in range(0, len(values), size):
        rows = [(low + i, None, f"{SENSORS[s]}|{t}") for i, (s, t) in enumerate(values[low : low + size])]
        spark.createDataFrame(rows, SENSOR_MESSAGES).coalesce(1).write.mode("append").parquet(folder)
        yield low


@pytest.mark.parametrize("size", [3, 12])
def test_jumps_and_averages_do_not_depend_on_the_batches(spark, tmp_path, monkeypatch, size):
    monkeypatch.setattr(ss, "SNAPSHOT_BATCHES", 2)
    values = [(0, 20), (1, 5), (0, 25), (0, "bad"), (1, 6), (2, 1), (0, 20.5), (1, 6), (0, 20), (2, 9), (1, 0), (0, 20)]
    folder, base = str(tmp_path / "in"), str(tmp_path)
    for _ in message_files(spark, folder, values, size):  # the streams restart after every file
        for start, name in ((sensor_state.start_jump_watch, "jumps"), (ss.start_running_averages, "averages")):
            start(ss.read_messages(spark, folder), f"{base}/{name}", f"{base}/{name}-state", available_now=True).awaitTermination()
    found = sorted((r.seq, r.previous, r.jump) for r in sensor_state.stored_jumps(spark, f"{base}/jumps").collect())
    assert found == [(2, 20.0, 5.0), (6, 25.0, -4.5), (9, 1.0, 8.0), (10, 6.0, -6.0)]
    means = {r.sensorid: (r.n, r.avg_temperature) for r in ss.running_averages(spark, f"{base}/averages").collect()}
    assert means == {SENSORS[0]: (5, 21.1), SENSORS[1]: (4, 4.25), SENSORS[2]: (2, 5.0)}
