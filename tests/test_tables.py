"""Table I/O: CSV loads, clustered keyed tables, upserts, ranking files."""

import pytest

from marquee.operators.catalog import normalize_movies
from marquee.operators.ratings import current_ratings
from marquee.schemas import RATINGS, RATINGS_KEY
from marquee.sources import csv_files, ranking_file, store, tables


def test_csv_load_matches_the_raw_tables(spark, tmp_path):
    (tmp_path / "movies.csv").write_text(
        'movieId,title,genres\n1,The Long Road (1984),Drama|Crime\n2,"Harbor, The (1989)",Drama|Drama\n'
        '6,"Say ""When"", Sam (1984)",(no genres listed)\n'
    )
    (tmp_path / "ratings.csv").write_text("userId,movieId,rating,timestamp\n1,1,2.0,1000\n1,1,4.5,2000\n")
    (tmp_path / "tags.csv").write_text('userId,movieId,tag,timestamp\n1,1,"slow, long",1002\n')
    movies = {r.movieid: r for r in normalize_movies(csv_files.load_movies_csv(spark, str(tmp_path / "movies.csv"))).collect()}
    assert movies[2].title == "Harbor, The" and movies[6].title == 'Say "When", Sam'
    log = csv_files.load_ratings_csv(spark, str(tmp_path / "ratings.csv"), load_batch=1)
    assert [(r.rating, r.time.year) for r in current_ratings(log).collect()] == [(4.5, 1970)]
    tag = csv_files.load_tags_csv(spark, str(tmp_path / "tags.csv")).first()
    assert tag.tag == "slow, long"


def test_clustered_table_lookup_is_pushed_down(spark, tmp_path, rating_log):
    path = str(tmp_path / "ratings_by_movie")
    store.write_clustered(current_ratings(rating_log).select("movieid", "userid", "rating", "time"), path, ["movieid", "userid"])
    stored = tables.scan_table(spark, path, RATINGS)
    found = tables.lookup_by_key(stored, "movieid", 1, ["userid", "rating"])
    assert sorted(r.userid for r in found.collect()) == [1, 2, 3]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(movieid), EqualTo(movieid,1)]" in plan
    assert "ReadSchema: struct<userid:bigint,movieid:bigint,rating:double>" in plan


def test_upsert_replaces_and_is_idempotent(spark, rating_log):
    stored = current_ratings(rating_log)
    incoming = spark.createDataFrame([(1, 1, 1.0, None), (7, 7, 2.0, None)], RATINGS)
    once = store.upsert(stored, incoming, RATINGS_KEY)
    twice = store.upsert(spark.createDataFrame(once.collect(), once.schema), incoming, RATINGS_KEY)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    current = {(r.userid, r.movieid): r.rating for r in once.collect()}
    assert current[(1, 1)] == 1.0 and current[(7, 7)] == 2.0 and len(current) == 8


def test_write_version_never_overwrites(spark, tmp_path, rating_log):
    path = str(tmp_path / "v1")
    store.write_version(spark, current_ratings(rating_log), path, RATINGS_KEY)
    with pytest.raises(Exception):
        store.write_version(spark, current_ratings(rating_log), path, RATINGS_KEY)


def test_ranking_file_read_keeps_order_across_splits(spark, tmp_path):
    # A file large enough to be read as several splits.
    path = tmp_path / "big"
    path.mkdir()
    (path / "part-00000.txt").write_text("".join(f"({i},Title {i}, with comma)\n" for i in range(1, 60001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        back = ranking_file.read_ranking_file(spark, str(path))
        assert back.where("rank != movieid").count() == 0
        assert back.count() == 60000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_clustered_write_with_a_chosen_number_of_files(spark, tmp_path, rating_log):
    path = tmp_path / "three"
    store.write_clustered(current_ratings(rating_log), str(path), ["userid", "movieid"], num_files=3)
    parts = [p for p in path.iterdir() if p.name.startswith("part-")]
    assert 1 <= len(parts) <= 3
    assert spark.read.parquet(str(path)).count() == 7


def test_ranking_file_rank_is_the_line_number(spark, tmp_path):
    path = tmp_path / "gappy"
    path.mkdir()
    (path / "part-00000.txt").write_text("(7,First)\n\n(3,Third, with comma)\n")
    back = [tuple(r) for r in ranking_file.read_ranking_file(spark, str(path)).orderBy("rank").collect()]
    assert back == [(1, 7, "First"), (3, 3, "Third, with comma")]
