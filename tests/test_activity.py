"""Joins, aggregates and rankings on the small fixture."""

import pytest

from marquee.operators import activity as act
from marquee.operators import catalog as cat
from marquee.operators.ratings import current_ratings, rated_keys
from marquee.operators.tags import rejected_tags, tag_rows
from marquee.schemas import TAG_LOG
from tests.conftest import ts


@pytest.fixture(scope="module")
def movies(movies_raw):
    return cat.normalize_movies(movies_raw)


@pytest.fixture(scope="module")
def ratings(rating_log):
    return current_ratings(rating_log)


@pytest.fixture(scope="module")
def rated(rating_log):
    return rated_keys(rating_log)


@pytest.fixture(scope="module")
def tags(tag_log):
    return tag_rows(tag_log)


def test_tag_rows_keep_occurrences_and_exact_text(spark, tag_log):
    extra = spark.createDataFrame(
        [(1, 1, "Oscar (Best Picture)", ts(1000)), (7, 1, None, ts(1)), (7, 1, "x", None), (7, 1, " x", ts(1))],
        TAG_LOG,
    )
    rows = tag_rows(tag_log.unionByName(extra))
    assert rows.count() == 7
    assert rejected_tags(extra).count() == 2


def test_joins(movies, ratings, tags):
    assert [r.title for r in act.titles_with_tag(movies, tags).collect()] == ["The Long Road"]
    movie = cat.movie_id_by_title(movies, "The Long Road")
    assert act.tags_of_movie(tags, movie.first().movieid).count() == 3
    untagged = act.movies_without_tags(movies, tags)
    assert sorted(r.movieid for r in untagged.collect()) == [3, 4, 6, 7]
    tagged_in_catalog = movies.join(tags.select("movieid").distinct(), "movieid", "left_semi").count()
    assert untagged.count() + tagged_in_catalog == movies.count()
    assert [(r.title, r.year) for r in act.movies_rated_by_user(movies, ratings, 3).collect()] == [("The Long Road", 1984)]


def test_aggregates(ratings, rated, tags):
    means = [(r.movieid, r.avg_rating) for r in act.movie_mean_ratings(ratings).collect()]
    assert means == [(3, 5.0), (1, 4.0), (99, 3.0), (2, 2.0)]
    per_user = act.ratings_per_user(rated).first()
    assert (per_user.n_ratings, per_user.n_users) == (7, 3)
    assert per_user.per_user == pytest.approx(7 / 3)
    assert act.tags_per_user(tags).first().per_user == 2.0
    mean = act.global_mean_rating(ratings).first()
    assert mean.avg_rating == pytest.approx(24 / 7)
    assert mean.avg_truncated == pytest.approx(22 / 7)
    assert act.active_user_count(rated, tags).first().n == 2


def test_user_activity_and_summary(movies, ratings, tags):
    users = {r.userid: tuple(r)[1:] for r in act.user_activity(ratings, tags).collect()}
    assert users[1] == (3, pytest.approx(13 / 3), 3, 1)
    assert users[4] == (0, None, 2, 2)
    summary = {r.movieid: r for r in act.movie_summary(movies, ratings, tags).collect()}
    assert len(summary) == 7
    assert (summary[1].n_ratings, summary[1].avg_rating, summary[1].n_tags) == (3, 4.0, 3)
    assert (summary[7].n_ratings, summary[7].avg_rating, summary[7].n_tags) == (0, None, 0)


def test_orphans(movies, rated, tags):
    assert [tuple(r) for r in act.orphan_references(movies, rated, tags).collect()] == [(99, 1, 1)]


def test_genre_means(movies, ratings):
    genres = {r.genre: tuple(r)[1:] for r in act.genre_mean_ratings(movies, ratings).collect()}
    assert genres["Drama"] == (3, 5, pytest.approx(16 / 5))
    assert genres["Action"] == (1, 0, None)
    assert "Docudrama" in genres and "(no genres listed)" in genres


def test_empty_inputs_give_null_ratios(spark):
    empty_ratings = spark.createDataFrame([], "userid long, movieid long, rating double, time timestamp")
    per_user = act.ratings_per_user(empty_ratings.select("userid", "movieid")).first()
    assert (per_user.n_ratings, per_user.n_users, per_user.per_user) == (0, 0, None)
    mean = act.global_mean_rating(empty_ratings).first()
    assert (mean.avg_rating, mean.avg_truncated) == (None, None)
    empty_movies = spark.createDataFrame([], "movieid long, title string, genres array<string>, year int")
    share = cat.period_share(empty_movies).first()
    assert (share.n_period, share.n_all, share.share) == (0, 0, None)
    assert cat.year_shares(empty_movies).count() == 0


def test_user_genre_profile(movies, ratings):
    rows = {(r.userid, r.genre): (r.n_ratings, r.avg_rating) for r in act.user_genre_profile(movies, ratings, 1).collect()}
    assert rows[(1, "Drama")] == (2, 4.0)
    assert rows[(1, "Crime")] == (1, 4.5)
    assert rows[(1, "Docudrama")] == (1, 5.0)
    assert (3, "Drama") in rows and all(u != 3 or g in ("Drama", "Crime") for u, g in rows)
    assert set(act.user_genre_profile(movies, ratings, 2).select("userid", "genre").collect()) == {(1, "Drama"), (2, "Drama")}


def test_liked_together_counts_unknown_users_as_likes_only(spark, movies):
    pairs = [(1, 1), (1, 2), (1, 99), (2, 1), (2, 2), (2, 3), (3, 2), (4, 99), (5, None), (None, 1), (None, 2), (None, 4)]
    ratings = spark.createDataFrame([(u, m, 4.0) for u, m in pairs] + [(3, 1, 2.5), (6, 5, 1.0)], "userid long, movieid long, rating double")
    found = [(r.movieid, r.n_both, r.n_likes, r.lift) for r in act.liked_together(movies, ratings, 1).collect()]
    assert found == [(2, 2, 4, pytest.approx((2 / 2) / (4 / 5))), (3, 1, 1, pytest.approx((1 / 2) / (1 / 5)))]
    assert [r.movieid for r in act.liked_together(movies, ratings, 99).collect()] == [1, 2]  # not in the catalog itself
    assert act.liked_together(movies, ratings, 5).count() == act.liked_together(movies, ratings.limit(0), 1).count() == 0
