"""Physical plans: pushdown, pruning, top-k, and no Python in the hot path."""

import re

import pytest

from marquee.plans import analytics, catalog_jobs, rating_jobs, sensor_jobs
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def test_user_lookup_pushes_the_key_into_the_scan(spark, root):
    text = plan(rating_jobs.ratings_of_user(spark, root, 7))
    assert "EqualTo(userid,7)" in text


def test_counting_reads_only_needed_columns(spark, root):
    text = plan(analytics.top_raters(spark, root))
    assert "ReadSchema: struct<userid:bigint,movieid:bigint,rating:double>" in text
    assert "TakeOrderedAndProject" in text
    assert "TakeOrderedAndProject" in plan(analytics.best_rated_movies(spark, root, k=10))


def test_catalog_counts_read_only_titles_and_years(spark, root):
    assert "ReadSchema: struct<title:string>" in plan(catalog_jobs.movies_in_year(spark, root))


def test_no_python_udfs_in_relational_jobs(spark, root):
    jobs = [
        analytics.best_rated_movies, analytics.user_activity, analytics.genre_mean_ratings,
        analytics.top_movie_per_year, rating_jobs.load_batch_report, sensor_jobs.parse_sensor_messages,
        sensor_jobs.sensor_averages, catalog_jobs.shared_titles,
    ]
    for job in jobs:
        text = plan(job(spark, root))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_per_movie_aggregation_precedes_the_catalog_join(spark, root):
    text = plan(analytics.most_rated_movies(spark, root))
    assert text.count("HashAggregate") >= 2
    assert "partial_count" in text


def test_per_year_leaders_use_hash_aggregates_only(spark, root):
    df = analytics.top_movie_per_year(spark, root)
    df.collect()
    text = plan(df)
    assert "SortAggregate" not in text and "Window [" not in text
    assert "ReusedExchange" in text


def test_existence_questions_skip_the_tag_dedupe(spark, root):
    text = plan(analytics.active_user_count(spark, root))
    assert "hashpartitioning(userid" in text
    assert re.search(r"hashpartitioning\([^)]*tag#", text) is None


def test_liked_together_keeps_its_counts_instead_of_reading_the_ratings_again(spark, root):
    found = analytics.liked_together(spark, root)
    assert found.count() > 0 and "FileScan parquet [userid" not in plan(found)
