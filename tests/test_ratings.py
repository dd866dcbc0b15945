"""Rating loads: validation, current-rating rule, merges and load reports."""

import pytest
from pyspark.sql import functions as F

from marquee.operators import ratings as rt
from marquee.schemas import RATING_LOG
from tests.conftest import ts


def log_of(spark, rows):
    return spark.createDataFrame([(u, m, r, ts(t), b) for u, m, r, t, b in rows], RATING_LOG)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_fixture_current_ratings(rating_log):
    current = {(r.userid, r.movieid): r.rating for r in rt.current_ratings(rating_log).collect()}
    assert len(current) == 7
    assert current[(1, 1)] == 4.5


def test_winner_rule(spark):
    log = log_of(
        spark,
        [
            (1, 1, 5.0, 9000, 1),  # newer time but older batch: loses
            (1, 1, 2.0, 100, 2),
            (2, 1, 3.0, None, 1),  # NULL time counts as earliest
            (2, 1, 1.0, 50, 1),
            (3, 1, 2.0, 70, 1),  # same time: highest rating wins
            (3, 1, 4.0, 70, 1),
            (4, 1, 3.5, 10, 1),  # identical rows merge
            (4, 1, 3.5, 10, 1),
            (5, 1, 4.25, 10, 3),  # invalid rating never wins
            (5, 1, 1.5, 5, 1),
        ],
    )
    current = {r.userid: (r.rating, r.time) for r in rt.current_ratings(log).collect()}
    assert current == {1: (2.0, ts(100)), 2: (1.0, ts(50)), 3: (4.0, ts(70)), 4: (3.5, ts(10)), 5: (1.5, ts(5))}


def test_rejects_partition_the_log(spark):
    log = log_of(
        spark,
        [(1, 1, None, 1, 1), (1, 2, float("nan"), 1, 1), (1, 3, 0.0, 1, 1), (1, 4, 4.25, 1, 2),
         (1, 5, 5.5, None, 2), (1, 6, -1.0, 1, 2), (1, 7, 0.5, 1, 1), (1, 7, 0.5, 1, 1)],
    )
    rejects = rt.rejected_ratings(log).collect()
    assert sorted((r.movieid, r.reason) for r in rejects) == [
        (1, "null"), (2, "nan"), (3, "out_of_range"), (4, "out_of_range"), (5, "out_of_range"), (6, "out_of_range")
    ]
    assert rt.valid_ratings(log).count() + len(rejects) == log.count()


def test_loading_file_by_file_equals_loading_at_once(spark):
    rows = [
        (1, 1, 3.0, 100, 1), (1, 2, 4.0, 100, 1), (2, 1, 2.0, 100, 1),
        (1, 1, 5.0, 50, 2), (3, 3, 1.0, None, 2), (3, 3, 1.5, None, 2),
        (1, 2, 0.0, 500, 3), (2, 1, 4.5, 90, 3), (2, 1, 4.0, 95, 3),
    ]
    log = log_of(spark, rows)
    at_once = as_set(rt.current_ratings(log))
    stored = rt.current_ratings(log.where(F.col("load_batch") == 1))
    for b in (2, 3):
        stored = spark.createDataFrame(rt.merge_rating_batch(stored, log.where(F.col("load_batch") == b)).collect(), stored.schema)
    assert as_set(stored) == at_once
    again = rt.merge_rating_batch(stored, log.where(F.col("load_batch") == 3))
    assert as_set(again) == at_once


def test_load_batch_report(spark):
    log = log_of(
        spark,
        [(1, 1, 3.0, 100, 1), (1, 2, 4.0, 100, 1), (1, 2, 4.0, 100, 1), (9, 9, None, 1, 1),
         (1, 1, 3.0, 50, 2), (2, 2, 2.0, 1, 2), (2, 2, 2.5, 2, 2), (5, 5, 7.0, 1, 2),
         (3, 3, 1.0, 1, 3)],
    )
    report = {r.load_batch: tuple(r)[1:] for r in rt.load_batch_report(log).collect()}
    assert report == {1: (4, 1, 2, 2, 0), 2: (4, 1, 2, 1, 1), 3: (1, 0, 1, 1, 0)}


def test_load_batch_report_batch_with_only_rejects(spark):
    log = log_of(spark, [(1, 1, 3.0, 1, 1), (1, 1, 9.0, 1, 2)])
    report = {r.load_batch: tuple(r)[1:] for r in rt.load_batch_report(log).collect()}
    assert report[2] == (1, 1, 0, 0, 0)


def test_rated_keys_match_current_ratings(rating_log):
    keys = {(r.userid, r.movieid) for r in rt.rated_keys(rating_log).collect()}
    assert keys == {(r.userid, r.movieid) for r in rt.current_ratings(rating_log).collect()}


def test_empty_log(spark):
    assert rt.current_ratings(log_of(spark, [])).count() == 0


def test_rating_change_by_batch(spark):
    log = log_of(
        spark,
        [(1, 1, 3.0, 100, 1), (1, 1, 4.0, 50, 2), (1, 1, 4.0, 60, 3), (2, 2, 2.0, 1, 1), (2, 2, 2.0, 1, 3),
         (3, 3, 1.0, 5, 2), (3, 3, 5.0, None, 3), (3, 3, 2.0, 7, 3)],
    )
    rows = {r.load_batch: tuple(r)[1:] for r in rt.rating_change_by_batch(log).collect()}
    assert rows[1] == (0, 0, None)
    assert rows[2] == (1, 1, 1.0)
    assert rows[3] == (3, 1, pytest.approx(1.0 / 3))
    report = {r.load_batch: r.n_replaced for r in rt.load_batch_report(log).collect()}
    assert report == {b: v[0] for b, v in rows.items()}


def test_key_reports_reduce_before_shuffling(spark, rating_log):
    change = rt.rating_change_by_batch(rating_log)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in change and "Partial" in change
    report = rt.load_batch_report(rating_log)._jdf.queryExecution().executedPlan().toString()
    first_shuffle = report.split("Exchange hashpartitioning(userid")[1]
    assert "HashAggregate(keys=[userid" in first_shuffle.split("Exchange")[0]
