"""Searches, similar titles, tag sets and sketches against plain evaluations."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from marquee.operators import tag_search as ts
from marquee.operators.similar_titles import similar_titles
from marquee.operators.tag_combinations import tag_combinations
from marquee.operators.timeline import rating_when_tagged
from marquee.plans import discovery
from marquee.schemas import MOVIES, RATING_LOG, TAG_LOG
from tests.conftest import data_dir, ts as at
from tests.oracle import duckdb_rows


def one_error_away(title, alphabet):
    out = {title[:i] + title[i + 1 :] for i in range(len(title))}
    out |= {title[:i] + c + title[j:] for i in range(len(title) + 1) for j in (i, i + 1) for c in alphabet if j <= len(title)}
    out |= {title[:i] + title[i + 1] + title[i] + title[i + 2 :] for i in range(len(title) - 1)}
    return out - {title}


def test_similar_titles_are_one_error_apart(spark):
    rng = random.Random(6)
    titles = ["".join(rng.choices("abé𝔸", k=rng.randint(0, 5))) for _ in range(400)] + ["Rocky II", "Rocky III", "Rokcy II", None]
    found = {(r.title_a, r.title_b): (r.n_a, r.n_b) for r in similar_titles(spark.createDataFrame([(t,) for t in titles], "title string")).collect()}
    known = {t for t in titles if t is not None}
    wanted = {(a, b): (titles.count(a), titles.count(b)) for a in known for b in one_error_away(a, "abé𝔸RockyI ") & known if a < b}
    assert found == wanted


@pytest.mark.parametrize("percent", [5, 15, 40])
def test_tag_sets_equal_a_count_of_all_sets(spark, percent):
    rng = random.Random(percent)
    movies = {m: {t for t in "abcdefg" if rng.random() < 0.3 + 0.3 * (t in "ab")} | {rng.choice(["", "x"])} for m in range(60)}
    rows = [(m, t) for m, carried in movies.items() for t in carried for _ in range(2)]
    found = {tuple(r.tags): (r.n_movies, round(r.lift, 9)) for r in tag_combinations(spark.createDataFrame(rows, "movieid long, tag string"), percent).collect()}
    counts = defaultdict(int)
    for carried in movies.values():
        for size in range(1, len(carried) + 1):
            for tags in combinations(sorted(carried), size):
                counts[tags] += 1
    wanted = {}
    for tags, n in counts.items():
        if len(tags) > 1 and 100 * n >= percent * 60:
            lift = n / 60
            for tag in tags:
                lift /= counts[tag,] / 60
            wanted[tags] = n, round(lift, 9)
    assert found == wanted and (wanted or percent == 40)


def test_combinations_of_the_test_tables_keep_their_subsets(spark):
    found = {tuple(r.tags): r.n_movies for r in discovery.tag_combinations(spark, data_dir("sf0.001"), 2).collect()}
    assert all(found[part] >= n for tags, n in found.items() if len(tags) > 2 for part in combinations(tags, len(tags) - 1))


def test_an_index_answers_further_searches(spark, tmp_path):
    rows = [(1, 1, "Time Travel"), (2, 1, "time"), (1, 2, "TRAVEL, slow"), (1, 3, "!"), (1, 4, "café"), (1, 99, "time")]
    tags = spark.createDataFrame([(u, m, t, at(5)) for u, m, t in rows], TAG_LOG)
    movies = spark.createDataFrame([(m, f"M{m}", [], 2000) for m in range(1, 6)], MOVIES)
    index = ts.TagIndex.under(str(tmp_path))
    ts.build_tag_index(movies, tags, index)
    search = lambda words: [tuple(r) for r in ts.search_tags(spark, index, words).collect()]
    assert [r[:2] for r in search("travel TIME")] == [(1, "M1"), (2, "M2")] and search("time travel time") == search("travel TIME")
    assert [r[0] for r in search("CAFÉ")] == [4] and search("unheard ?!") == []


def test_the_rating_held_at_each_tag(spark):
    log = [(1, 1, 3.0, 10, 1), (1, 1, 4.0, 10, 2), (1, 1, 4.0, 10, 2), (1, 1, 5.0, 30, 1), (1, 1, 9.0, 15, 3), (1, 1, 1.0, None, 9), (2, 1, 2.0, 5, 1)]
    ratings = spark.createDataFrame([(u, m, r, at(t), b) for u, m, r, t, b in log], RATING_LOG)
    tags = spark.createDataFrame([(1, 1, "a", at(t)) for t in (9, 10, 29, 30)] + [(3, 1, "a", at(9))], TAG_LOG)
    found = sorted((r.userid, r.time, r.rating, r.rated_at) for r in rating_when_tagged(ratings, tags).collect())
    assert found == [(1, at(9), None, None), (1, at(10), 4.0, at(10)), (1, at(29), 4.0, at(10)), (1, at(30), 5.0, at(30)), (3, at(9), None, None)]


def test_sketches_of_any_files_count_raters_once(spark, tmp_path):
    root = data_dir("sf0.001")
    discovery.audience_sketches(spark, root, out=str(tmp_path / "sketches"))
    for first, last in ((None, None), (2, None), (1, 2)):
        found = {r.movieid: r.n_raters for r in discovery.au.audience(spark.read.parquet(str(tmp_path / "sketches")), first, last).collect()}
        exact = duckdb_rows(root, f"SELECT movieid, count(DISTINCT userid) AS n FROM rating_log WHERE {discovery.VALID_RATING} AND load_batch BETWEEN {first or 0} AND {last or 99} GROUP BY movieid")
        exact = dict(zip(exact["movieid"], exact["n"]))
        assert found.keys() == exact.keys() and all(abs(found[m] - n) <= max(1, 0.06 * n) for m, n in exact.items())


def test_sessions_are_the_same_in_any_number_of_parts(spark):
    from marquee.operators.timeline import rating_sessions

    at = "timestamp'2020-01-01 23:50:00' + make_interval(0, 0, 0, 0, 0, {})"
    rows = spark.range(40).selectExpr("id % 4 AS userid", "id AS movieid", "3.0D AS rating", at.format("cast(id * 7 AS int)") + " AS time")
    found = [sorted(map(str, rating_sessions(rows, parts=parts).collect())) for parts in (1, 7)]
    assert found[0] == found[1] and len(found[0]) == 4
