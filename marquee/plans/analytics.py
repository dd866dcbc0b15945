"""Analytics jobs: joins, per-user and per-movie aggregates, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import activity as act
from marquee.operators import catalog as cat
from marquee.operators import rankings as rk
from marquee.plans import inputs
from marquee.plans.oracle_views import MOVIES_CTE, RATINGS_CTE, TAGS_CTE, VALID_RATING, with_ctes
from marquee.session import ensure_checkpoint_dir, work_dir
from marquee.operators.tags import tag_rows
from marquee.sources import ranking_file
from marquee.sources.tables import read_raw

_MR = with_ctes(MOVIES_CTE, RATINGS_CTE)
_MT = with_ctes(MOVIES_CTE, TAGS_CTE)
_R = with_ctes(RATINGS_CTE)
_T = with_ctes(TAGS_CTE)
_RT = with_ctes(RATINGS_CTE, TAGS_CTE)
_MRT = with_ctes(MOVIES_CTE, RATINGS_CTE, TAGS_CTE)

# Distinct rated keys: enough for every counting question.
_RATED_CTE = f"rated AS (SELECT DISTINCT userid, movieid FROM rating_log WHERE {VALID_RATING})"


def titles_with_tag(spark: SparkSession, root: str, tag: str = "Oscar (Best Picture)") -> DataFrame:
    """Distinct titles of catalog movies carrying the exact tag."""
    return act.titles_with_tag(inputs.movies(spark, root), inputs.tag_occurrences(spark, root), tag)


TITLES_WITH_TAG_SQL = _MT + """SELECT DISTINCT title FROM movies
WHERE title IS NOT NULL AND movieid IN (SELECT movieid FROM tags WHERE tag = 'Oscar (Best Picture)')"""


def tags_for_title(spark: SparkSession, root: str, title: str) -> DataFrame:
    """Every tag row of the lowest-id movie with exactly this normalized title.

    The tag log is narrowed to that one movie (a broadcast of at most one id)
    before its rows are deduplicated, which is equivalent since the movie id
    is part of the tag-row key.
    """
    movie = cat.movie_id_by_title(inputs.movies(spark, root), title)
    of_movie = read_raw(spark, root, "tag_log").join(F.broadcast(movie), "movieid", "left_semi")
    return tag_rows(of_movie).select("tag")


def movies_without_tags(spark: SparkSession, root: str) -> DataFrame:
    """Catalog movies nobody has tagged."""
    return act.movies_without_tags(inputs.movies(spark, root), inputs.tag_occurrences(spark, root))


MOVIES_WITHOUT_TAGS_SQL = _MT + "SELECT movieid, title FROM movies WHERE movieid NOT IN (SELECT movieid FROM tags)"


def movies_rated_by_user(spark: SparkSession, root: str, userid: int = 65157) -> DataFrame:
    """Titles and years of the catalog movies a user has rated."""
    return act.movies_rated_by_user(inputs.movies(spark, root), inputs.ratings(spark, root), userid)


MOVIES_RATED_BY_USER_SQL = _MR + """SELECT r.movieid, m.title, m.year FROM ratings r JOIN movies m USING (movieid)
WHERE r.userid = 65157"""


def movie_mean_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating and count of every rated movie id, highest mean first."""
    return act.movie_mean_ratings(inputs.ratings(spark, root))


MOVIE_MEAN_RATINGS_SQL = _R + """SELECT movieid, avg(rating) AS avg_rating, count(*) AS n FROM ratings
GROUP BY movieid ORDER BY avg_rating DESC, movieid"""


def ratings_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Current ratings, rating users, ratings per rating user."""
    return act.ratings_per_user(inputs.rated(spark, root))


RATINGS_PER_USER_SQL = with_ctes(_RATED_CTE) + """SELECT n_ratings, n_users,
       CASE WHEN n_users > 0 THEN n_ratings / n_users END AS per_user
FROM (SELECT count(*) AS n_ratings, count(DISTINCT userid) AS n_users FROM rated) AS c"""


def tags_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Tag rows, tagging users, tag rows per tagging user."""
    return act.tags_per_user(inputs.tags(spark, root))


TAGS_PER_USER_SQL = _T + """SELECT n_tags, n_users, CASE WHEN n_users > 0 THEN n_tags / n_users END AS per_user
FROM (SELECT count(*) AS n_tags, count(DISTINCT userid) AS n_users FROM tags) AS c"""


def tag_trend(spark: SparkSession, root: str) -> DataFrame:
    """Tag rows, taggers and tagged movies per UTC year in which the tags were given."""
    return act.tag_trend(inputs.tags(spark, root))


TAG_TREND_SQL = _T + """SELECT CAST(year(timezone('UTC', "time")) AS INTEGER) AS year, count(*) AS n_tags,
       count(DISTINCT userid) AS n_users, count(DISTINCT movieid) AS n_movies
FROM tags GROUP BY 1"""


def global_mean_rating(spark: SparkSession, root: str) -> DataFrame:
    """Mean of all current ratings, and of the ratings truncated to whole stars."""
    return act.global_mean_rating(inputs.ratings(spark, root))


GLOBAL_MEAN_RATING_SQL = _R + "SELECT avg(rating) AS avg_rating, avg(trunc(rating)) AS avg_truncated FROM ratings"


def active_user_count(spark: SparkSession, root: str) -> DataFrame:
    """Users who have both rated and tagged."""
    return act.active_user_count(inputs.raters(spark, root), inputs.tag_occurrences(spark, root))


ACTIVE_USER_COUNT_SQL = with_ctes(_RATED_CTE, TAGS_CTE) + """SELECT count(*) AS n FROM (
  SELECT userid FROM rated INTERSECT SELECT userid FROM tags) AS both_sides"""


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """One row per user: rating count and mean, tag rows and tagged movies."""
    return act.user_activity(inputs.ratings(spark, root), inputs.tags(spark, root))


USER_ACTIVITY_SQL = _RT + """, r AS (SELECT userid, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ratings GROUP BY userid),
t AS (SELECT userid, count(*) AS n_tags, count(DISTINCT movieid) AS n_tagged_movies FROM tags GROUP BY userid)
SELECT userid, coalesce(n_ratings, 0) AS n_ratings, avg_rating, coalesce(n_tags, 0) AS n_tags,
       coalesce(n_tagged_movies, 0) AS n_tagged_movies
FROM r FULL OUTER JOIN t USING (userid)"""


def movie_summary(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per catalog movie with its rating and tag figures."""
    return act.movie_summary(inputs.movies(spark, root), inputs.ratings(spark, root), inputs.tags(spark, root))


MOVIE_SUMMARY_SQL = _MRT + """, r AS (SELECT movieid, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ratings GROUP BY movieid),
t AS (SELECT movieid, count(*) AS n_tags FROM tags GROUP BY movieid)
SELECT m.movieid, m.title, m.year, m.genres, coalesce(r.n_ratings, 0) AS n_ratings, r.avg_rating,
       coalesce(t.n_tags, 0) AS n_tags
FROM movies m LEFT JOIN r USING (movieid) LEFT JOIN t USING (movieid)"""


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Movie ids that ratings or tags use but the catalog lacks, with row counts."""
    return act.orphan_references(inputs.movies(spark, root), inputs.rated(spark, root), inputs.tags(spark, root))


ORPHAN_REFERENCES_SQL = with_ctes(_RATED_CTE, TAGS_CTE) + """, r AS (SELECT movieid, count(*) AS n_ratings FROM rated GROUP BY movieid),
t AS (SELECT movieid, count(*) AS n_tags FROM tags GROUP BY movieid)
SELECT movieid, coalesce(n_ratings, 0) AS n_ratings, coalesce(n_tags, 0) AS n_tags
FROM r FULL OUTER JOIN t USING (movieid) WHERE movieid NOT IN (SELECT movieid FROM movies_raw)"""


def top_taggers(spark: SparkSession, root: str, k: int | None = 1) -> DataFrame:
    """The users with the most tag rows."""
    return rk.top_taggers(inputs.tags(spark, root), k)


TOP_TAGGERS_SQL = _T + "SELECT userid, count(*) AS n FROM tags GROUP BY userid ORDER BY n DESC, userid LIMIT 1"


def top_raters(spark: SparkSession, root: str, k: int | None = 1) -> DataFrame:
    """The users with the most current ratings."""
    return rk.top_raters(inputs.rated(spark, root), k)


TOP_RATERS_SQL = with_ctes(_RATED_CTE) + "SELECT userid, count(*) AS n FROM rated GROUP BY userid ORDER BY n DESC, userid LIMIT 1"

_RATED_MOVIES = """, stats AS (
  SELECT movieid, avg(rating) AS avg_rating, count(*) AS n, CAST(sum(rating * 2) AS BIGINT) AS s2
  FROM ratings GROUP BY movieid HAVING count(*) >= 50
), labelled AS (
  SELECT s.movieid, m.title, s.avg_rating, s.n,
         printf('%d.%02d', ((100 * s2 + n) // (2 * n)) // 100, ((100 * s2 + n) // (2 * n)) % 100) AS rating_label,
         m.genres, m.year
  FROM stats s JOIN movies m USING (movieid)
)
"""


def best_rated_movies(spark: SparkSession, root: str, min_votes: int = 50, k: int | None = None) -> DataFrame:
    """Catalog movies with at least ``min_votes`` ratings by mean rating, best first."""
    return rk.best_rated_movies(inputs.movies(spark, root), inputs.ratings(spark, root), min_votes, k)


BEST_RATED_MOVIES_SQL = _MR + _RATED_MOVIES + (
    "SELECT movieid, title, avg_rating, n, rating_label FROM labelled ORDER BY avg_rating DESC, movieid"
)


def worst_rated_movies(spark: SparkSession, root: str, min_votes: int = 50, k: int | None = None) -> DataFrame:
    """Catalog movies with at least ``min_votes`` ratings by mean rating, worst first."""
    return rk.worst_rated_movies(inputs.movies(spark, root), inputs.ratings(spark, root), min_votes, k)


WORST_RATED_MOVIES_SQL = _MR + _RATED_MOVIES + (
    "SELECT movieid, title, avg_rating, n, rating_label FROM labelled ORDER BY avg_rating ASC, movieid"
)


def best_rated_in_genre(
    spark: SparkSession, root: str, genre: str = "Drama", min_votes: int = 50, k: int | None = None
) -> DataFrame:
    """The well-voted movies of one exact genre, best first."""
    return rk.best_rated_in_genre(inputs.movies(spark, root), inputs.ratings(spark, root), genre, min_votes, k)


BEST_RATED_IN_GENRE_SQL = _MR + _RATED_MOVIES + (
    "SELECT movieid, title, avg_rating, n, rating_label FROM labelled WHERE list_contains(genres, 'Drama') "
    "ORDER BY avg_rating DESC, movieid"
)


def best_rated_in_period(
    spark: SparkSession, root: str, lo: int = 1980, hi: int = 1989, min_votes: int = 50, k: int | None = None
) -> DataFrame:
    """The well-voted movies released from ``lo`` to ``hi``, best first."""
    return rk.best_rated_in_period(inputs.movies(spark, root), inputs.ratings(spark, root), lo, hi, min_votes, k)


BEST_RATED_IN_PERIOD_SQL = _MR + _RATED_MOVIES + (
    "SELECT movieid, title, avg_rating, n, rating_label FROM labelled WHERE year BETWEEN 1980 AND 1989 "
    "ORDER BY avg_rating DESC, movieid"
)


def most_tagged_movies(spark: SparkSession, root: str, k: int | None = None) -> DataFrame:
    """Catalog movies by number of tag rows, most first."""
    return rk.most_tagged_movies(inputs.movies(spark, root), inputs.tags(spark, root), k)


MOST_TAGGED_MOVIES_SQL = _MT + """SELECT t.movieid, m.title, count(*) AS n FROM tags t JOIN movies m USING (movieid)
GROUP BY t.movieid, m.title ORDER BY n DESC, t.movieid"""


def most_rated_movies(spark: SparkSession, root: str, k: int | None = None) -> DataFrame:
    """Catalog movies by number of current ratings, most first."""
    return rk.most_rated_movies(inputs.movies(spark, root), inputs.rated(spark, root), k)


MOST_RATED_MOVIES_SQL = with_ctes(MOVIES_CTE, _RATED_CTE) + """SELECT r.movieid, m.title, count(*) AS n
FROM rated r JOIN movies m USING (movieid) GROUP BY r.movieid, m.title ORDER BY n DESC, r.movieid"""


def sample_popular_movies(spark: SparkSession, root: str, pool: int = 50, n: int = 10, seed: int = 42) -> DataFrame:
    """A seeded draw of ``n`` movies from the ``pool`` most rated ones."""
    ranking = rk.most_rated_movies(inputs.movies(spark, root), inputs.rated(spark, root))
    return rk.sample_popular_movies(ranking, pool, n, seed)


def top_movie_per_year(spark: SparkSession, root: str) -> DataFrame:
    """The most rated catalog movie of each release year."""
    return rk.top_movie_per_year(inputs.movies(spark, root), inputs.rated(spark, root))


TOP_MOVIE_PER_YEAR_SQL = with_ctes(MOVIES_CTE, _RATED_CTE) + """, counts AS (
  SELECT r.movieid, m.year, m.title, count(*) AS n FROM rated r JOIN movies m USING (movieid)
  WHERE m.year IS NOT NULL GROUP BY r.movieid, m.year, m.title
)
SELECT year, movieid, title, n FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY n DESC, movieid) AS rn FROM counts
) AS ranked WHERE rn = 1"""


def genre_mean_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Per genre: movies, their ratings, and the mean of those ratings."""
    return act.genre_mean_ratings(inputs.movies(spark, root), inputs.ratings(spark, root))


GENRE_MEAN_RATINGS_SQL = _MR + """, mg AS (SELECT movieid, unnest(genres) AS genre FROM movies),
pm AS (SELECT movieid, count(*) AS n, sum(rating) AS s FROM ratings GROUP BY movieid)
SELECT genre, count(*) AS n_movies, coalesce(sum(pm.n), 0) AS n_ratings,
       CASE WHEN coalesce(sum(pm.n), 0) > 0 THEN sum(pm.s) / sum(pm.n) END AS avg_rating
FROM mg LEFT JOIN pm USING (movieid) GROUP BY genre"""


def most_rated_ranking(spark: SparkSession, root: str) -> DataFrame:
    """(rank, movieid, title) of catalog movies by number of current ratings."""
    ensure_checkpoint_dir(spark)
    counts = rk.most_rated_movies(inputs.movies(spark, root), inputs.rated(spark, root))
    return rk.with_global_rank(counts, [F.col("n").desc(), F.col("movieid").asc()])


def export_most_rated(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the most-rated ranking as one '(movieid,title)' text file; return its lines with ranks."""
    lines = ranking_file.ranking_lines(most_rated_ranking(spark, root))
    ranking_file.write_ranking_file(lines, path or work_dir(spark, "most-rated"))
    return lines.orderBy("rank")


EXPORT_MOST_RATED_SQL = MOST_RATED_MOVIES_SQL.replace(
    "SELECT r.movieid, m.title, count(*) AS n",
    "SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, r.movieid) AS INTEGER) AS rank, r.movieid, "
    "'(' || r.movieid || ',' || coalesce(m.title, 'null') || ')' AS line",
).replace("ORDER BY n DESC, r.movieid", "ORDER BY rank")


def read_ranking_file(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Read a ranking file back into (rank, movieid, title); writes it from the tables when no path is given."""
    if path is None:
        ensure_checkpoint_dir(spark)
        path = work_dir(spark, "most-rated")
        export_most_rated(spark, root, path)
    return ranking_file.read_ranking_file(spark, path).orderBy("rank")


READ_RANKING_FILE_SQL = MOST_RATED_MOVIES_SQL.replace(
    "SELECT r.movieid, m.title, count(*) AS n",
    "SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, r.movieid) AS INTEGER) AS rank, r.movieid, "
    "coalesce(m.title, 'null') AS title",
).replace("ORDER BY n DESC, r.movieid", "ORDER BY rank")


def rating_distribution_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Per genre and star value: how many current ratings the genre's catalog movies hold."""
    return act.rating_distribution_by_genre(inputs.movies(spark, root), inputs.ratings(spark, root))


RATING_DISTRIBUTION_BY_GENRE_SQL = _MR + """, mg AS (SELECT movieid, unnest(genres) AS genre FROM movies)
SELECT genre, r.rating, count(*) AS n FROM mg JOIN ratings r USING (movieid)
GROUP BY genre, r.rating ORDER BY genre, r.rating"""


def user_genre_profile(spark: SparkSession, root: str, min_ratings: int = 5) -> DataFrame:
    """Per user and genre with at least ``min_ratings`` current ratings: their count and mean."""
    return act.user_genre_profile(inputs.movies(spark, root), inputs.ratings(spark, root), min_ratings)


USER_GENRE_PROFILE_SQL = _MR + """, mg AS (SELECT movieid, unnest(genres) AS genre FROM movies)
SELECT r.userid, genre, count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN mg USING (movieid) GROUP BY r.userid, genre HAVING count(*) >= 5"""


def liked_together(spark: SparkSession, root: str, movieid: int = 318) -> DataFrame:
    """Other movies that fans of one movie like, with how much more often than users in general."""
    return act.liked_together(inputs.movies(spark, root), inputs.ratings(spark, root), movieid)


LIKED_TOGETHER_SQL = _MR + """, likes AS (SELECT userid, movieid FROM ratings WHERE rating > 2.5),
fans AS (SELECT userid FROM likes WHERE movieid = 318)
SELECT l.movieid, any_value(m.title) AS title, count(f.userid) AS n_both, count(*) AS n_likes,
       (count(f.userid) / (SELECT count(userid) FROM fans)) / (count(*) / (SELECT count(DISTINCT userid) FROM likes)) AS lift
FROM likes l JOIN movies m USING (movieid) LEFT JOIN fans f ON l.userid = f.userid
WHERE l.movieid <> 318 GROUP BY l.movieid HAVING count(f.userid) > 0 ORDER BY n_both DESC, l.movieid"""
