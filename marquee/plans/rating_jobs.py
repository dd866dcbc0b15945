"""Rating and tag loads: current ratings, rejects, merges, re-keyed copies, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import activity as act
from marquee.operators import ratings as rt
from marquee.operators import tags as tg
from marquee.plans import inputs
from marquee.plans.oracle_views import RATINGS_CTE, TAGS_CTE, VALID_RATING, with_ctes
from marquee.schemas import RATINGS, RATINGS_KEY, TAGS_KEY
from marquee.session import work_dir
from marquee.sources.store import upsert, write_clustered, write_version
from marquee.sources.tables import lookup_by_key, read_raw

_R = with_ctes(RATINGS_CTE)
_T = with_ctes(TAGS_CTE)


def load_ratings(
    spark: SparkSession,
    root: str,
    stored: str | None = None,
    out: str | None = None,
    rejects: str | None = None,
    num_files: int | None = None,
) -> DataFrame:
    """Load every rating file: quarantine invalid rows, upsert the rest, store by user.

    The stored table holds one current rating per (userid, movieid) and is
    clustered by userid then movieid. With ``stored`` (an earlier version),
    the loaded keys replace stored rows and other stored keys stay.
    ``num_files`` sets how many files the table gets.
    """
    base = out or work_dir(spark, "ratings")
    log = read_raw(spark, root, "rating_log")
    rt.rejected_ratings(log).write.parquet(rejects or f"{base}-rejects")
    current = rt.current_ratings(log)
    if stored is not None:
        current = upsert(spark.read.schema(RATINGS).parquet(stored), current, RATINGS_KEY)
    return write_version(spark, current, base, RATINGS_KEY, num_files)


LOAD_RATINGS_SQL = _R + 'SELECT userid, movieid, rating, "time" FROM ratings'


def rejected_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating-log rows the load rejects, with 'null', 'nan' or 'out_of_range'."""
    return rt.rejected_ratings(read_raw(spark, root, "rating_log"))


REJECTED_RATINGS_SQL = f"""SELECT userid, movieid, rating, "time", load_batch,
       CASE WHEN rating IS NULL THEN 'null' WHEN isnan(rating) THEN 'nan' ELSE 'out_of_range' END AS reason
FROM rating_log WHERE rating IS NULL OR NOT ({VALID_RATING})"""


def merge_rating_batch(
    spark: SparkSession, root: str, b: int | None = None, stored: str | None = None, out: str | None = None
) -> DataFrame:
    """Merge rating file ``b`` (default: the newest) into the stored ratings as a new version.

    ``stored`` is the table version holding the current ratings of the files
    before ``b``; without it that state is first built from those files of
    the log and stored. The merged table goes to a new folder: stored rows are
    copied as they lie, without a shuffle while the incoming keys are few enough
    to be broadcast, and the incoming rows become clustered files of their own.
    """
    log = read_raw(spark, root, "rating_log")
    if b is None:
        b = log.agg(F.max("load_batch")).first()[0]
    base = out or work_dir(spark, f"ratings-merge-{b}")
    if stored is None:
        before = rt.current_ratings(log.where(F.col("load_batch") < F.lit(b)))
        stored = f"{base}-stored"
        write_clustered(before, stored, RATINGS_KEY)
    incoming = log.where(F.col("load_batch") == F.lit(b))
    rt.rejected_ratings(incoming).write.parquet(f"{base}-rejects")
    incoming = write_version(spark, rt.incoming_ratings(incoming), f"{base}-incoming", RATINGS_KEY)
    rt.kept_ratings(spark.read.schema(RATINGS).parquet(stored), incoming).write.parquet(base)
    write_clustered(incoming, base, RATINGS_KEY, mode="append")
    return spark.read.schema(RATINGS).parquet(base)


MERGE_RATING_BATCH_SQL = f"""WITH last AS (SELECT max(load_batch) AS b FROM rating_log)
SELECT userid, movieid, rating, "time" FROM (
  SELECT *, row_number() OVER (PARTITION BY userid, movieid
                               ORDER BY load_batch DESC, "time" DESC NULLS LAST, rating DESC) AS rn
  FROM rating_log, last WHERE {VALID_RATING} AND load_batch <= last.b
) AS ranked WHERE rn = 1"""


def ratings_by_movie_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The current ratings re-keyed by movie: columns movieid first, clustered by (movieid, userid)."""
    by_movie = inputs.ratings(spark, root).select("movieid", "userid", "rating", "time")
    return write_version(spark, by_movie, out or work_dir(spark, "ratings-by-movie"), ("movieid", "userid"))


RATINGS_BY_MOVIE_TABLE_SQL = _R + 'SELECT movieid, userid, rating, "time" FROM ratings'


def load_tags(
    spark: SparkSession, root: str, out: str | None = None, rejects: str | None = None, num_files: int | None = None
) -> DataFrame:
    """Load every tag file: quarantine rows without tag or time, keep each occurrence once, store by user."""
    base = out or work_dir(spark, "tags")
    log = read_raw(spark, root, "tag_log")
    tg.rejected_tags(log).write.parquet(rejects or f"{base}-rejects")
    return write_version(spark, tg.tag_rows(log), base, TAGS_KEY, num_files)


LOAD_TAGS_SQL = _T + 'SELECT userid, movieid, tag, "time" FROM tags'


def tags_by_movie_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The tag rows re-keyed by movie, clustered by (movieid, userid, tag, time)."""
    by_movie = inputs.tags(spark, root).select("movieid", "userid", "tag", "time")
    return write_version(
        spark, by_movie, out or work_dir(spark, "tags-by-movie"), ("movieid", "userid", "tag", "time")
    )


TAGS_BY_MOVIE_TABLE_SQL = _T + 'SELECT movieid, userid, tag, "time" FROM tags'


def load_batch_report(spark: SparkSession, root: str) -> DataFrame:
    """Per rating file: rows, rejects, keys, and how many keys were new or replaced."""
    return rt.load_batch_report(read_raw(spark, root, "rating_log"))


LOAD_BATCH_REPORT_SQL = f"""WITH kb AS (
  SELECT DISTINCT userid, movieid, load_batch FROM rating_log WHERE {VALID_RATING}
), firsts AS (
  SELECT *, min(load_batch) OVER (PARTITION BY userid, movieid) AS first_batch FROM kb
), keyed AS (
  SELECT load_batch, count(*) AS n_keys, count(*) FILTER (WHERE load_batch = first_batch) AS n_new,
         count(*) FILTER (WHERE load_batch > first_batch) AS n_replaced
  FROM firsts GROUP BY load_batch
), delivered AS (
  SELECT load_batch, count(*) AS n_rows,
         count(*) FILTER (WHERE rating IS NULL OR NOT ({VALID_RATING})) AS n_rejected
  FROM rating_log GROUP BY load_batch
)
SELECT d.load_batch, n_rows, n_rejected, coalesce(n_keys, 0) AS n_keys, coalesce(n_new, 0) AS n_new,
       coalesce(n_replaced, 0) AS n_replaced
FROM delivered d LEFT JOIN keyed k USING (load_batch) ORDER BY d.load_batch"""


def ratings_of_user(spark: SparkSession, root: str, userid: int = 65157, table: str | None = None) -> DataFrame:
    """A user's current ratings, read as a keyed lookup.

    On stored ratings (a ``Warehouse``, or ``table``, a user-keyed folder) the filter
    is pushed into the clustered Parquet scan; otherwise the ratings are derived.
    """
    source = spark.read.parquet(table) if table else inputs.ratings(spark, root)
    return act.ratings_of_user(lookup_by_key(source, "userid", userid), userid)


RATINGS_OF_USER_SQL = _R + 'SELECT movieid, rating, "time" FROM ratings WHERE userid = 65157'


def ratings_of_movie(spark: SparkSession, root: str, movieid: int = 318, table: str | None = None) -> DataFrame:
    """A movie's current ratings, read as a keyed lookup on the movie-keyed copy when given."""
    source = spark.read.parquet(table) if table else inputs.ratings(spark, root, by="movie")
    return act.ratings_of_movie(lookup_by_key(source, "movieid", movieid), movieid)


RATINGS_OF_MOVIE_SQL = _R + 'SELECT userid, rating, "time" FROM ratings WHERE movieid = 318'


def tags_of_movie(spark: SparkSession, root: str, movieid: int = 318, table: str | None = None) -> DataFrame:
    """A movie's tag rows, read as a keyed lookup on the movie-keyed copy when given."""
    source = spark.read.parquet(table) if table else inputs.tags(spark, root, by="movie")
    return act.tags_of_movie(lookup_by_key(source, "movieid", movieid), movieid)


TAGS_OF_MOVIE_SQL = _T + 'SELECT userid, tag, "time" FROM tags WHERE movieid = 318'


def rejected_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tag-log rows the load rejects because the tag or the time is missing."""
    return tg.rejected_tags(read_raw(spark, root, "tag_log"))


REJECTED_TAGS_SQL = """SELECT userid, movieid, tag, "time", CASE WHEN tag IS NULL THEN 'null_tag' ELSE 'null_time' END AS reason
FROM tag_log WHERE tag IS NULL OR "time" IS NULL"""


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Current ratings per star value and each value's share."""
    return act.rating_histogram(inputs.ratings(spark, root))


RATING_HISTOGRAM_SQL = _R + """SELECT rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM ratings GROUP BY rating ORDER BY rating"""


def top_tags(spark: SparkSession, root: str, k: int | None = None) -> DataFrame:
    """Tag texts by number of tag rows, with how many movies and users carry them."""
    return act.top_tags(inputs.tags(spark, root), k)


TOP_TAGS_SQL = _T + """SELECT tag, count(*) AS n, count(DISTINCT movieid) AS n_movies, count(DISTINCT userid) AS n_users
FROM tags GROUP BY tag ORDER BY n DESC, tag"""


def unify_tag_spellings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the tag rows with one agreed spelling of each tag as ``clean_tag``."""
    return write_version(spark, tg.unify_spellings(inputs.tags(spark, root)), out or work_dir(spark, "clean-tags"), TAGS_KEY)


UNIFY_TAG_SPELLINGS_SQL = _T + r""", spellings AS (
  SELECT tag, count(*) AS n,
         trim(regexp_replace(nfc_normalize(lower(tag)), '[\x00-\x20]+', ' ', 'g'), ' ') AS k
  FROM tags GROUP BY tag
), best AS (SELECT k, first(tag ORDER BY n DESC, tag) AS clean_tag FROM spellings GROUP BY k)
SELECT userid, movieid, tag, "time", clean_tag FROM tags JOIN spellings USING (tag) JOIN best USING (k)"""


def rating_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store every rating that a user and movie held, with the files that brought and replaced it."""
    history = rt.rating_history(read_raw(spark, root, "rating_log"))
    return write_version(spark, history, out or work_dir(spark, "rating-history"), (*RATINGS_KEY, "from_batch"))


RATING_HISTORY_SQL = f"""WITH winners AS (
  SELECT userid, movieid, rating, "time", load_batch FROM (
    SELECT *, row_number() OVER (PARTITION BY userid, movieid, load_batch
                                 ORDER BY "time" DESC NULLS LAST, rating DESC) AS rn
    FROM rating_log WHERE {VALID_RATING}
  ) AS ranked WHERE rn = 1
), compared AS (
  SELECT *, lag(rating) OVER w AS old, lag("time") OVER w AS old_time
  FROM winners WINDOW w AS (PARTITION BY userid, movieid ORDER BY load_batch)
)
SELECT userid, movieid, rating, "time", load_batch AS from_batch,
       lead(load_batch) OVER (PARTITION BY userid, movieid ORDER BY load_batch) AS to_batch
FROM compared WHERE old IS NULL OR rating <> old OR "time" IS DISTINCT FROM old_time"""


def rating_trend(spark: SparkSession, root: str) -> DataFrame:
    """Current ratings, raters and mean rating per UTC year in which the ratings were given."""
    return act.rating_trend(inputs.ratings(spark, root))


RATING_TREND_SQL = _R + """SELECT CAST(year(timezone('UTC', "time")) AS INTEGER) AS year, count(*) AS n_ratings,
       count(DISTINCT userid) AS n_users, avg(rating) AS avg_rating
FROM ratings GROUP BY 1 ORDER BY 1 NULLS FIRST"""


def rating_change_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per rating file: replaced keys, how many changed their star value, and the mean change."""
    return rt.rating_change_by_batch(read_raw(spark, root, "rating_log"))


RATING_CHANGE_BY_BATCH_SQL = f"""WITH winners AS (
  SELECT userid, movieid, load_batch, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY userid, movieid, load_batch
                                 ORDER BY "time" DESC NULLS LAST, rating DESC) AS rn
    FROM rating_log WHERE {VALID_RATING}
  ) AS ranked WHERE rn = 1
), compared AS (
  SELECT *, lag(rating) OVER (PARTITION BY userid, movieid ORDER BY load_batch) AS old FROM winners
)
SELECT load_batch, count(*) FILTER (WHERE old IS NOT NULL) AS n_replaced,
       count(*) FILTER (WHERE old IS NOT NULL AND rating <> old) AS n_changed,
       avg(CASE WHEN old IS NOT NULL THEN rating - old END) AS avg_change
FROM compared GROUP BY load_batch ORDER BY load_batch"""
