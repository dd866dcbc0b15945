"""Jobs that relate tags, titles and ratings: searches, themes, likings over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import audience as au
from marquee.operators import similar_titles as st
from marquee.operators import tag_combinations as tc
from marquee.operators import tag_search as ts
from marquee.operators import timeline as tl
from marquee.operators.tags import unify_spellings
from marquee.plans import inputs
from marquee.plans.oracle_views import MOVIES_CTE, RATINGS_CTE, TAGS_CTE, VALID_RATING, with_ctes
from marquee.schemas import TAGS_KEY
from marquee.session import work_dir
from marquee.sources.store import write_version
from marquee.sources.tables import read_raw


def rating_when_tagged(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store each tag row with the rating its user held for the movie at that moment."""
    found = tl.rating_when_tagged(read_raw(spark, root, "rating_log"), inputs.tags(spark, root))
    return write_version(spark, found, out or work_dir(spark, "rated-tags"), TAGS_KEY)


RATING_WHEN_TAGGED_SQL = with_ctes(TAGS_CTE) + f"""SELECT userid, movieid, tag, "time", rating, rated_at FROM (
  SELECT t.*, r.rating, r."time" AS rated_at,
         row_number() OVER (PARTITION BY t.userid, t.movieid, t.tag, t."time"
                            ORDER BY r."time" DESC NULLS LAST, r.load_batch DESC, r.rating DESC) AS rn
  FROM tags t LEFT JOIN (SELECT * FROM rating_log WHERE {VALID_RATING}) r
    ON r.userid = t.userid AND r.movieid = t.movieid AND r."time" <= t."time"
) AS ranked WHERE rn = 1"""


def rating_sessions(spark: SparkSession, root: str, pause: str = "30 minutes") -> DataFrame:
    """Each user's current ratings in sittings, which a pause ends. A task gets about a million ratings at most."""
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), inputs.raters(spark, root).count() // 1_000_000)
    return tl.rating_sessions(inputs.ratings(spark, root), pause, parts)


RATING_SESSIONS_SQL = with_ctes(RATINGS_CTE) + """, marked AS (
  SELECT userid, rating, "time", "time" - lag("time") OVER w >= INTERVAL 30 MINUTE AS begins
  FROM ratings WHERE "time" IS NOT NULL WINDOW w AS (PARTITION BY userid ORDER BY "time")
), numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY userid ORDER BY "time") AS session FROM marked
)
SELECT userid, min("time") AS session_start, max("time") AS session_end, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM numbered GROUP BY userid, session"""


def tag_search(spark: SparkSession, root: str, words: str = "surreal time travel", out: str | None = None) -> DataFrame:
    """Build the word index of the movies' tags in the folder ``out`` and search it.

    ``search_tags`` answers further searches from the same folder.
    """
    index = ts.TagIndex.under(out or work_dir(spark, "tag-index"))
    ts.build_tag_index(inputs.movies(spark, root), inputs.tags(spark, root), index)
    return ts.search_tags(spark, index, words)


TAG_SEARCH_SQL = with_ctes(MOVIES_CTE, TAGS_CTE) + r""", words AS (
  SELECT movieid, title, unnest(regexp_extract_all(nfc_normalize(lower(tag)), '[\p{L}\p{N}][\p{L}\p{N}\p{M}]*')) AS word
  FROM tags JOIN movies USING (movieid)
), tagged AS (
  SELECT movieid, title, coalesce(len, 0) AS len
  FROM movies LEFT JOIN (SELECT movieid, count(*) AS len FROM words GROUP BY movieid) AS lengths USING (movieid)
  WHERE movieid IN (SELECT movieid FROM tags)
), hits AS (SELECT movieid, word, count(*) AS f FROM words WHERE word IN ('surreal', 'time', 'travel') GROUP BY movieid, word),
holding AS (SELECT word, count(*) AS d FROM hits GROUP BY word),
totals AS (SELECT count(*) AS n, avg(len) AS mean FROM tagged)
SELECT movieid, title, sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len / mean)) AS score
FROM hits JOIN holding USING (word) JOIN tagged USING (movieid), totals GROUP BY movieid, title ORDER BY score DESC, movieid"""


def similar_titles(spark: SparkSession, root: str) -> DataFrame:
    """Catalog titles that one typing error separates."""
    return st.similar_titles(inputs.movies(spark, root))


def tag_combinations(spark: SparkSession, root: str, min_percent: float = 5) -> DataFrame:
    """Sets of tags that many movies carry together, after their spellings are unified."""
    return tc.tag_combinations(unify_spellings(inputs.tags(spark, root)).select("movieid", F.col("clean_tag").alias("tag")), min_percent)


def audience_sketches(spark: SparkSession, root: str, first: int | None = None, last: int | None = None, out: str | None = None) -> DataFrame:
    """Store a sketch of each movie's raters per rating file; return their number over the files ``first`` to ``last``."""
    path = out or work_dir(spark, "audience")
    au.audience_sketches(read_raw(spark, root, "rating_log")).write.parquet(path)
    return au.audience(spark.read.parquet(path), first, last)
