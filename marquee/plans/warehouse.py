"""Load every stored table in one run, for analytics that read tables, not logs.

The catalog, the current ratings and the tag rows are each computed once and
stored clustered by their key. The movie-keyed copies are re-keyed from the
stored user-keyed tables, so the rating log is deduplicated only once.
Every job that starts from the catalog, current ratings or tag rows takes the
resulting ``Warehouse`` in place of the folder of raw tables.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import catalog_jobs, rating_jobs
from marquee.plans.oracle_views import MOVIES_CTE, RATINGS_CTE, TAGS_CTE, VALID_RATING, with_ctes
from marquee.session import work_dir
from marquee.sources.store import write_clustered
from marquee.sources.warehouse import Warehouse


def build_warehouse(spark: SparkSession, root: str, out: str | None = None, num_files: int | None = None) -> Warehouse:
    """Store the catalog, both rating copies, both tag copies and the rejects under ``out``.

    ``num_files`` is the number of files of each rating and tag table.
    """
    wh = Warehouse.under(out or work_dir(spark, "warehouse"))
    catalog_jobs.load_movie_catalog(spark, root, out=wh.movies)
    by_user = rating_jobs.load_ratings(spark, root, out=wh.ratings_by_user, rejects=wh.rating_rejects, num_files=num_files)
    by_movie = by_user.select("movieid", "userid", "rating", "time")
    write_clustered(by_movie, wh.ratings_by_movie, ("movieid", "userid"), num_files=num_files)
    tags = rating_jobs.load_tags(spark, root, out=wh.tags_by_user, rejects=wh.tag_rejects, num_files=num_files)
    by_movie = tags.select("movieid", "userid", "tag", "time")
    write_clustered(by_movie, wh.tags_by_movie, by_movie.columns, num_files=num_files)
    return wh


def warehouse_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the stored tables and report each one's row count, read back from storage."""
    wh = build_warehouse(spark, root, out)
    counts = [(name, spark.read.parquet(path).count()) for name, path in asdict(wh).items()]
    return spark.createDataFrame(counts, "table string, n_rows long")


WAREHOUSE_REPORT_SQL = with_ctes(MOVIES_CTE, RATINGS_CTE, TAGS_CTE) + f"""
SELECT 'movies' AS "table", count(*) AS n_rows FROM movies
UNION ALL SELECT 'ratings_by_user', count(*) FROM ratings
UNION ALL SELECT 'ratings_by_movie', count(*) FROM ratings
UNION ALL SELECT 'tags_by_user', count(*) FROM tags
UNION ALL SELECT 'tags_by_movie', count(*) FROM tags
UNION ALL SELECT 'rating_rejects', count(*) FROM rating_log WHERE rating IS NULL OR NOT ({VALID_RATING})
UNION ALL SELECT 'tag_rejects', count(*) FROM tag_log WHERE tag IS NULL OR "time" IS NULL"""
