"""A movie holding a third of all ratings must not land in one task."""

import pytest
from pyspark.sql import functions as F

from marquee.operators.ratings import current_ratings
from marquee.schemas import RATING_LOG
from marquee.sources.store import write_clustered


@pytest.fixture()
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def hot_log(spark, n=30000):
    # Every third row rates movie 1; the rest spread over 5000 movies.
    ids = spark.range(n)
    return ids.select(
        (F.col("id") % 2000).alias("userid"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 5000 + 2).alias("movieid"),
        F.lit(3.5).alias("rating"),
        F.timestamp_seconds(F.col("id")).alias("time"),
        F.lit(1).alias("load_batch"),
    ).select([F.col(f.name).cast(f.dataType) for f in RATING_LOG.fields])


def test_current_ratings_spread_a_hot_movie(spark, fixed_partitions):
    current = current_ratings(hot_log(spark))
    sizes = current.groupBy(F.spark_partition_id().alias("p")).count().collect()
    total = sum(r["count"] for r in sizes)
    hot = current.where("movieid = 1").groupBy(F.spark_partition_id()).count().count()
    assert len(sizes) == 8 and max(r["count"] for r in sizes) < 0.25 * total
    assert hot == 8


def test_clustered_write_splits_a_hot_leading_key(spark, tmp_path, fixed_partitions):
    path = str(tmp_path / "by_movie")
    write_clustered(current_ratings(hot_log(spark)).select("movieid", "userid", "rating", "time"), path, ["movieid", "userid"])
    files = spark.read.parquet(path).where("movieid = 1").select(F.input_file_name()).distinct().count()
    assert files >= 2
