"""Sets of tags that many movies carry together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_combinations(tags: DataFrame, min_percent: float = 5) -> DataFrame:
    """Sets of two or more tags that at least ``min_percent`` percent of all tagged movies carry together.

    ``tags`` has the columns movieid and tag. Lift compares a set's share of the
    movies with what its tags' single shares would give by chance. Tags that are too
    rare on their own are dropped first, so a movie's list stays short even if it has
    very many tags.
    """
    carried = tags.select("movieid", "tag").distinct()
    n_movies = carried.select("movieid").distinct().count()
    least = max(1, -int(-n_movies * min_percent // 100))
    single = carried.groupBy("tag").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    baskets = carried.join(single, "tag").groupBy("movieid").agg(F.collect_list("tag").alias("items"))
    n_baskets = baskets.count()
    if not n_baskets:
        return tags.sparkSession.createDataFrame([], "tags array<string>, n_movies long, lift double")
    # The support is a share; half a movie less keeps its rounding from raising the limit.
    found = FPGrowth(minSupport=(least - 0.5) / n_baskets, itemsCol="items").fit(baskets).freqItemsets
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("tags"), F.col("freq").alias("n_movies"))
    shares = sets.select("*", F.explode("tags").alias("tag")).join(single, "tag").groupBy("tags", "n_movies").agg(F.product(F.col("n") / n_movies).alias("chance"))
    return shares.select("tags", "n_movies", (F.col("n_movies") / n_movies / F.col("chance")).alias("lift"))
