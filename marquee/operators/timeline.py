"""What users did when: the rating held at some moment, and sittings of ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ratings import valid_ratings
from marquee.schemas import RATINGS_KEY, TAGS_KEY


def rating_when_tagged(log: DataFrame, tags: DataFrame) -> DataFrame:
    """Tag rows with the rating their user held for the movie at that moment, and its time.

    Of the valid ratings given by then the latest counts, then the one of the highest
    batch, then the highest. Only ratings of tagged pairs are sorted, together with the
    tag rows, and repeated deliveries of a rating are merged before that.
    """
    key = list(RATINGS_KEY)
    timed = valid_ratings(log).where(F.col("time").isNotNull()).join(tags.select(*key).distinct(), key, "left_semi")
    best = timed.groupBy(*key, "time").agg(F.max(F.struct("load_batch", "rating"))["rating"].alias("rating"))
    given = best.select(*key, "time", F.lit(None).cast("string").alias("tag"), F.struct("rating", F.col("time").alias("rated_at")).alias("held"))
    events = given.unionByName(tags.select(*TAGS_KEY), allowMissingColumns=True)
    # A rating given at the same time as the tag comes before it.
    so_far = Window.partitionBy(*key).orderBy("time", F.col("held").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("held", F.last("held", ignorenulls=True).over(so_far)).where(F.col("tag").isNotNull())
    return found.select(*TAGS_KEY, "held.rating", "held.rated_at")


def rating_sessions(ratings: DataFrame, pause: str = "30 minutes", parts: int = 200) -> DataFrame:
    """Each user's ratings in sittings: a pause of ``pause`` or more ends one. Ratings without a time are left out.

    Sittings are first found within days, so a user with very many ratings is spread
    over many tasks; those that touch across midnight are then joined. Tasks hold what
    they sort in memory, so ``parts`` should grow with the ratings.
    """
    timed = ratings.where(F.col("time").isNotNull()).withColumn("day", F.date_trunc("day", "time")).repartition(parts, "userid", "day")
    within = timed.groupBy("userid", "day", F.session_window("time", pause))
    sittings = within.agg(F.min("time").alias("start"), F.max("time").alias("end"), F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    in_order = Window.partitionBy("userid").orderBy("start")
    begins = F.col("start") >= F.lag("end").over(in_order) + F.expr(f"INTERVAL '{pause}'")
    numbered = sittings.repartition(parts, "userid").withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int")).withColumn("session", F.sum("begins").over(in_order))
    return numbered.groupBy("userid", "session").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("n").alias("n_ratings"),
        (F.sum("total") / F.sum("n")).alias("avg_rating"),
    ).drop("session")
