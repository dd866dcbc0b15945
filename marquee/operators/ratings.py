"""Rating loads: validation, the current rating per key, merges and load reports.

The rating log keeps every delivery. A user holds one current rating per
movie: among valid rows of a key the highest ``load_batch`` wins, then the
latest ``time`` (a NULL time counts as earliest), then the highest rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numbers import is_star_value
from marquee.schemas import RATINGS_KEY

RATING_COLUMNS = ("userid", "movieid", "rating", "time")


def rejection_reason(rating) -> F.Column:
    """'null', 'nan', 'out_of_range' for invalid ratings, NULL for valid ones."""
    return (
        F.when(rating.isNull(), F.lit("null"))
        .when(F.isnan(rating), F.lit("nan"))
        .when(~is_star_value(rating), F.lit("out_of_range"))
    )


def valid_ratings(log: DataFrame) -> DataFrame:
    return log.where(is_star_value(F.col("rating")))


def rejected_ratings(log: DataFrame) -> DataFrame:
    """Log rows the load rejects, copied, with the reason."""
    return log.where(~is_star_value(F.col("rating"))).withColumn(
        "reason", rejection_reason(F.col("rating"))
    )


def _winner_order(with_batch: bool):
    order = [F.col("load_batch").desc()] if with_batch else []
    return order + [F.col("time").desc_nulls_last(), F.col("rating").desc()]


def _first_per_key(rows: DataFrame, with_batch: bool) -> DataFrame:
    # One row per (userid, movieid): the shuffle is on both ids, so a hot
    # movie or a power user spreads over all partitions, and Spark pushes a
    # partial per-key limit below the shuffle for the rank-1 filter.
    w = Window.partitionBy(*RATINGS_KEY).orderBy(*_winner_order(with_batch))
    ranked = rows.withColumn("_pick", F.row_number().over(w))
    return ranked.where(F.col("_pick") == 1).select(*RATING_COLUMNS)


def current_ratings(log: DataFrame) -> DataFrame:
    """The current rating per (userid, movieid) over valid log rows of all batches."""
    return _first_per_key(valid_ratings(log), with_batch=True)


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per key from a single delivery: latest time (NULL earliest), then highest rating."""
    return _first_per_key(rows, with_batch=False)


def rated_keys(log: DataFrame) -> DataFrame:
    """The (userid, movieid) keys that hold a current rating.

    Counting questions need only the keys, not which delivery won, so this
    reads two id columns and the rating and skips the tie-breaking sort.
    """
    return valid_ratings(log).select(*RATINGS_KEY).distinct()


def incoming_ratings(incoming_log: DataFrame) -> DataFrame:
    """One valid row per key of a delivered file; see ``rejected_ratings`` for the invalid ones."""
    return latest_per_key(valid_ratings(incoming_log))


def kept_ratings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored rows whose key the incoming rows do not replace."""
    return stored.select(*RATING_COLUMNS).join(incoming.select(*RATINGS_KEY), list(RATINGS_KEY), "left_anti")


def merge_rating_batch(stored: DataFrame, incoming_log: DataFrame) -> DataFrame:
    """Merge one delivered file into stored current ratings.

    Every incoming key replaces the stored row, whatever the two times, and new
    keys are inserted.
    """
    incoming = incoming_ratings(incoming_log)
    return kept_ratings(stored, incoming).unionByName(incoming)


def load_batch_report(log: DataFrame) -> DataFrame:
    """Per load_batch: rows delivered, rows rejected, and keys inserted or replaced."""
    delivered = log.groupBy("load_batch").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~is_star_value(F.col("rating"))).alias("n_rejected"),
    )
    # Distinct (key, batch) pairs of valid rows. The distinct runs map-side
    # before its shuffle, so even a key repeated in a third of all rows leaves
    # each task as one row per batch; the per-key window then sees a few rows.
    key_batches = valid_ratings(log).select("userid", "movieid", "load_batch").distinct()
    first_batch = F.min("load_batch").over(Window.partitionBy(*RATINGS_KEY))
    keyed = key_batches.withColumn("_first", first_batch).groupBy("load_batch").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("load_batch") == F.col("_first")).alias("n_new"),
        F.count_if(F.col("load_batch") > F.col("_first")).alias("n_replaced"),
    )
    report = delivered.join(keyed, "load_batch", "left")
    return report.select(
        F.col("load_batch"),
        "n_rows",
        "n_rejected",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("n_keys", "n_new", "n_replaced")],
    ).orderBy("load_batch")


def _batch_winners(log: DataFrame) -> DataFrame:
    """Each batch's winning row per key: latest time, then highest rating."""
    per_key = Window.partitionBy(*RATINGS_KEY, "load_batch").orderBy(
        F.col("time").desc_nulls_last(), F.col("rating").desc()
    )
    return valid_ratings(log).withColumn("_pick", F.row_number().over(per_key)).where(F.col("_pick") == 1)


def rating_history(log: DataFrame) -> DataFrame:
    """Every rating and time a key held, with the batch that brought it and the one that replaced it.

    The rows with from_batch <= b and to_batch NULL or above b are the current
    ratings after batch b. A batch that delivers the held rating and time again
    starts no new row.
    """
    by_batch = Window.partitionBy(*RATINGS_KEY).orderBy("load_batch")
    held = F.struct("rating", "time")
    changed = _batch_winners(log).withColumn("_same", held.eqNullSafe(F.lag(held).over(by_batch))).where("not _same")
    return changed.select(
        *RATING_COLUMNS, F.col("load_batch").alias("from_batch"), F.lead("load_batch").over(by_batch).alias("to_batch")
    )


def rating_change_by_batch(log: DataFrame) -> DataFrame:
    """Per load_batch: keys it replaced, how many changed their star value, and the mean change.

    Each batch's winning row per key (latest time, then highest rating) is
    compared with the key's winner in its previous batch, which is the current
    rating just before this batch by the load rule. The per-batch winner is
    limited map-side before the shuffle, so repeated copies of a row collapse
    early; the per-key window then runs over that key's few deliveries.
    """
    history = Window.partitionBy(*RATINGS_KEY).orderBy("load_batch")
    compared = _batch_winners(log).withColumn("_old", F.lag("rating").over(history))
    replaced = F.col("_old").isNotNull()
    return compared.groupBy("load_batch").agg(
        F.count_if(replaced).alias("n_replaced"),
        F.count_if(replaced & (F.col("rating") != F.col("_old"))).alias("n_changed"),
        F.avg(F.when(replaced, F.col("rating") - F.col("_old"))).alias("avg_change"),
    ).orderBy("load_batch")
