"""Joins and aggregates over the catalog, current ratings and tag rows.

Aggregations run before joins wherever the key allows it: a per-movie count
is computed over the ratings first (with map-side partial aggregation, so the
blockbuster movie collapses to one row per task before the shuffle) and only
then joined to the catalog, one row per movie on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numbers import half_stars
from marquee.session import ensure_checkpoint_dir


def ratings_of_user(ratings: DataFrame, userid: int = 65157) -> DataFrame:
    return ratings.where(F.col("userid") == F.lit(userid)).select("movieid", "rating", "time")


def ratings_of_movie(ratings: DataFrame, movieid: int = 318) -> DataFrame:
    return ratings.where(F.col("movieid") == F.lit(movieid)).select("userid", "rating", "time")


def tags_of_movie(tags: DataFrame, movieid: int = 318) -> DataFrame:
    return tags.where(F.col("movieid") == F.lit(movieid)).select("userid", "tag", "time")


def titles_with_tag(movies: DataFrame, tags: DataFrame, tag: str = "Oscar (Best Picture)") -> DataFrame:
    """Distinct titles of catalog movies carrying ``tag`` exactly."""
    tagged = tags.where(F.col("tag") == F.lit(tag)).select("movieid").distinct()
    matched = movies.join(tagged, "movieid", "left_semi")
    return matched.where(F.col("title").isNotNull()).select("title").distinct()


def movies_without_tags(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Catalog movies no tag row refers to; titles may repeat across rows."""
    tagged = tags.select("movieid").distinct()
    return movies.join(tagged, "movieid", "left_anti").select("movieid", "title")


def movies_rated_by_user(movies: DataFrame, ratings: DataFrame, userid: int = 65157) -> DataFrame:
    """Title and year of each catalog movie the user holds a current rating for."""
    mine = ratings.where(F.col("userid") == F.lit(userid)).select("movieid")
    return mine.join(movies.select("movieid", "title", "year"), "movieid")


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: n ratings, their mean, and their exact sum in half stars."""
    return ratings.groupBy("movieid").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("avg_rating"),
        F.sum(half_stars(F.col("rating"))).alias("half_star_sum"),
    )


def movie_mean_ratings(ratings: DataFrame) -> DataFrame:
    """Every rated movie id (catalog or not) with its mean and count, highest mean first."""
    stats = movie_rating_stats(ratings).select("movieid", "avg_rating", "n")
    return stats.orderBy(F.col("avg_rating").desc(), F.col("movieid").asc())


def _per_user(n_col: str, n_users_col: str, df: DataFrame, out: str) -> DataFrame:
    counted = df.agg(F.count(F.lit(1)).alias(n_col), F.count_distinct("userid").alias(n_users_col))
    return counted.select(
        n_col, n_users_col, F.try_divide(F.col(n_col).cast("double"), F.col(n_users_col)).alias(out)
    )


def ratings_per_user(rated: DataFrame) -> DataFrame:
    """Current ratings, distinct rating users, and ratings per rating user."""
    return _per_user("n_ratings", "n_users", rated, "per_user")


def tags_per_user(tags: DataFrame) -> DataFrame:
    """Tag rows, distinct tagging users, and tag rows per tagging user."""
    return _per_user("n_tags", "n_users", tags, "per_user")


def global_mean_rating(ratings: DataFrame) -> DataFrame:
    """Mean of all current ratings and of the ratings truncated to whole stars."""
    return ratings.agg(
        F.avg("rating").alias("avg_rating"),
        F.avg(F.col("rating").cast("long").cast("double")).alias("avg_truncated"),
    )


def active_user_count(rated: DataFrame, tags: DataFrame) -> DataFrame:
    """Users holding at least one current rating and at least one tag row.

    Each side is reduced to distinct users (map-side first) before the
    intersection, so a power user's rows never meet in one task.
    """
    both = rated.select("userid").distinct().intersect(tags.select("userid").distinct())
    return both.agg(F.count(F.lit(1)).alias("n"))


def user_activity(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per user who rated or tagged: rating count and mean, tag rows, tagged movies."""
    rating_side = ratings.groupBy("userid").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )
    tag_side = tags.groupBy("userid").agg(
        F.count(F.lit(1)).alias("n_tags"), F.count_distinct("movieid").alias("n_tagged_movies")
    )
    joined = rating_side.join(tag_side, "userid", "full_outer")
    zero = F.lit(0).cast("long")
    return joined.select(
        "userid",
        F.coalesce("n_ratings", zero).alias("n_ratings"),
        "avg_rating",
        F.coalesce("n_tags", zero).alias("n_tags"),
        F.coalesce("n_tagged_movies", zero).alias("n_tagged_movies"),
    )


def movie_tag_counts(tags: DataFrame) -> DataFrame:
    return tags.groupBy("movieid").agg(F.count(F.lit(1)).alias("n_tags"))


def movie_summary(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """One wide row per catalog movie with rating count and mean and tag count."""
    stats = ratings.groupBy("movieid").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )
    joined = movies.join(stats, "movieid", "left").join(movie_tag_counts(tags), "movieid", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "movieid",
        "title",
        "year",
        "genres",
        F.coalesce("n_ratings", zero).alias("n_ratings"),
        "avg_rating",
        F.coalesce("n_tags", zero).alias("n_tags"),
    )


def orphan_references(movies: DataFrame, rated: DataFrame, tags: DataFrame) -> DataFrame:
    """Movie ids used by current ratings or tag rows but absent from the catalog."""
    rating_counts = rated.groupBy("movieid").agg(F.count(F.lit(1)).alias("n_ratings"))
    counts = rating_counts.join(movie_tag_counts(tags), "movieid", "full_outer")
    orphans = counts.join(movies.select("movieid"), "movieid", "left_anti")
    zero = F.lit(0).cast("long")
    return orphans.select(
        "movieid",
        F.coalesce("n_ratings", zero).alias("n_ratings"),
        F.coalesce("n_tags", zero).alias("n_tags"),
    )


def genre_mean_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: movies holding it, their ratings, and the mean of those ratings.

    Ratings are reduced to (count, sum) per movie before the join, so each
    genre sums one row per movie rather than one row per rating.
    """
    per_movie = ratings.groupBy("movieid").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum")
    )
    movie_genres = movies.select("movieid", F.explode("genres").alias("genre"))
    joined = movie_genres.join(per_movie, "movieid", "left")
    grouped = joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("_n"), F.lit(0).cast("long")).alias("n_ratings"),
        F.sum("_sum").alias("_sum"),
    )
    return grouped.select(
        "genre",
        "n_movies",
        "n_ratings",
        F.try_divide(F.col("_sum"), F.col("n_ratings")).alias("avg_rating"),
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Current ratings per star value, with each value's share of all ratings.

    The whole-frame sum runs over at most ten rows, one per star value.
    """
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("rating", "n", (F.col("n") / total).alias("share")).orderBy("rating")


def top_tags(tags: DataFrame, k: int | None = None) -> DataFrame:
    """Tag texts by number of tag rows, with distinct movies and users; most used first."""
    counted = tags.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("movieid").alias("n_movies"),
        F.count_distinct("userid").alias("n_users"),
    )
    ordered = counted.orderBy(F.col("n").desc(), F.col("tag").asc())
    return ordered if k is None else ordered.limit(k)


def rating_trend(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar year of the rating time: current ratings, distinct raters, mean rating.

    The year comes from the epoch day, so it does not depend on the session
    time zone; ratings without a time form the row with a NULL year.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("time") / F.lit(86400)).cast("int"))
    dated = ratings.withColumn("year", F.year(day))
    return dated.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("userid").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
    ).orderBy(F.col("year").asc_nulls_first())


def tag_trend(tags: DataFrame) -> DataFrame:
    """Per UTC calendar year of the tag time: tag rows, distinct taggers and distinct movies."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("time") / F.lit(86400)).cast("int"))
    return tags.groupBy(F.year(day).alias("year")).agg(
        F.count(F.lit(1)).alias("n_tags"),
        F.count_distinct("userid").alias("n_users"),
        F.count_distinct("movieid").alias("n_movies"),
    )


def rating_distribution_by_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre and star value: current ratings of the genre's catalog movies.

    Ratings are first counted per (movie, star value), at most ten rows per
    movie, and only those counts meet the exploded genres.
    """
    per_movie = ratings.groupBy("movieid", "rating").agg(F.count(F.lit(1)).alias("_n"))
    movie_genres = movies.select("movieid", F.explode("genres").alias("genre"))
    joined = movie_genres.join(per_movie, "movieid")
    return joined.groupBy("genre", "rating").agg(F.sum("_n").alias("n")).orderBy("genre", "rating")


def user_genre_profile(movies: DataFrame, ratings: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Per user and genre with at least ``min_ratings`` current ratings: their count and mean.

    Each rating meets its catalog movie's genres once, so it counts in every
    genre of that movie. The join is keyed by movie; a blockbuster's partition
    is split by adaptive skew-join handling, or the genre table is broadcast
    when Spark measures it as small. Aggregation is partial before its shuffle.
    """
    movie_genres = movies.select("movieid", F.explode("genres").alias("genre"))
    joined = ratings.select("userid", "movieid", "rating").join(movie_genres, "movieid")
    grouped = joined.groupBy("userid", "genre").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )
    return grouped.where(F.col("n_ratings") >= F.lit(min_ratings))


def liked_together(movies: DataFrame, ratings: DataFrame, movieid: int = 318, center: float = 2.5) -> DataFrame:
    """Catalog movies that fans of one movie like, and how much more often than users in general.

    A user likes a movie rated above ``center``. One pass over the ratings marks the
    fans' likes and one like of each user, and leaves one row per movie. These few
    rows are checkpointed, since the numbers of fans and users come from them as
    well. A user holds one rating per movie, so nobody has more likes than there are movies.
    Needs a checkpoint directory.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    likes = ratings.where(F.col("rating") > F.lit(center)).select("userid", "movieid")
    by_user = Window.partitionBy("userid").orderBy("movieid")
    all_likes = by_user.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = F.col("userid").isNotNull()
    marked = likes.select(
        "movieid",
        (known & F.max(F.col("movieid") == F.lit(movieid)).over(all_likes)).alias("_fan"),
        (known & (F.row_number().over(by_user) == 1)).alias("_first"),
    )
    counts = marked.groupBy("movieid").agg(
        F.count_if("_fan").alias("n_both"), F.count(F.lit(1)).alias("n_likes"), F.count_if("_first").alias("_users")
    ).checkpoint()
    n_fans = counts.where(F.col("movieid") == F.lit(movieid)).agg(F.max("n_both")).scalar()
    n_users = counts.agg(F.sum("_users")).scalar()
    liked = counts.where((F.col("n_both") > 0) & (F.col("movieid") != F.lit(movieid))).select(
        "movieid", "n_both", "n_likes", ((F.col("n_both") / n_fans) / (F.col("n_likes") / n_users)).alias("lift")
    )
    titled = liked.join(movies.select("movieid", "title"), "movieid")
    return titled.select("movieid", "title", "n_both", "n_likes", "lift").orderBy(F.col("n_both").desc(), "movieid")
