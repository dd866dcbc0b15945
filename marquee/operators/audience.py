"""How many users have rated a movie, over any range of rating files, from small stored sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ratings import valid_ratings

#: Two to this power are the counters of a sketch; 12 gives errors of about 1.6 %.
PRECISION = 12


def audience_sketches(log: DataFrame) -> DataFrame:
    """(movieid, load_batch, raters): a mergeable sketch of the users who rated a movie in one file."""
    return valid_ratings(log).groupBy("movieid", "load_batch").agg(F.hll_sketch_agg("userid", PRECISION).alias("raters"))


def audience(sketches: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    """Each movie's distinct raters in the files from ``first`` to ``last``, about; a user of several files counts once."""
    if first is not None:
        sketches = sketches.where(F.col("load_batch") >= first)
    if last is not None:
        sketches = sketches.where(F.col("load_batch") <= last)
    return sketches.groupBy("movieid").agg(F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("n_raters"))
