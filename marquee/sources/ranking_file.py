"""Ranking files: one text file of '(movieid,title)' lines, most popular first.

The title is written unquoted and unescaped, so on reading the id ends at the
first comma and the title runs to the final ')'; it may hold commas, quotes
and brackets. A NULL title is written as 'null'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.rankings import with_positional_rank

_LINE = r"(?s)^[(]([^,]*),(.*)[)]\z"


def ranking_lines(ranked: DataFrame) -> DataFrame:
    """(rank, movieid, line) from (rank, movieid, title)."""
    line = F.format_string("(%d,%s)", F.col("movieid"), F.col("title"))
    return ranked.select("rank", "movieid", line.alias("line"))


def write_ranking_file(lines: DataFrame, path: str) -> None:
    """Write the lines, in rank order, as exactly one text file under ``path``.

    Ranks are computed in parallel beforehand; the single writer task only
    streams rows already sorted within the one coalesced partition.
    """
    lines.coalesce(1).sortWithinPartitions("rank").select("line").write.text(path)


def read_ranking_file(spark: SparkSession, path: str) -> DataFrame:
    """(rank, movieid, title) from a ranking file, one row per non-empty line; rank is its line number.

    Line order is recovered from each line's file, split offset and position
    inside its split, so large files are read by many tasks in parallel and
    numbered without sorting the lines.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.input_file_name().alias("_file"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    ranked = with_positional_rank(lines, ["_file", "_block"], "_pos").where(F.col("value") != "")
    return ranked.select(
        "rank",
        F.regexp_extract("value", _LINE, 1).cast("long").alias("movieid"),
        F.regexp_extract("value", _LINE, 2).alias("title"),
    )
