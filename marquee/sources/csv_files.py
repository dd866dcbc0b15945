"""Bulk load of the catalog, rating and tag CSV files.

The files carry a header and columns by position (movies: id, title, genres;
ratings: user, movie, rating, epoch seconds; tags: user, movie, tag, epoch
seconds). Doubled quotes escape quotes inside quoted texts. Nothing between two
commas is a NULL, two quotes are an empty text. Titles and tags may hold line
breaks, so one catalog or tag file is read by one task; deliver large ones in parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

_MOVIES_CSV = StructType(
    [StructField("movieid", LongType()), StructField("title", StringType()), StructField("genres", StringType())]
)
_RATINGS_CSV = StructType(
    [
        StructField("userid", LongType()),
        StructField("movieid", LongType()),
        StructField("rating", DoubleType()),
        StructField("epoch", LongType()),
    ]
)
_TAGS_CSV = StructType(
    [
        StructField("userid", LongType()),
        StructField("movieid", LongType()),
        StructField("tag", StringType()),
        StructField("epoch", LongType()),
    ]
)


SCHEMAS = {"movies": _MOVIES_CSV, "tags": _TAGS_CSV, "ratings": _RATINGS_CSV}

# Spark reads both empty fields and empty texts as NULL unless NULL has a text of its own.
_NULL = "\x00NULL\x00"
_FORMAT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def parse_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The typed fields of each record of a 'movies', 'tags' or 'ratings' file, and ``record``.

    ``record`` is NULL for readable records. Of one with an unreadable id, number or
    time, or with a field too many or too few, it is the text as delivered.
    """
    schema = StructType([*SCHEMAS[kind].fields, StructField("record", StringType())])
    options = {**_FORMAT, "columnNameOfCorruptRecord": "record", "nullValue": _NULL}
    rows = spark.read.schema(schema).options(**options).csv(path, header=True, multiLine=kind != "ratings")
    if "epoch" in schema.names:
        rows = rows.withColumn("time", F.timestamp_seconds("epoch")).drop("epoch")
    # Spark checks only fields that a job takes, so the record takes nothing, but from all of them.
    nothing = F.substring(F.concat_ws("", *(name for name in rows.columns if name != "record")), 1, 0)
    return rows.withColumn("record", F.concat(F.regexp_replace("record", r"[\r\n]+\z", ""), nothing))


def _readable(rows: DataFrame) -> DataFrame:
    return rows.where("record is null").drop("record")


def rejected_csv_records(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The unreadable records of a 'movies', 'ratings' or 'tags' file, as delivered."""
    return parse_csv(spark, path, kind).where("record is not null").select("record")


def load_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """movies.csv as a raw catalog: movieid, title, genres."""
    return _readable(parse_csv(spark, path, "movies"))


def load_ratings_csv(spark: SparkSession, path: str, load_batch: int = 1) -> DataFrame:
    """ratings.csv as rating-log rows tagged with the file's ``load_batch``."""
    return _readable(parse_csv(spark, path, "ratings")).withColumn("load_batch", F.lit(load_batch).cast("int"))


def load_tags_csv(spark: SparkSession, path: str) -> DataFrame:
    """tags.csv as tag-log rows."""
    return _readable(parse_csv(spark, path, "tags"))
