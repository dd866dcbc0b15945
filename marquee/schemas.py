"""Declared schemas and key columns of the raw feeds and of the stored tables.

Every read declares its schema, so nothing is inferred and a feed that
changes shape fails loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw feeds, as delivered.
MOVIES_RAW = _struct(("movieid", LongType()), ("title", StringType()), ("genres", StringType()))
RATING_LOG = _struct(
    ("userid", LongType()),
    ("movieid", LongType()),
    ("rating", DoubleType()),
    ("time", TimestampType()),
    ("load_batch", IntegerType()),
)
TAG_LOG = _struct(
    ("userid", LongType()), ("movieid", LongType()), ("tag", StringType()), ("time", TimestampType())
)
RATING_ANSWERS = _struct(("userid", LongType()), ("movieid", LongType()), ("answer", StringType()))
SENSOR_MESSAGES = _struct(("seq", LongType()), ("received", TimestampType()), ("value", StringType()))
SENSOR_READINGS = _struct(("sensorid", StringType()), ("time", StringType()), ("temperature", DoubleType()))

RAW_TABLES = {
    "movies_raw": MOVIES_RAW,
    "rating_log": RATING_LOG,
    "tag_log": TAG_LOG,
    "rating_answers": RATING_ANSWERS,
    "sensor_messages": SENSOR_MESSAGES,
    "sensor_readings": SENSOR_READINGS,
}

# Stored tables written by the load jobs.
MOVIES = _struct(
    ("movieid", LongType()),
    ("title", StringType()),
    ("genres", ArrayType(StringType(), True)),
    ("year", IntegerType()),
)
RATINGS = _struct(
    ("userid", LongType()), ("movieid", LongType()), ("rating", DoubleType()), ("time", TimestampType())
)
TAGS = TAG_LOG
READINGS = _struct(
    ("seq", LongType()),
    ("sensorid", StringType()),
    ("temperature", DoubleType()),
    ("time", TimestampType()),
    ("reading_id", StringType()),
    ("batch_id", LongType()),
)

# Unique keys of the stored tables.
MOVIES_KEY = ("movieid",)
RATINGS_KEY = ("userid", "movieid")
TAGS_KEY = ("userid", "movieid", "tag", "time")
READINGS_KEY = ("seq",)
