"""Tag loads: each (user, movie, tag, time) occurrence is one fact, kept once."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.schemas import TAGS_KEY


_BLANKS = re.compile(r"[\x00-\x20]+")


@F.pandas_udf(StringType())
def spelling_key(tags: pd.Series) -> pd.Series:
    """What spellings of one tag have in common: lower case, composed accents, single inner blanks."""
    return tags.map(lambda tag: _BLANKS.sub(" ", unicodedata.normalize("NFC", tag.lower())).strip(" "))


def unify_spellings(tags: DataFrame) -> DataFrame:
    """Tag rows with ``clean_tag``, the most used spelling of their tag; ties go to the lowest text.

    Spark has no Unicode composition, so that step runs in Python, once per
    distinct text. Only texts that change are joined back to the rows.
    """
    spellings = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n")).withColumn("_key", spelling_key("tag"))
    best = spellings.groupBy("_key").agg(F.min_by("tag", F.struct(-F.col("n"), "tag")).alias("clean_tag"))
    changed = spellings.join(best, "_key").where("tag <> clean_tag").select("tag", "clean_tag")
    return tags.join(changed, "tag", "left").select(*TAGS_KEY, F.coalesce("clean_tag", "tag").alias("clean_tag"))


def _is_valid_tag_row():
    return F.col("tag").isNotNull() & F.col("time").isNotNull()


def tag_rows(tag_log: DataFrame) -> DataFrame:
    """Distinct (userid, movieid, tag, time) of rows with a tag and a time.

    Tag text is kept byte for byte: no case folding, trimming or Unicode
    normalization, so differently typed forms of one phrase stay apart.
    """
    return tag_log.where(_is_valid_tag_row()).select(*TAGS_KEY).distinct()


def tag_occurrences(tag_log: DataFrame) -> DataFrame:
    """Valid tag-log rows without merging exact repeats.

    Questions about whether a movie or user has any tag row give the same
    answer on these rows as on ``tag_rows`` and save its four-column shuffle.
    """
    return tag_log.where(_is_valid_tag_row()).select(*TAGS_KEY)


def rejected_tags(tag_log: DataFrame) -> DataFrame:
    """Tag-log rows without a tag or a time, which cannot be keyed."""
    reason = F.when(F.col("tag").isNull(), F.lit("null_tag")).otherwise(F.lit("null_time"))
    return tag_log.where(~_is_valid_tag_row()).withColumn("reason", reason)
