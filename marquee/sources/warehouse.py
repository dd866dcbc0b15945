"""The stored tables of one load, which jobs can read instead of the raw feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import MOVIES, RATINGS, TAGS


@dataclass(frozen=True)
class Warehouse:
    """Paths of the stored tables of one load."""

    movies: str
    ratings_by_user: str
    ratings_by_movie: str
    tags_by_user: str
    tags_by_movie: str
    rating_rejects: str
    tag_rejects: str

    @classmethod
    def under(cls, base: str) -> "Warehouse":
        base = base.rstrip("/")
        return cls(*(f"{base}/{name}" for name in cls.__dataclass_fields__))

    def movies_df(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MOVIES).parquet(self.movies)

    def ratings_df(self, spark: SparkSession, by: str = "user") -> DataFrame:
        path = self.ratings_by_user if by == "user" else self.ratings_by_movie
        return spark.read.schema(RATINGS).parquet(path)

    def tags_df(self, spark: SparkSession, by: str = "user") -> DataFrame:
        path = self.tags_by_user if by == "user" else self.tags_by_movie
        return spark.read.schema(TAGS).parquet(path)
