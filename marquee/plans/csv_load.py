"""Load delivered CSV files into the tables that every other job reads."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.operators.catalog import normalize_movies
from marquee.session import table_path, work_dir
from marquee.sources.batches import publish_batch, rows_after
from marquee.sources.csv_files import load_movies_csv, parse_csv
from marquee.sources.tables import read_raw

FILES_AT_ONCE = 8
_RECORD = "file string, movieid long, userid long, title string, genres string, tag string, rating double, time timestamp, load_batch int"
_TABLES = {"movies": "movies_raw", "tags": "tag_log", "ratings": "rating_log"}


def _batch_id(load_batch: int | None) -> int:
    """The place of a rating file in its table; a file without a number comes first."""
    if load_batch is not None and load_batch < 0:
        raise ValueError(f"rating files are numbered from 0: {load_batch}")
    return 0 if load_batch is None else load_batch + 1


def load_csv_files(
    spark: SparkSession, movies: str, tags: str, ratings: Mapping[int | None, str], out: str | None = None, strict: bool = False
) -> DataFrame:
    """Load a catalog, a tag and several numbered rating files into the folder ``out``; return all loaded records.

    The other jobs take that folder as their tables. Each file is parsed once and counts
    once: a later call with further rating files adds these, and a call that broke off is
    finished by the next. A file that changed under the number of a loaded one is not
    loaded again. ``rejected_records`` gives what could not be read. With ``strict`` a
    title without a release year fails the load before anything is written.
    """
    out = out or work_dir(spark, "csv-load")
    if strict:
        normalize_movies(load_movies_csv(spark, movies), strict=True).agg(F.max("year")).collect()
    files = [("movies", 0, movies), ("tags", 0, tags), *(("ratings", _batch_id(batch), path) for batch, path in ratings.items())]

    def load(kind: str, batch_id: int, path: str) -> None:
        rows = parse_csv(spark, path, kind).withColumn("rejected", F.col("record").isNotNull())
        if kind == "ratings":
            rows = rows.withColumn("load_batch", F.lit(batch_id - 1 if batch_id else None).cast("int"))
        publish_batch(spark, rows, table_path(out, _TABLES[kind]), batch_id, split_by="rejected")

    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:  # small files leave most of a cluster idle
        list(pool.map(load, *zip(*files)))
    return loaded_records(spark, out)


def loaded_records(spark: SparkSession, root: str) -> DataFrame:
    """The records of the three tables in one, with the columns a file lacks as NULL."""
    tables = (read_raw(spark, root, table).withColumn("file", F.lit(kind)) for kind, table in _TABLES.items())
    return reduce(lambda found, rows: found.unionByName(rows, allowMissingColumns=True), tables, spark.createDataFrame([], _RECORD))


def rejected_records(spark: SparkSession, root: str) -> DataFrame:
    """(file, load_batch, record): the unreadable records of a load, as delivered."""
    schema = StructType.fromDDL("load_batch int, record string, rejected boolean")
    tables = (rows_after(spark, table_path(root, table), schema, -1).where("rejected").select(F.lit(kind).alias("file"), "load_batch", "record") for kind, table in _TABLES.items())
    return reduce(DataFrame.unionByName, tables)
