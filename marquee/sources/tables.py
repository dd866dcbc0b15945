"""Typed scans of the raw feeds and keyed lookups on stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from marquee.schemas import RAW_TABLES
from marquee.session import table_path
from marquee.sources.batches import commits_folder, rows_after
from marquee.sources.paths import exists


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the raw feed ``name`` (e.g. 'rating_log') from the folder ``root``.

    The schema is declared, never inferred; the scan stays lazy so that
    Catalyst prunes columns and pushes filters into the Parquet reader. Of a table
    that was loaded from CSV files, the readable records of finished loads count.
    """
    path, schema = table_path(root, name), RAW_TABLES[name]
    if exists(spark, commits_folder(path)):
        loaded = StructType([*schema.fields, StructField("rejected", BooleanType())])
        return rows_after(spark, path, loaded, -1).where("not rejected").drop("rejected")
    return spark.read.schema(schema).parquet(path)


def scan_table(
    spark: SparkSession, path: str, schema: StructType, columns: Sequence[str] | None = None
) -> DataFrame:
    """Typed scan of a stored table, optionally of some columns only."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*columns) if columns else df


def lookup_by_key(
    df: DataFrame, key: str, value, columns: Sequence[str] | None = None
) -> DataFrame:
    """Rows whose ``key`` equals ``value``.

    On a table clustered by ``key`` the equality reaches the Parquet reader as
    a pushed filter, and row groups whose min/max exclude the value are skipped.
    """
    rows = df.where(F.col(key) == F.lit(value))
    return rows.select(*columns) if columns else rows
