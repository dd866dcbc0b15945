"""Stored keyed tables on plain Parquet: clustered writes and upserts.

A stored table is a folder of Parquet files clustered (range-partitioned and
sorted) by its key, so per-key reads skip most row groups. An upsert never
overwrites the table it reads: it writes a new version to a new folder and
returns it, which keeps reruns and concurrent readers safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_clustered(
    df: DataFrame,
    path: str,
    cluster_by: Sequence[str],
    mode: str = "errorifexists",
    num_files: int | None = None,
) -> None:
    """Write ``df`` range-partitioned and sorted by ``cluster_by``.

    Range partitioning samples all cluster columns, so a hot leading key (a
    blockbuster movie) is split across several files by the next column
    instead of landing in one task. ``num_files`` sets the number of ranges;
    by default it is ``spark.sql.shuffle.partitions``, which adaptive
    execution may lower for small data but never raises, so size it (or the
    setting) to the data for very large tables.
    """
    cols = list(cluster_by)
    ranged = df.repartitionByRange(num_files, *cols) if num_files else df.repartitionByRange(*cols)
    ranged.sortWithinPartitions(*cols).write.mode(mode).parquet(path)


def upsert(stored: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Incoming rows replace stored rows with the same key; new keys are added.

    ``incoming`` must already hold one row per key.
    """
    keys = list(key)
    kept = stored.join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming)


def write_version(
    spark: SparkSession, df: DataFrame, path: str, cluster_by: Sequence[str], num_files: int | None = None
) -> DataFrame:
    """Write ``df`` as a new table version at ``path`` and return a scan of it."""
    write_clustered(df, path, cluster_by, num_files=num_files)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
