"""Intermediate tables and samples that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marquee.session import work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder on the cluster's shared storage and read it back.

    Later steps start from the files, so a lost executor costs no more than
    its own tasks, and Spark knows the table's size when it picks a join.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_remainder(doc_id: str | Column, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a stable split of the documents."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string")) % modulus


def row_key() -> Column:
    """A hash of doc_id and text, which tells rows apart where ids are missing or repeat."""
    return F.xxhash64("doc_id", "text")


def labelled_sample(df: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label value, chosen by a hash of doc_id.

    A label with fewer rows gives them all. Only ids and labels are read to
    size the sample, and the same rows are chosen on every run.
    """
    rows = df.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30))
    chosen = F.lit(False)
    for value, count in sorted(counts.items(), key=str):
        chosen |= (F.col(label) == F.lit(value)) & (draw < int((1 << 30) * min(1.0, per_label / count)))
    return rows.where(chosen)


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Hint a broadcast of a stored table of few, narrow rows; a larger one is shuffled as usual."""
    return F.broadcast(df) if df.count() <= max_rows else df
