"""Tables that grow by numbered batches, on plain Parquet folders, and survive a crash at any point.

Streams add their micro-batches this way, and loads their files. Each attempt at a batch writes a folder of its own,
``<table>/batch_id=N/attempt=A``. Then one small record with the batch, the attempt
and its row count commits it. Readers take committed attempts only, and a replay
after a restart skips a batch only if its record is there, so every batch counts
exactly once. Nothing is renamed, which object stores could not do at once.

``merge_batches`` copies finished micro-batches into few large files, and their
records into one table. From then on readers look at nothing else of these batches.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marquee.sources.paths import children, exists, hadoop_path

COMMIT = "batch_id long, attempt string, n long"
_MERGE = "first long, last long, attempt string, n long"
#: Records that one folder holds, so that readers can pass over those of merged batches.
_RECORDS = 1000
ROWS_PER_FILE = 5_000_000


def commits_folder(table: str) -> str:
    return f"{table.rstrip('/')}_commits"


def _merged_folder(table: str) -> str:
    return f"{table.rstrip('/')}_merged"


def _record(table: str, batch_id: int) -> str:
    return f"{commits_folder(table)}/{batch_id // _RECORDS}/batch-{batch_id}.json"


def is_committed(spark: SparkSession, table: str, batch_id: int) -> bool:
    """Whether the batch has a complete record; one that a crash cut short does not count."""
    path = _record(table, batch_id)
    return exists(spark, path) and spark.read.schema(COMMIT).json(path).where("attempt is not null and n is not null").count() > 0


def _write_record(spark: SparkSession, path: str, **fields) -> None:
    path, fs = hadoop_path(spark, path)
    out = fs.create(path, True)
    out.write(bytearray(json.dumps(fields), "utf-8"))
    out.close()


def commit(spark: SparkSession, table: str, batch_id: int, attempt: str, n: int) -> None:
    _write_record(spark, _record(table, batch_id), batch_id=batch_id, attempt=attempt, n=n)


def publish_batch(spark: SparkSession, df: DataFrame, table: str, batch_id: int, split_by: str | None = None) -> bool:
    """Write ``df`` as batch ``batch_id`` of ``table`` unless it is committed already.

    Rows that differ in the column ``split_by`` go to folders of their own. Returns
    True when this call committed the batch.
    """
    if is_committed(spark, table, batch_id):
        return False
    attempt = uuid.uuid4().hex
    folder = f"{table.rstrip('/')}/batch_id={batch_id}/attempt={attempt}"
    df.write.parquet(folder, partitionBy=split_by)
    commit(spark, table, batch_id, attempt, spark.read.schema(df.schema).parquet(folder).count())
    return True


def _finished_merges(spark: SparkSession, table: str) -> list[Row]:
    log = f"{_merged_folder(table)}/log"
    return spark.read.schema(_MERGE).json(log).where("n is not null").collect() if exists(spark, log) else []


def merges(spark: SparkSession, table: str) -> list[Row]:
    """The finished merges that readers take, newest batches first. No two hold the same batch."""
    taken: list[Row] = []
    for merge in sorted(_finished_merges(spark, table), key=lambda m: (-m.last, m.first, m.attempt)):
        if not taken or merge.last < taken[-1].first:
            taken.append(merge)
    return taken


def _newer_commits(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    """(batch_id, attempt, n) of the micro-batches committed after ``batch_id``."""
    folder = commits_folder(table)
    parts = [part for part in children(spark, folder) if part.isdigit() and int(part) >= (batch_id + 1) // _RECORDS]
    if not parts:
        return spark.createDataFrame([], COMMIT)
    records = spark.read.schema(COMMIT).json([f"{folder}/{part}" for part in parts])
    return records.where("attempt is not null and n is not null").where(F.col("batch_id") > batch_id)


def commits(spark: SparkSession, table: str) -> DataFrame:
    """(batch_id, attempt, n) of the committed micro-batches, merged ones included."""
    merged = merges(spark, table)
    newer = _newer_commits(spark, table, merged[0].last if merged else -1)
    return reduce(DataFrame.unionByName, (spark.read.schema(COMMIT).parquet(f"{_merged_folder(table)}/{m.attempt}/commits") for m in merged), newer)


def _attempts(spark: SparkSession, table: str, schema: StructType, done: list) -> DataFrame:
    folders = [f"{table.rstrip('/')}/batch_id={r.batch_id}/attempt={r.attempt}" for r in done]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*folders).select(schema.fieldNames())


def batch_rows(spark: SparkSession, table: str, schema: StructType, batch_id: int) -> DataFrame:
    """The rows of one micro-batch; none if it is not committed. No other batch is looked at."""
    known = is_committed(spark, table, batch_id)
    return _attempts(spark, table, schema, spark.read.schema(COMMIT).json(_record(table, batch_id)).collect() if known else [])


def rows_after(spark: SparkSession, table: str, schema: StructType, batch_id: int) -> DataFrame:
    """The rows of the micro-batches committed after ``batch_id``, which should be few."""
    return _attempts(spark, table, schema, _newer_commits(spark, table, batch_id).collect())


def _merged_rows(spark: SparkSession, table: str, schema: StructType, merged: list[Row]) -> list[DataFrame]:
    return [spark.read.schema(schema).parquet(f"{_merged_folder(table)}/{m.attempt}/rows") for m in merged]


def committed_rows(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows of all committed micro-batches; ``schema`` includes batch_id."""
    if merged := merges(spark, table):
        return reduce(DataFrame.unionByName, _merged_rows(spark, table, schema, merged), rows_after(spark, table, schema, merged[0].last))
    done = commits(spark, table)
    if not exists(spark, table):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields, StructField("attempt", StringType())])).parquet(table)
    return rows.join(done, ["batch_id", "attempt"], "left_semi").select(schema.fieldNames())


def merge_batches(spark: SparkSession, table: str, schema: StructType, rows_per_file: int = ROWS_PER_FILE) -> bool:
    """Copy the finished micro-batches into few large files; returns whether there were any to merge.

    The newest micro-batch stays as it is, since the stream may still repeat it; the
    stream can go on meanwhile. Earlier merges that hold no more rows than the new one
    are taken into it, so their number stays small. A merge that breaks off has no
    effect. Files are only added: ``merged_files`` names those that nobody reads now.
    """
    merged = merges(spark, table)
    new = _newer_commits(spark, table, merged[0].last if merged else -1).orderBy("batch_id").collect()[:-1]
    if not new:
        return False
    first, n, older = new[0].batch_id, sum(r.n for r in new), []
    while merged and merged[0].n <= n:
        older.append(merged.pop(0))
        first, n = older[-1].first, n + older[-1].n
    attempt = uuid.uuid4().hex
    folder = f"{_merged_folder(table)}/{attempt}"
    rows = reduce(DataFrame.unionByName, _merged_rows(spark, table, schema, older), _attempts(spark, table, schema, new))
    rows.repartition(max(1, -(-n // rows_per_file))).write.parquet(f"{folder}/rows")
    commits(spark, table).where(F.col("batch_id").between(first, new[-1].batch_id)).coalesce(1).write.parquet(f"{folder}/commits")
    _write_record(spark, f"{_merged_folder(table)}/log/{attempt}.json", first=first, last=new[-1].batch_id, attempt=attempt, n=n)
    return True


def merged_files(spark: SparkSession, table: str) -> DataFrame:
    """Paths that merges have replaced, for the storage's own clean-up. No reader that starts now needs them."""
    merged = merges(spark, table)
    if not merged:
        return spark.createDataFrame([], "path string")
    done = commits(spark, table).where(F.col("batch_id") <= merged[0].last)
    record = F.concat_ws("/", F.lit(commits_folder(table)), F.floor(F.col("batch_id") / _RECORDS), F.concat(F.lit("batch-"), "batch_id", F.lit(".json")))
    data = F.concat(F.lit(f"{table.rstrip('/')}/batch_id="), "batch_id")
    old = [(f"{_merged_folder(table)}/{m.attempt}",) for m in _finished_merges(spark, table) if m not in merged]
    return done.select(F.explode(F.array(record, data)).alias("path")).union(spark.createDataFrame(old, "path string"))
