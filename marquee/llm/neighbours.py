"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (random signs and fast Hadamard transforms) is applied to
each unit vector, which then belongs to the signed axis nearest to it. Vectors with
a large inner product often share an axis. A bucket is a pair of axes from two
rotations; several pairs of rotations give several tables, in each of which a query
looks at the buckets nearest to it. Everything found is ranked by exact inner products.

Candidates are hashed among those of about their length, so that a nearer direction
means a larger inner product. Unusual lengths that few candidates have are compared in
full, and so is every query that finds too few neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from marquee.llm.tables import stored
from marquee.session import table_path

NEIGHBOURS = 20
TABLES = 8
#: Axes of a table's first rotation that a query looks at. Those of the second are free.
FIRST_AXES = 24
#: Candidates, and queries, that a task compares at once, about; larger groups are split.
BLOCK_ROWS, BLOCK_QUERIES = 4096, 65_536


def bucket_share(vectors: int) -> float:
    """The share of each table's buckets that a query looks at, by the number of vectors.

    The more vectors there are, the nearer are the neighbours and the fewer buckets hold
    them: 8.5 % of the buckets for 2,000 vectors, 1.1 % for a million.
    """
    return min(1.0, 0.085 * (2000 / max(vectors, 1)) ** (1 / 3))


def axis_scores(vectors: np.ndarray, rotation: int) -> np.ndarray:
    """How near each rotated vector is to each signed axis, 2 * axis + (1 if negative), as a cosine."""
    size = 1 << max(1, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors
    for flip in np.random.default_rng(rotation).choice([-1.0, 1.0], (3, size)):
        turned *= flip
        width = 1
        while width < size:  # fast Hadamard transform
            pair = turned.reshape(len(vectors), -1, 2, width)
            turned = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], axis=2).reshape(len(vectors), size)
            width *= 2
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    return np.stack([turned, -turned], axis=2).reshape(len(vectors), -1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _nearest_pairs(first: np.ndarray, second: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """(vector, first axis, second axes) of that share of all pairs of axes, but one at least, that is nearest to each vector."""
    probes = max(1, round(share * first.shape[1] * second.shape[1]))
    axes = np.argsort(-first, axis=1, kind="stable")[:, :FIRST_AXES]
    total = np.take_along_axis(first, axes, 1)[:, :, None] + second[:, None, :]
    flat = total.reshape(len(first), -1)
    near = np.zeros(flat.shape, bool)
    np.put_along_axis(near, np.argpartition(-flat, min(probes, flat.shape[1]) - 1, axis=1)[:, :probes], True, 1)
    near = near.reshape(total.shape)
    row, place = np.nonzero(near.any(axis=2))
    lists = near[row, place]
    return row, axes[row, place], pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lists.sum(axis=1))), pa.int32()), pa.array(np.nonzero(lists)[1], pa.int32()))


def _hashed(vectors: DataFrame, share: float, tables: int) -> DataFrame:
    """(bucket, seconds, span, vec_id, embedding) for each table and first axis of each (span, vec_id, embedding).

    ``bucket`` names the table and the axis, ``seconds`` the axes of the table's second rotation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                matrix = _matrix(part.column(2))
                for table in range(tables):
                    row, axis, seconds = _nearest_pairs(axis_scores(matrix, 2 * table), axis_scores(matrix, 2 * table + 1), share)
                    rows = pa.array(row)
                    yield pa.RecordBatch.from_arrays([pa.array(axis + (table << 20), pa.int64()), seconds, *(c.take(rows) for c in part.columns)], ["bucket", "seconds", "span", "vec_id", "embedding"])

    return vectors.select("span", "vec_id", "embedding").mapInArrow(run, "bucket long, seconds array<int>, span int, vec_id long, embedding array<float>")


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without null, zero and non-finite vectors and rows without an id."""
    plain = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return plain.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, tables: int = TABLES, share: float | None = None) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product found for each query.

    Returns query_id, rank (from 1), vec_id and score, in double precision. Ties go
    to the smaller vec_id; a query is not its own neighbour. Unusable vectors (null,
    zero, not finite) and those of another length than most take no part. Rows that
    repeat a vec_id count once. A query gets fewer than ``k`` rows only if there are
    no more. Empty tables give an empty result. ``share`` is the share of the buckets
    that a query looks at, by default ``bucket_share`` of the number of vectors.
    """
    schema = "query_id long, vec_id long, score double"
    usable = usable_vectors(vectors)
    common = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema).selectExpr("query_id", "1 rank", "vec_id", "score")
    usable = usable.where(F.size("embedding") == common.n)
    queries = usable_vectors(queries).where(F.size("embedding") == common.n).dropDuplicates(["vec_id"])
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") ** 2))
    longest = usable.agg(F.max(norm)).first()[0]

    # Of many copies of one vector, only those with the smallest ids can be answers.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = usable.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    # Lengths of one span differ by a factor of 2 ** 0.25 at most.
    candidates = candidates.withColumn("span", F.rint(4 * F.log2(norm)).cast("int"))
    sizes = {r.span: r["count"] for r in candidates.groupBy("span").count().collect()}
    main = max(sizes, key=lambda span: (sizes[span], span))
    few = F.col("span").isin([span for span, size in sizes.items() if span != main and size <= BLOCK_ROWS])
    in_full = [F.lit(-1).cast("long").alias("bucket"), F.array(F.lit(0)).alias("seconds")]
    columns = ["span", "vec_id", "embedding"]
    held = stored(_hashed(candidates.where(~few), 0, tables).union(candidates.where(few).select(*in_full, *columns)), "neighbour-buckets")
    queries = queries.withColumn("span", F.lit(0))
    asked = _hashed(queries, bucket_share(sum(sizes.values())) if share is None else share, tables).union(queries.select(*in_full, *columns))
    parts = -(-queries.count() // BLOCK_QUERIES)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            second = left["seconds"].combine_chunks().flatten().to_numpy()
            order = np.argsort(second, kind="stable")
            axes, begins = np.unique(second[order], return_index=True)
            ids, rows = left["vec_id"].to_numpy()[order], _matrix(left["embedding"].combine_chunks())[order]
            for low in range(0, len(right), 512):
                part = right.slice(low, 512)
                asks, wanted = part["vec_id"].to_numpy(), _matrix(part["embedding"].combine_chunks())
                lists = part["seconds"].combine_chunks()
                looks = np.zeros((len(part), max(int(axes[-1]), pc.max(lists.flatten()).as_py()) + 1), bool)
                looks[np.repeat(np.arange(len(part)), pc.list_value_length(lists)), lists.flatten()] = True
                products = np.full((len(part), len(ids)), -np.inf)
                for axis, begin, end in zip(axes, begins, np.append(begins[1:], len(ids))):
                    near = np.flatnonzero(looks[:, axis])
                    products[near, begin:end] = wanted[near] @ rows[begin:end].T
                products[asks[:, None] == ids] = -np.inf
                # A little slack keeps ties that the matrix product rounds apart.
                least = np.partition(products, -k, axis=1)[:, -k, None] - 1e-9 * longest**2 if len(ids) > k else -np.inf
                query, row = np.nonzero((products >= least) & (products > -np.inf))
                found.append((asks[query], ids[row], (wanted[query] * rows[row]).sum(axis=1)))
        columns = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    def ranked(held: DataFrame, asked: DataFrame) -> DataFrame:
        def every(count: Column | int) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count).cast("long") - 1))

        def one_of(count: Column | int) -> Column:
            return F.pmod(F.xxhash64("vec_id"), F.lit(count).cast("long"))

        # Each part of a bucket's candidates meets each part of the queries in a task of its own.
        blocks = F.broadcast(held.groupBy("bucket", "span").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")))  # a row for each table, axis and span
        row = ["seconds", "vec_id", "embedding"]
        placed = held.join(blocks, ["bucket", "span"]).select("bucket", "span", one_of(F.col("blocks")).alias("block"), every(max(parts, 1)).alias("part"), *row)
        asked = asked.drop("span").join(blocks, "bucket").select("bucket", "span", every(F.col("blocks")).alias("block"), one_of(max(parts, 1)).alias("part"), *row)
        key = ["bucket", "span", "block", "part"]
        near = placed.groupBy(*key).cogroup(asked.toDF(*asked.columns).groupBy(*key)).applyInArrow(compare, schema).distinct()
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    found = stored(ranked(held, asked), "neighbours-found")
    short = queries.join(found.where(F.col("rank") == k), F.col("query_id") == queries.vec_id, "left_anti")
    if short.isEmpty():
        return found
    # One table holds every hashed candidate once.
    everything = held.where(F.col("bucket") < 1 << 20).select(*in_full, F.lit(0).alias("span"), "vec_id", "embedding")
    complete = ranked(everything, short.select(*in_full, *columns))
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").union(complete)


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest rows of ``embeddings`` for every row whose vec_id is divisible by 20."""
    vectors = spark.read.parquet(table_path(tables, "embeddings"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
