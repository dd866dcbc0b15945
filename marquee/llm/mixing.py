"""Interleaving document sources in proportion to target weights.

Each source's documents are dealt into blocks. As in proportionate-fair (Pfair)
scheduling, block j of a source with weight w may take an output slot from
floor(j / w) on and must have one by ceil((j + 1) / w). Filling every slot with
the released block whose deadline is earliest keeps each source less than one
block away from its share after every slot.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marquee.llm.tables import stored
from marquee.session import table_path, work_dir

BLOCK_DOCS = 16
#: Slots that the weights are rounded to: so many that rounding adds up to no block in any corpus.
PERIOD = 1 << 40
#: Slots of the schedule that the driver holds at a time.
_PLAN_ROWS = 1_000_000
#: Documents that one task numbers, about.
_GROUP_DOCS = 1000
_ADDED = ("mix_block", "mix_slot", "mix_place", "mix_on_target")


def slot_shares(weights: dict[str | None, float], period: int = 1000) -> dict[str | None, int]:
    """Whole slots of each source in a period, by largest remainder; every source gets one at least."""
    period = max(period, 10 * len(weights))
    if not weights or min(weights.values()) <= 0:
        raise ValueError("weights must be positive")
    total = sum(weights.values())
    exact = {source: weight / total * period for source, weight in weights.items()}
    slots = {source: max(1, int(share)) for source, share in exact.items()}
    order = sorted(exact, key=lambda s: (slots[s] - exact[s], str(s)))
    left = period - sum(slots.values())
    for k in range(max(0, left)):
        slots[order[k % len(order)]] += 1
    return slots


def schedule(slots: dict[str | None, int], blocks: dict[str | None, int] | None = None) -> Iterator[tuple[str | None, int, int]]:
    """(source, turn, slot) of each source's ``blocks``, earliest deadline first; of one period if not given."""
    period, blocks = sum(slots.values()), blocks or slots
    sources = list(slots)
    waiting = [(0, rank, 0) for rank, source in enumerate(sources) if blocks[source]]
    heapify(waiting)
    ready, slot = [], 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, rank, turn = heappop(waiting)
            heappush(ready, (-(-(turn + 1) * period // slots[sources[rank]]), rank, turn))
        _, rank, turn = heappop(ready)
        yield sources[rank], turn, slot
        if turn + 1 < blocks[sources[rank]]:
            heappush(waiting, ((turn + 1) * period // slots[sources[rank]], rank, turn + 1))
        slot += 1


def _plan(spark: SparkSession, slots: dict[str | None, int], blocks: dict[str | None, int]) -> tuple[DataFrame, dict[str | None, int]]:
    """The schedule as one table (_source, _turn, _slot), and the slot of each source's last block."""
    path, ends, schema = work_dir(spark, "mix-plan"), {}, "_source string, _turn long, _slot long"
    spark.createDataFrame([], schema).write.parquet(path)
    for part in batched(schedule(slots, blocks), _PLAN_ROWS):
        ends.update((source, slot) for source, _, slot in part)
        columns = [pa.array([source for source, _, _ in part], pa.string()), *(pa.array(array("q", [row[k] for row in part])) for k in (1, 2))]
        spark.createDataFrame(pa.table(columns, ["_source", "_turn", "_slot"])).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path), ends


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, block_docs: int = BLOCK_DOCS, period: int = PERIOD) -> DataFrame:
    """Give every document a place in the mix; sorting by slot and place gives the mixed order.

    Adds to the columns of ``docs``: mix_block (number of the block in its source),
    mix_slot, mix_place (position in the block) and mix_on_target, which is true as
    long as no source has run out. After that the others go on by their schedule, so
    no document is left out or repeated. These columns replace those of the same name.

    ``block_docs`` is the caller's choice: sources keep to their weights to within one
    block, and the driver plans every block, some 500,000 a second. For billions of
    documents take larger blocks.

    Without ``weights`` a source weighs the square root of its number of documents,
    which keeps a dominant source from drowning the rest. Sources that ``weights``
    leaves out fail the call. A null source is a source of its own. An empty table
    stays empty.
    """
    counts = {r.source: r["count"] for r in docs.groupBy("source").count().collect()}
    weights = {s: counts[s] ** 0.5 for s in sorted(counts, key=str)} if weights is None else {s: w for s, w in weights.items() if s in counts}
    if missing := counts.keys() - weights.keys():
        raise ValueError(f"no weight for the sources {sorted(map(str, missing))}")
    slots = slot_shares(weights, period) if counts else {}
    turns, ends = _plan(docs.sparkSession, slots, {s: counts[s] // block_docs + 1 for s in slots})

    # Numbers within a source come from many small groups and their offsets, so
    # no task sees a whole source.
    groups = max(1, max(counts.values(), default=1) // _GROUP_DOCS)
    draw = F.xxhash64("doc_id", F.lit(11))
    keyed = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "source", draw.alias("_draw"), F.pmod(draw, F.lit(groups)).alias("_group"))
    sizes = keyed.groupBy("source", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("source").alias("_s"), F.col("_group").alias("_g"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    offsets = stored(offsets, "mix-offsets")

    inner = F.row_number().over(Window.partitionBy("source", "_group").orderBy("_draw", "doc_id")) - 1
    numbered = keyed.withColumn("_inner", inner).join(offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_group") == F.col("_g")))
    number = F.col("_before") + F.col("_inner")
    placed = numbered.withColumns({"mix_block": F.floor(number / block_docs), "mix_place": (number % block_docs).cast("int")})
    placed = placed.join(turns, F.col("source").eqNullSafe(F.col("_source")) & (F.col("mix_block") == F.col("_turn")))
    return placed.withColumn("mix_slot", F.col("_slot")).select(*(F.col("_row")[c].alias(c) for c in docs.columns if c not in _ADDED), *_ADDED[:3], (F.col("_slot") < min(ends.values(), default=0)).alias(_ADDED[3]))


def in_mixed_order(docs: DataFrame, weights: dict[str | None, float] | None = None, place: str | None = None) -> DataFrame:
    """The rows of ``docs``, all of them, sorted into the mixed order; ``place`` names a column for it."""
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"))
    places = [(F.col("mix_slot") * BLOCK_DOCS + F.col("mix_place")).alias(place)] if place else []
    return mix_sources(rows, weights).orderBy("mix_slot", "mix_place").select("row.*", *places)


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Place of each row of ``documents`` in a mix of its sources."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "source")
    return mix_sources(docs)
