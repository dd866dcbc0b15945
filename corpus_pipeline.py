"""From a crawled corpus to packed training rows, in five steps.

Each step takes (spark, docs, folder of tables), works on all documents that the
step before kept, and is written as Parquet before the next one reads it. All
steps but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.decontamination import drop_contaminated
from marquee.llm.language import keep_identified, learn_field
from marquee.llm.mixing import in_mixed_order
from marquee.llm.near_duplicates import drop_near_duplicates
from marquee.llm.packing import pack_tokens, read_ranks
from marquee.llm.tables import stored
from marquee.session import table_path


def identify_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents in no language, such as empty ones and those without letters."""
    return keep_identified(docs, learn_field(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(table_path(tables, "benchmark")))


def interleave_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Sort the documents so that every stretch mixes the sources by their weights."""
    return in_mixed_order(docs)


def pack_token_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenize the documents and pack stretches of the mixed order into rows of one length.

    Stored files are not read in their order, so the mix is made again here. Sorting
    the packed rows by mix_position gives the mixed order.
    """
    return pack_tokens(in_mixed_order(docs, place="mix_position"), read_ranks(), place="mix_position")


STAGES = [
    ("languages", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", interleave_sources),
    ("packing", pack_token_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all steps to the table ``documents`` and return the packed rows."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, step in STAGES:
        docs = stored(step(spark, docs, tables), f"corpus-{name}")
    return docs
