"""Placing documents in shards by jump consistent hashing.

A document's shard follows from its id and the number of shards alone. Its key
drives a sequence of ever longer jumps over the shard numbers; the last landing
place below the number of shards is its shard. One shard more changes only the
documents whose next jump lands on it, so no table of places is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_table

SHARDS = 24


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key`` among ``shards``, from 0.

    The n-th jump goes from b to floor((b + 1) / r), r being a uniform number in
    (0, 1] that the key and n decide.
    """
    def leap(state: Column, step: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1
        landed = F.floor((state["next"] + 1) * F.lit(float(1 << 31)) / draw)
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("at"), landed.cast("long").alias("next"))
        )

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(shards + 1)), start, leap, lambda state: state["at"]
    ).cast("int")


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each document's shard, its place there, and its shard if one is added.

    Returns doc_id, size (bytes of the text and 8 more), text_crc32, law
    (``key``: the id and the number of shards decide), shard, slot (from 0
    without gaps) and grown_shard. Null texts count as empty; rows with a null or
    repeated doc_id share one shard and have slots of their own. Other columns
    are ignored.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    placed = documents.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    # Slots are numbered within parts of a shard, each after the parts before it.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit(7)), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")
    )
    inner = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    numbered = placed.withColumn("inner", F.row_number().over(inner) - 1)
    return numbered.join(counts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "law", "shard",
        (F.col("earlier") + F.col("inner")).cast("long").alias("slot"), "grown_shard",
    )


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the documents as Parquet, one folder ``shard=N`` for each shard."""
    documents.withColumn("shard", jump_shard(F.col("doc_id"), shards)).write.partitionBy(
        "shard"
    ).parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place among 24 shards, and where it goes with one more."""
    return assign_shards(read_table(spark, root, "documents"))
