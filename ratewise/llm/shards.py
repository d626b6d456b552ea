"""Shuffle a table of any size into shards, in two passes.

The first pass scatters the records into buckets that fit in memory; seeded
hashes choose the shard and the bucket.  The second pass shuffles every bucket
(Fisher-Yates) and lays the buckets of a shard end to end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

BUCKET_BYTES = 8 << 20


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard that draws the highest number for ``key``; one shard more only takes keys into itself."""
    draws = [F.struct(F.xxhash64(F.lit(seed), key, F.lit(i)).alias("draw"), F.lit(i).alias("shard")) for i in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def record_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 8


def shuffle_records(documents: DataFrame, shards: int = 24, seed: int = 42, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every row of ``documents`` (doc_id, text, ...) as ``record``, with its ``shard`` and its ``slot`` there from 0.

    The doc_id alone decides the shard.  The bucket also depends on the text, so
    rows that share an id spread out; only repeated rows stay together.
    """
    total = documents.agg(F.sum(record_bytes(F.col("text")))).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    draw = F.xxhash64(F.lit(seed + 1), "doc_id", "text")
    scattered = documents.select(shard_of(F.col("doc_id"), shards, seed).alias("shard"), draw.alias("draw"),
                                 F.pmod(draw, F.lit(buckets)).alias("bucket"), F.struct("*").alias("record"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = scattered.groupBy("shard", "bucket").count() \
        .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))
    by_draw = lambda a, b: F.when(a["draw"] < b["draw"], -1).when(a["draw"] > b["draw"], 1).otherwise(0)
    filled = scattered.groupBy("shard", "bucket").agg(F.collect_list(F.struct("draw", "record")).alias("records"))
    # Sorted first, so that a lost task's second run gives the same order.
    mixed = filled.join(begins, ["shard", "bucket"]) \
        .select("shard", "begin", F.shuffle(F.array_sort("records", by_draw), seed).alias("records"))
    return mixed.select("shard", "begin", F.posexplode_outer("records").alias("place", "drawn")) \
        .select("shard", (F.col("begin") + F.col("place")).alias("slot"), "drawn.record")


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard, its records in slot order."""
    shuffled.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def assign_shards(documents: DataFrame, shards: int = 24, seed: int = 42) -> DataFrame:
    """Where ``shuffle_records`` puts each record, with its size, its checksum and its shard if there were one more."""
    text = F.coalesce("record.text", F.lit(""))
    return shuffle_records(documents, shards, seed).select(
        "record.doc_id", record_bytes(F.col("record.text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("record.doc_id"), shards + 1, seed).alias("grown_shard"))
