"""Exact de-duplication by a stream whose keyed state remembers every text ever seen.

The state lives on disk and never expires.  It keeps, for each digest of a
normalised text, the smallest doc_id, the place its text was read from and the
number of rows.  Texts whose digest was seen before are then compared in full,
so even a digest collision would not drop a text.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ratewise.llm.inputs import bounded_broadcast
from ratewise.operators.materialize import checkpoint_dir, keep

#: Keep the state on disk, without reserving megabytes for each of its partitions in advance.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def remember(stream: DataFrame, state: str, out: str) -> None:
    """Run ``stream`` (digest, doc_id, row, place) to its present end and write what became of each digest it touched.

    ``state`` holds the progress and the keyed state: a later run with the same
    folder goes on from there.  Each batch writes its own folder below ``out``,
    so a repeated batch replaces itself.
    """
    spark = stream.sparkSession
    seen = stream.groupBy("digest").agg(F.min(F.struct("doc_id", "row", "place")).alias("first"), F.count("*").alias("n"))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={number}")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        seen.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", state) \
            .trigger(availableNow=True).start().awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def first_copies(spark: SparkSession, marks: str, folder: str) -> DataFrame:
    """(digest, first, n): the state after all rows of the Parquet folder ``marks``."""
    stored = spark.read.parquet(marks)
    remember(spark.readStream.schema(stored.schema).parquet(marks), f"{folder}/state", f"{folder}/seen")
    if stored.isEmpty():
        return stored.groupBy("digest").agg(F.min(F.struct("doc_id", "row", "place")).alias("first"), F.count("*").alias("n"))
    return spark.read.parquet(f"{folder}/seen").groupBy("digest").agg(F.min("first").alias("first"), F.max("n").alias("n"))


def exact_dedup(documents: DataFrame, digest=sha256) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text), dropped ones too.

    Of rows whose normalised texts are equal, the one with the smallest doc_id
    stays (``keep_id``); of rows that also share it, the first read.  A row
    without an id stays only if none of its copies has one.
    """
    spark = documents.sparkSession
    folder = os.path.join(checkpoint_dir(spark), f"exact-dedup-{uuid.uuid4().hex}")
    text = normalised(F.col("text"))
    documents.select("doc_id", digest(text).alias("digest"), F.monotonically_increasing_id().alias("row"),
                     F.input_file_name().alias("place")) \
        .withColumn("doc_id", F.struct(F.col("doc_id").isNull().alias("absent"), F.col("doc_id").alias("id"))) \
        .write.parquet(f"{folder}/marks")
    marks = spark.read.parquet(f"{folder}/marks").drop("place")
    state = first_copies(spark, f"{folder}/marks", folder)
    joined = marks.join(state, "digest").select(
        F.col("doc_id.id").alias("doc_id"), F.col("first.doc_id.id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"), "digest")
    joined = split_collisions(documents.select("doc_id", text.alias("text")), joined)
    return joined.withColumnRenamed("digest", "text_sha256")


def split_collisions(texts: DataFrame, joined: DataFrame) -> DataFrame:
    """Compare the texts of every digest that several rows share, and group those that differ by the text itself.

    The smallest and the largest text of a digest are equal only if all are;
    both are pre-aggregated, so a task sends one pair of texts for each digest.
    """
    hits = joined.filter("group_size > 1").select("doc_id", "digest").filter("doc_id IS NOT NULL").distinct()
    compared = texts.join(bounded_broadcast(keep(hits)), "doc_id")
    differing = keep(compared.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
                     .filter("low != high").select("digest"))
    if differing.isEmpty():
        return joined
    rows = compared.join(differing, "digest")
    groups = rows.groupBy("digest", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    again = rows.join(groups, ["digest", "text"]) \
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest")
    return joined.join(differing, "digest", "left_anti").select(again.columns).union(again)
