"""Scoring payloads as they arrive.

Each micro-batch is parsed, checked, featurised and scored with a saved model
bundle; predictions and rejects go to ``predictions/batch=<id>`` and
``rejects/batch=<id>``.  A replayed batch overwrites its own folders, and
requests already seen (by ``req_id``) are dropped by streaming
de-duplication, so every accepted text is scored exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.sources import bundle as B
from ratewise.sources.tables import SCHEMAS


def start(spark: SparkSession, source: str, lexicon: DataFrame, bundle_path: str, out: str,
          checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None, file_glob: str | None = None):
    from ratewise.plans.scoring import scored_requests
    bundle = B.load_bundle(spark, bundle_path)
    lex = lexicon.cache()
    reader = spark.readStream.schema(SCHEMAS["scoring_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    reqs = reader.parquet(source).dropDuplicates(["req_id"])
    root = out.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        preds, rejects = scored_requests(spark, batch, lex, bundle)
        preds.write.mode("overwrite").parquet(f"{root}/predictions/batch={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{root}/rejects/batch={batch_id}")
        batch.unpersist()

    writer = reqs.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_predictions(spark: SparkSession, out: str) -> DataFrame:
    ddl = "req_id bigint, position int, label int, probs array<double>, batch bigint"
    return spark.read.schema(ddl).parquet(f"{out.rstrip('/')}/predictions").drop("batch")
