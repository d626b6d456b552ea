"""Import CSV exports whose quoted fields hold line breaks, reading each file with many tasks.

Spark splits a text file by lines, but a line may lie inside a quoted field.
Whether it does follows from the quotes before it: an odd number means inside.
Quotes are therefore counted per block of a file first; their running sum tells
how each block begins, and within a block the same sum finds the lines that
begin a record.  Lines of one record are then joined, also across blocks.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from ratewise.operators.materialize import keep
from ratewise.sources.tables import REVIEWS_SCHEMA

QUOTE = '"'
#: What an empty field without quotes is read as, to tell it from a quoted empty text.
NULL_MARK = "\x01null\x01"
OPTIONS = {"multiLine": "true", "quote": QUOTE, "escape": QUOTE, "lineSep": "\n", "nullValue": NULL_MARK, "emptyValue": "",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1", "mode": "FAILFAST"}


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, block, line, value, quotes): every line with its block of the file, in ascending order of ``line`` there."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value")
    return lines.withColumn("quotes", F.length("value") - F.length(F.replace("value", F.lit(QUOTE), F.lit(""))))


def csv_records(lines: DataFrame) -> DataFrame:
    """(file, first, record): the text of each record of ``numbered_lines``, and whether it is the file's first."""
    blocks = keep(lines.groupBy("file", "block").agg(F.sum("quotes").alias("in_block"), F.max(F.col("quotes") % 2).alias("odd_lines")))
    broken = blocks.groupBy("file").agg((F.sum("in_block") % 2).alias("odd")).filter("odd = 1").first()
    if broken:
        raise ValueError(f"a quoted field never ends in {broken.file}")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("opened", F.coalesce(F.sum("in_block").over(earlier), F.lit(0)) % 2)
    # A block inside one field begins no record; the record that is open after it began in an earlier block.
    begins = F.when((F.col("opened") == 0) | (F.col("odd_lines") == 1), F.col("block"))
    blocks = blocks.withColumn("begins", begins).withColumn("origin", F.last("begins", ignorenulls=True).over(earlier))

    in_block = Window.partitionBy("file", "block")
    before = F.sum("quotes").over(in_block.orderBy("line").rowsBetween(Window.unboundedPreceding, -1))
    lines = lines.join(blocks.select("file", "block", "opened", "origin"), ["file", "block"])
    lines = lines.withColumn("starts", ((F.coalesce(before, F.lit(0)) + F.col("opened")) % 2 == 0).cast("int"))
    lines = lines.withColumn("number", F.sum("starts").over(in_block.orderBy("line")))
    lines = lines.withColumn("last", F.max("number").over(in_block))
    # A block's last record may go on in the next block, where its lines come before the first that starts a record.
    open_end = (F.col("number") == 0) | (F.col("number") == F.col("last"))
    origin = F.when(F.col("number") == 0, F.col("origin")).otherwise(F.col("block"))
    records = lines.groupBy("file", origin.alias("began"), F.when(open_end, -1).otherwise(F.col("number")).alias("place")).agg(
        F.min(F.struct("block", "number")).alias("begin"), F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("lines"))
    first = (F.col("begin.block") == 0) & (F.col("begin.number") == 1)
    return records.select("file", first.alias("first"), F.array_join(F.col("lines.value"), "\n").alias("record"))


def read_csv_export(spark: SparkSession, path: str, schema: str = REVIEWS_SCHEMA) -> DataFrame:
    """The columns of ``schema`` from one CSV file or a folder of them, found by the names in the header line.

    Other columns, such as an unnamed running number, are left out.  Every value
    stays as it was written: null (an empty field) and '' (an empty quoted one)
    differ, and so do line breaks of either kind inside quotes.  A missing
    column, a value of another type or a quote that never closes is an error.
    """
    header = spark.read.option("lineSep", "\n").text(path).first()
    names = next(csv.reader([header.value.removeprefix("\ufeff").removesuffix("\r")])) if header else []
    wanted = StructType.fromDDL(schema)
    missing = [name for name in wanted.names if name not in names]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    kinds = [wanted[name].dataType.simpleString() if name in wanted.names else "string" for name in names]
    records = csv_records(numbered_lines(spark, path)).filter("NOT first")
    record = F.regexp_replace("record", "\r$", "") if header.value.endswith("\r") else F.col("record")
    fields = F.from_csv(record, ", ".join(f"`{i}` {kind}" for i, kind in enumerate(kinds)), OPTIONS)
    return records.filter("record != ''").select(fields.alias("fields")).select(
        *[F.col(f"fields.`{names.index(name)}`").alias(name) for name in wanted.names])


def import_csv_export(spark: SparkSession, path: str, out: str, schema: str = REVIEWS_SCHEMA) -> DataFrame:
    """Write the export at ``path`` as a typed Parquet table to ``out``, and return that table."""
    read_csv_export(spark, path, schema).write.mode("errorifexists").parquet(out)
    return spark.read.schema(schema).parquet(out)
