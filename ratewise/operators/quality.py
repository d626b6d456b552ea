"""Data-quality rules that report findings as rows ``(check, column, severity, n)``.

Row-level rules are expressed as aggregate Columns and evaluated together in
one aggregation (per split when grouped), so a table is scanned once however
many rules run.  Schema rules only look at the schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from ratewise.functions.text import clean_text, strip_unicode

FINDINGS_DDL = "check string, column string, severity string, n bigint"
MIN_TEXT_CHARS = 1
MAX_TEXT_CHARS = 100_000
OUTLIER_SIGMAS = 3.0
SHARE_TOLERANCE = 0.1

_INTEGER = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = (T.NumericType,)


@dataclass
class ReviewSchemaRules:
    """Expected columns of a review table and the allowed value ranges."""
    text_col: str = "reviewText"
    label_col: str = "overall"
    required: dict = field(default_factory=lambda: {"reviewText": "string", "overall": "integer"})
    optional: dict = field(default_factory=lambda: {
        "reviewerID": "string", "asin": "string", "reviewTime": "string", "unixReviewTime": "integer",
        "text_len": "numeric", "word_count": "numeric", "kindle_freq": "numeric", "sentiment": "numeric",
        "avg_word_length": "numeric", "user_review_count": "numeric", "item_review_count": "numeric",
        "user_avg_len": "numeric", "item_avg_len": "numeric",
        "words": "any", "rawFeatures": "any", "tfidfFeatures": "any"})
    ranges: dict = field(default_factory=lambda: {
        "overall": (1, 5), "text_len": (0, 50000), "word_count": (0, 10000), "kindle_freq": (0, 50),
        "avg_word_length": (0, 50), "sentiment": (-1, 1)})
    min_text_chars: int = MIN_TEXT_CHARS
    max_text_chars: int = MAX_TEXT_CHARS


def _type_ok(dtype: T.DataType, kind: str) -> bool:
    if kind == "any":
        return True
    if kind == "string":
        return isinstance(dtype, T.StringType)
    if kind == "integer":
        return isinstance(dtype, _INTEGER)
    if kind == "numeric":
        return isinstance(dtype, _NUMERIC)
    return True


def schema_findings(schema: T.StructType, rules: ReviewSchemaRules = ReviewSchemaRules()) -> list[tuple]:
    """Findings of the schema rule as plain tuples (schema metadata only)."""
    present = {f.name: f.dataType for f in schema.fields}
    rows = [("missing_required", c, "error", 1) for c in rules.required if c not in present]
    known = {**rules.required, **rules.optional}
    for name, dtype in present.items():
        if name in known:
            if not _type_ok(dtype, known[name]):
                rows.append(("wrong_type", name, "warning", 1))
        else:
            rows.append(("unexpected_column", name, "warning", 1))
    return rows


def check_schema(spark: SparkSession, df: DataFrame, rules: ReviewSchemaRules = ReviewSchemaRules()) -> DataFrame:
    return spark.createDataFrame(schema_findings(df.schema, rules), FINDINGS_DDL)


def _finding(check: str, column: str | None, severity: str, n: Column) -> Column:
    return F.struct(F.lit(check).alias("check"), F.lit(column).cast("string").alias("column"),
                    F.lit(severity).alias("severity"), n.cast("bigint").alias("n"))


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0))


def required_rules(df: DataFrame, rules: ReviewSchemaRules) -> list[Column]:
    """'nulls' per present required column (the empty-table rule is added by :func:`row_findings`)."""
    return [_finding("nulls", c, "error", _count_if(F.col(c).isNull()))
            for c in rules.required if c in df.columns]


def range_rules(df: DataFrame, rules: ReviewSchemaRules) -> list[Column]:
    out = []
    for c, (lo, hi) in rules.ranges.items():
        if c not in df.columns:
            continue
        dtype = df.schema[c].dataType
        num = F.col(c).try_cast("double") if isinstance(dtype, T.StringType) else F.col(c).cast("double")
        if isinstance(dtype, T.StringType):
            out.append(_finding("non_numeric", c, "warning",
                                _count_if(F.col(c).isNotNull() & num.isNull())))
        out.append(_finding("below_min", c, "warning", _count_if(num < lo)))
        out.append(_finding("above_max", c, "warning", _count_if(num > hi)))
    return out


def text_rules(df: DataFrame, rules: ReviewSchemaRules) -> list[Column]:
    c = rules.text_col
    if c not in df.columns:
        return []
    t = F.col(c)
    n_chars = F.length(t)
    return [
        _finding("null_or_empty", c, "error", _count_if(t.isNull() | (t == "") | (t == "nan"))),
        _finding("blank", c, "error", _count_if(t.isNotNull() & (F.length(strip_unicode(t)) == 0))),
        _finding("too_short", c, "warning", _count_if(t.isNotNull() & (n_chars < rules.min_text_chars))),
        _finding("too_long", c, "warning", _count_if(n_chars > rules.max_text_chars)),
    ]


def row_findings(df: DataFrame, rule_sets: list[str], rules: ReviewSchemaRules = ReviewSchemaRules(),
                 group_cols: list[str] | None = None, keep_zero: bool = False) -> DataFrame:
    """Evaluate row rules in one aggregation; returns (group..., check, column, severity, n).

    ``rule_sets`` picks among 'required', 'ranges', 'text'.  With 'required',
    an empty table (or group) yields only an 'empty_table' error.
    """
    g = group_cols or []
    exprs: list[Column] = []
    if "required" in rule_sets:
        exprs += required_rules(df, rules)
    if "ranges" in rule_sets:
        exprs += range_rules(df, rules)
    if "text" in rule_sets:
        exprs += text_rules(df, rules)
    if not exprs:
        raise ValueError("no row rules apply to this table")
    agg = df.groupBy(*g).agg(F.count(F.lit(1)).alias("__rows"), F.array(*exprs).alias("__f"))
    rows = agg.select(*g, "__rows", F.explode("__f").alias("f")).select(*g, "__rows", "f.*")
    if not keep_zero:
        rows = rows.filter(F.col("n") > 0)
    rows = rows.drop("__rows")
    if "required" in rule_sets and not g:
        # A table without rows still produces exactly one finding.
        total = df.agg(F.count(F.lit(1)).alias("__rows"))
        empty = total.filter(F.col("__rows") == 0).select(
            F.lit("empty_table").alias("check"), F.lit(None).cast("string").alias("column"),
            F.lit("error").alias("severity"), F.lit(0).cast("bigint").alias("n"))
        rows = rows.unionByName(empty)
    return rows


def distinct_rows(df: DataFrame, cols: list[str], group_cols: list[str]) -> DataFrame:
    """(group..., d): number of different rows by ``cols``.

    Rows are told apart by 128 bits of hashes, so no text is shuffled but that of
    rows whose hashes repeat; those are compared whole.
    """
    prints = {"__high": F.xxhash64(*cols), "__low": F.xxhash64(F.lit(1), *cols)}
    marked = df.select(*group_cols, *cols).withColumns(prints)
    counts = marked.groupBy(*group_cols, *prints).agg(F.count(F.lit(1)).alias("__n"))
    single = counts.filter("__n = 1").groupBy(*group_cols).agg(F.count(F.lit(1)).alias("d"))
    repeated = marked.join(counts.filter("__n > 1"), [*group_cols, *prints], "left_semi").drop(*prints).distinct()
    return single.unionByName(repeated.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("d"))) \
        .groupBy(*group_cols).agg(F.sum("d").alias("d"))


def duplicate_findings(df: DataFrame, id_col: str = "review_id",
                       group_cols: list[str] | None = None) -> DataFrame:
    """'repeated_lines' (rows minus distinct rows) and 'duplicate_rows' (same, ignoring the id)."""
    cols = [c for c in df.columns if c not in (group_cols or [])]
    g = group_cols or ["__all"]
    df = df if group_cols else df.withColumn("__all", F.lit(0))
    rows = df.groupBy(*g).agg(F.count(F.lit(1)).alias("rows"))
    lines = distinct_rows(df, cols, g).withColumnRenamed("d", "d_lines")
    contents = distinct_rows(df, [c for c in cols if c != id_col], g).withColumnRenamed("d", "d_content")
    return rows.join(lines, g, "left").join(contents, g, "left").select(*(group_cols or []), F.explode(F.array(
        _finding("repeated_lines", None, "warning", F.col("rows") - F.col("d_lines")),
        _finding("duplicate_rows", None, "warning", F.col("rows") - F.col("d_content")))).alias("f")
    ).select(*(group_cols or []), "f.*")


def table_profile(df: DataFrame, text_col: str = "reviewText") -> DataFrame:
    """Per column: Spark type name, rows, nulls; code-point length stats for the text column."""
    exprs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        exprs.append(_count_if(F.col(c).isNull()).alias(f"__null{i}"))
    if text_col in df.columns:
        L = F.length(text_col)
        exprs += [F.min(L).alias("__min"), F.max(L).alias("__max"), F.avg(L).alias("__mean")]
    agg = df.agg(*exprs)
    entries = []
    for i, f in enumerate(df.schema.fields):
        is_text = f.name == text_col
        entries.append(F.struct(
            F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("__rows").cast("bigint").alias("n_rows"), F.col(f"__null{i}").cast("bigint").alias("n_null"),
            (F.col("__min") if is_text else F.lit(None)).cast("bigint").alias("min_len"),
            (F.col("__max") if is_text else F.lit(None)).cast("bigint").alias("max_len"),
            (F.col("__mean") if is_text else F.lit(None)).cast("double").alias("mean_len")))
    return agg.select(F.explode(F.array(*entries)).alias("p")).select("p.*")


def compare_schemas(spark: SparkSession, splits: dict[str, DataFrame]) -> DataFrame:
    """Columns missing from or added to each split relative to the first one."""
    names = list(splits)
    first = splits[names[0]].columns
    rows = []
    for name in names[1:]:
        cols = splits[name].columns
        rows += [(name, "missing_column", c, "warning", 1) for c in first if c not in cols]
        rows += [(name, "extra_column", c, "warning", 1) for c in cols if c not in first]
    return spark.createDataFrame(rows, "split string, " + FINDINGS_DDL)


def label_shares(df: DataFrame, split_col: str = "split", label_col: str = "overall") -> DataFrame:
    """(split, label, share) over rows with a non-null label."""
    counts = (df.filter(F.col(label_col).isNotNull())
                .groupBy(split_col, label_col).agg(F.count(F.lit(1)).alias("n")))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(split_col)))


def compare_label_shares(df: DataFrame, first: str, split_col: str = "split",
                         label_col: str = "overall", tolerance: float = SHARE_TOLERANCE) -> DataFrame:
    """Per other split and label present in both: shares, |difference| and whether it exceeds ``tolerance``."""
    shares = label_shares(df, split_col, label_col)
    base = shares.filter(F.col(split_col) == first).select(label_col, F.col("share").alias("share_first"))
    other = shares.filter(F.col(split_col) != first).select(
        split_col, label_col, F.col("share").alias("share_other"))
    j = other.join(base, label_col)
    j = j.withColumn("diff", F.abs(F.col("share_first") - F.col("share_other")))
    return j.select(split_col, label_col, "share_first", "share_other", "diff",
                    (F.col("diff") > tolerance).alias("flagged"))


def flag_outliers(long: DataFrame, baseline: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Rows of (id..., feature, value) farther than ``sigmas`` baseline std from the mean.

    The baseline has one row per feature, so it is broadcast.  Features whose
    std is 0 or null never flag.
    """
    b = F.broadcast(baseline.select("feature", "mean", "std"))
    j = long.join(b, "feature")
    return (j.filter((F.col("std") > 0) & (F.abs(F.col("value") - F.col("mean")) > sigmas * F.col("std")))
             .select(*[c for c in long.columns if c not in ("feature", "value")],
                     "feature", "value", "mean", "std"))


QUARANTINE_REASONS = ["null_text", "empty_text", "no_letters", "text_too_long", "null_label",
                      "label_out_of_range"]


def quarantine_reasons(text: str = "reviewText", label: str = "overall",
                       max_chars: int = MAX_TEXT_CHARS, lo: int = 1, hi: int = 5) -> Column:
    """Every reason a review cannot be used, in a fixed order; empty when accepted."""
    t, y = F.col(text), F.col(label)
    empty = t.isNotNull() & ((t == "nan") | (F.length(strip_unicode(t)) == 0))
    reasons = F.array(
        F.when(t.isNull(), F.lit("null_text")),
        F.when(empty, F.lit("empty_text")),
        F.when(t.isNotNull() & ~empty & (F.length(clean_text(t)) == 0), F.lit("no_letters")),
        F.when(F.length(t) > max_chars, F.lit("text_too_long")),
        F.when(y.isNull(), F.lit("null_label")),
        F.when(y.isNotNull() & ((y < lo) | (y > hi)), F.lit("label_out_of_range")),
    )
    return F.filter(reasons, lambda r: r.isNotNull())


def quarantine(df: DataFrame, **kw) -> DataFrame:
    """Add ``reasons`` and ``accepted`` (no reason applies)."""
    return df.withColumn("reasons", quarantine_reasons(**kw)).withColumn(
        "accepted", F.size("reasons") == 0)


def write_quarantine(annotated: DataFrame, clean_path: str, quarantine_path: str,
                     mode: str = "overwrite") -> DataFrame:
    """Write accepted rows and quarantined rows (with reasons); returns counts per reason."""
    annotated.filter("accepted").drop("reasons", "accepted").write.mode(mode).parquet(clean_path)
    annotated.filter(~F.col("accepted")).drop("accepted").write.mode(mode).parquet(quarantine_path)
    q = annotated.sparkSession.read.parquet(quarantine_path)
    return q.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n"))
