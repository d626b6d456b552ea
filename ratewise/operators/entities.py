"""Per-reviewer and per-product statistics from training rows, and baselines.

Statistics are partial aggregates (combined map-side), so a product holding a
large share of all rows still produces one small row per task before the
shuffle.  Attaching them is a lookup join whose small side has one row per
key: adaptive execution broadcasts it when its measured size allows, and
otherwise splits skewed partitions of the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def entity_stats(train: DataFrame, key: str, prefix: str, length_col: str = "text_len") -> DataFrame:
    """Mean ``length_col`` and row count per non-null ``key``."""
    return (train.filter(F.col(key).isNotNull())
                 .groupBy(key)
                 .agg(F.avg(F.col(length_col).cast("double")).alias(f"{prefix}_avg_len"),
                      F.count(F.lit(1)).alias(f"{prefix}_review_count")))


def user_stats(train: DataFrame, key: str = "reviewerID", length_col: str = "text_len") -> DataFrame:
    return entity_stats(train, key, "user", length_col)


def item_stats(train: DataFrame, key: str = "asin", length_col: str = "text_len") -> DataFrame:
    return entity_stats(train, key, "item", length_col)


def attach_entity_stats(rows: DataFrame, users: DataFrame, items: DataFrame,
                        user_key: str = "reviewerID", item_key: str = "asin") -> DataFrame:
    """Left-join reviewer and product statistics; null or unseen keys get nulls."""
    return rows.join(users, user_key, "left").join(items, item_key, "left")


def baseline_stats(df: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: n (non-null, non-NaN), mean, sample std (null when n < 2), min, max.

    One pass: the features are unpivoted and aggregated per feature name.
    """
    long = to_long(df, features)
    agg = long.groupBy("feature").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    return agg.withColumn("std", F.when(F.col("n") >= 2, F.col("std")))


def to_long(df: DataFrame, features: list[str], keep: list[str] | None = None,
            drop_nan: bool = True) -> DataFrame:
    """Unpivot ``features`` to (keep..., feature, value double); nulls and NaN dropped."""
    keep = keep or []
    wide = df.select(*keep, *[F.col(f).cast("double").alias(f) for f in features])
    long = wide.unpivot(keep, features, "feature", "value") if keep else \
        wide.unpivot([], features, "feature", "value")
    long = long.filter(F.col("value").isNotNull())
    if drop_nan:
        long = long.filter(~F.isnan("value"))
    return long
