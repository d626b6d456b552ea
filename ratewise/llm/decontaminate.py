"""Find benchmark passages in training documents by winnowed fingerprints.

Every run of eight words has a hash; of each few consecutive hashes the smallest
is a fingerprint.  A passage as long as a window holds the same run of hashes on
both sides, so both keep the same fingerprint of it and a join finds it.  A hit
is then extended: the hashes around it tell which whole windows agree (two
overlapping runs cover a window, so equal 64-bit hashes mean equal words).
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from ratewise.llm.inputs import bounded_broadcast

WINDOW_WORDS, GRAM_WORDS = 13, 8
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Benchmark fingerprints of about 200 bytes that may be broadcast.
BROADCAST_FINGERPRINTS = 200_000


def words(text: Column) -> Column:
    """Lower-case words: runs of digits, letters and characters beyond ASCII. Only A-Z change case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def upto(n: Column) -> Column:
    """1 to ``n``; empty if ``n`` is below 1."""
    return F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))


def with_fingerprints(df: DataFrame, gram: int, span: int) -> DataFrame:
    """Add ``found``: fingerprints of runs of ``gram`` words, one at least in any ``span`` words of ``hashes``."""
    around, width = WINDOW_WORDS - GRAM_WORDS, span - gram + 1
    grams = F.transform(upto(F.size("hashes") - gram + 1), lambda i: F.xxhash64(F.lit(gram), F.slice("hashes", i, gram)))
    edge = F.array_repeat(F.lit(None).cast("bigint"), around)

    def smallest(i: Column) -> Column:
        near = F.slice("grams", i, width)
        return (i - 1 + F.array_position(near, F.array_min(near))).cast("int")

    places = upto(F.size("grams")) if width == 1 else \
        F.array_distinct(F.transform(upto(F.size("grams") - width + 1), smallest))
    return df.withColumn("grams", grams).withColumn("padded", F.concat(edge, "grams", edge)).withColumn(
        "found", F.concat("found", F.transform(places, lambda p: F.struct(
            p.alias("place"), F.lit(gram).alias("gram"), F.element_at("padded", p + around).alias("hash"),
            F.slice("padded", p, 2 * around + 1).alias("near"))))).drop("grams", "padded")


def fingerprint(df: DataFrame, lengths: list[int]) -> DataFrame:
    """One row per fingerprint that windows of these ``lengths`` need, and one with place 0 per row of ``df``."""
    nothing = F.struct(F.lit(0).alias("place"), F.lit(0).alias("gram"), F.xxhash64("row").alias("hash"),
                       F.array().cast("array<bigint>").alias("near"))
    df = df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))) \
        .withColumn("n_words", F.size("words").cast("bigint")).drop("words").withColumn("found", F.array(nothing))
    long = [n for n in lengths if n >= GRAM_WORDS]
    for gram, span in [(n, n) for n in lengths if n < GRAM_WORDS] + ([(GRAM_WORDS, min(long))] if long else []):
        df = with_fingerprints(df, gram, span)
    return df.drop("hashes").withColumn("found", F.explode_outer("found")).select("*", "found.*").drop("found")


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): n_words, ``hits`` (first and last word of each shared span) and ``items``.

    A window is 13 consecutive words of a benchmark item (item_id, text), or the
    whole of a shorter one.  An item without words has none.  An item without an
    id marks spans but is not listed.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words")) \
        .filter(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(WINDOW_WORDS))) \
        .withColumn("row", F.lit(0))
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())  # 13 at most
    wanted = fingerprint(items, lengths).filter(F.col("gram") == F.least("length", F.lit(GRAM_WORDS))) \
        .select("item_id", "length", "hash", F.col("near").alias("item_near")).distinct()
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("words"))
    marks = fingerprint(texts, lengths)
    found = marks.join(bounded_broadcast(wanted, BROADCAST_FINGERPRINTS).withColumn("known", F.lit(True)),
                       (marks["hash"] == wanted["hash"]) & (marks["place"] > 0), "left").filter("place = 0 OR known")
    # A window that begins j words before the fingerprint agrees if its first and its last run of words do.
    middle, rest = WINDOW_WORDS - GRAM_WORDS, F.greatest(F.col("length") - GRAM_WORDS, F.lit(0))
    same = lambda i: F.get("near", i) == F.get("item_near", i)
    before = F.filter(F.sequence(F.lit(0), rest), lambda j: same(middle - j) & same(middle - j + rest))
    found = found.withColumn("before", F.when(F.col("known"), before)).filter("place = 0 OR size(before) > 0")
    span = F.struct((F.col("place") - F.array_max("before")).alias("first"),
                    (F.col("place") - F.array_min("before") + F.col("length") - 1).alias("last"))
    return found.groupBy("row", "doc_id", "n_words").agg(
        F.array_sort(F.collect_set(F.when(F.col("known"), span))).alias("hits"),
        F.array_sort(F.collect_set("item_id")).alias("items")).drop("row")


def covered(spans: Column) -> Column:
    """Number of words in sorted spans that may overlap."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("last"))
    return F.aggregate(spans, start, lambda seen, s: F.struct(
        (seen["n"] + F.greatest(s["last"] - F.greatest(s["first"] - 1, seen["last"]), F.lit(0))).alias("n"),
        F.greatest(seen["last"], s["last"]).alias("last")), lambda seen: seen["n"])


def find_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``documents``: how many words benchmark passages cover, and whether that is a twentieth or more.

    A null text has no words.  ``items_sha256`` digests the sorted, comma-joined ids of the items found.
    """
    return benchmark_hits(documents, benchmark).select(
        "doc_id", "n_words", covered(F.col("hits")).alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256")) \
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words")))
