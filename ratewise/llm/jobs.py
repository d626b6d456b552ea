"""Jobs over the tables of a folder: (spark, folder) to one DataFrame each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.llm.decontaminate import find_contaminated
from ratewise.llm.exact_dedup import exact_dedup
from ratewise.llm.fill_in_middle import middle_examples, restored_text
from ratewise.llm.inputs import read, tokenizer_file
from ratewise.llm.licenses import find_licenses
from ratewise.llm.line_dedup import remove_repeated_lines
from ratewise.llm.lm_score import score_by_target
from ratewise.llm.near_dedup import near_dedup
from ratewise.llm.nearest import nearest_neighbours
from ratewise.llm.packing import pack_documents
from ratewise.llm.quality import score_quality
from ratewise.llm.shards import assign_shards
from ratewise.llm.token_counts import count_tokens


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text."""
    return find_contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document in bytes and tokens, to plan training budgets."""
    return count_tokens(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 2048 tokens and the pieces of documents in them."""
    return pack_documents(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learnt from the labelled ones."""
    return score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that nearly agree, and the one of each that stays."""
    return near_dedup(read(spark, folder, "documents"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    return exact_dedup(read(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A shuffled layout of all documents over 24 shards."""
    return assign_shards(read(spark, folder, "documents"))


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document reads like those labelled good than like the rest."""
    good = read(spark, folder, "labels").filter("quality = 1")
    return score_by_target(read(spark, folder, "documents"), good)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices inside documents, to keep texts that must not be used out of a corpus."""
    return find_licenses(read(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document has already."""
    return remove_repeated_lines(read(spark, folder, "documents"))


def document_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with digests of the example and of the text it restores."""
    examples = middle_examples(read(spark, folder, "documents"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one, as a sample of how well the table's neighbourhoods hold together."""
    vectors = read(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
