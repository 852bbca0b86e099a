"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage processes the full output of the previous one, and all but the last preserve the input
schema. The first stage drops null and empty texts, and the second drops duplicate rows. Null ids
and extra columns of any name pass through. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesloom.llm import quality, repeats, secret_scan, simhash
from salesloom.llm.queries import read_table, build_training_pieces
from salesloom.llm.tasks import store
from salesloom.runtime.scratch import temporary_tables


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    return quality.keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated spans of 400 bytes or 50 words, and drop documents left empty."""
    return repeats.remove_repeats(docs, window=400, passage_words=repeats.PASSAGE_WORDS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with labels, using each document's source to determine ownership."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks packed into 4,096-token sequences."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_rules", drop_junk),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    return _after(len(STAGES), spark, sf_dir)


def _after(n_stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the first `n_stages`, deleting each intermediate table once the next is written."""
    if n_stages == 0:
        return read_table(spark, sf_dir, "documents")
    _, stage = STAGES[n_stages - 1]
    with temporary_tables() as retain:
        return retain(store(stage(spark, _after(n_stages - 1, spark, sf_dir), sf_dir)))
