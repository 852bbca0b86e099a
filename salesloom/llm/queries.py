"""Queries that run each operator on a full table in a folder and summarise its output as digests."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    format_string,
    lit,
    sha2,
    size,
)

from salesloom.llm import (
    byte_bpe,
    identifiers,
    neighbours,
    packing,
    personal_data,
    quality,
    repeats,
    secret_scan,
    simhash,
    token_counts,
    vector_index,
    warc,
)
from salesloom.llm.pretokens import vocabulary_path
from salesloom.llm.spans import format_spans
from salesloom.runtime import files
from salesloom.runtime.scratch import scratch_folder, temporary_tables

TOKEN_LIMIT = 1024
END_OF_DOCUMENT = 2
QUERY_SPACING = 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, with duplicates as revisit records, then read back the page index."""
    with temporary_tables() as keep:
        archive_dir = files.join(scratch_folder(spark, "pages"), "archives")
        warc.write_archives(read_table(spark, folder, "pages"), archive_dir)
        return keep(warc.index_archives(spark, archive_dir).pages)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's identifier counts by kind and all spans that would be redacted."""
    findings = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return findings.select("doc_id", *_span_summary(identifiers.IDENTIFIER_KINDS))


def repeated_bytes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte substrings.

    In addition, `n_passage_bytes` counts the bytes in duplicate passages of 50 words or more.
    """
    docs = read_table(spark, folder, "documents")
    findings = repeats.find_repeats(docs, passage_words=repeats.PASSAGE_WORDS)
    return findings.select(
        "doc_id",
        "n_bytes",
        _total_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        _total_length("passages").alias("n_passage_bytes"),
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's main metrics, whether it fails a base rule and whether it is kept."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = quality.evaluate_rules(
        read_table(spark, folder, "documents"), report=metrics
    )
    failures = [rule.rejects(*map(col, rule.measures)) for rule in quality.BASE_RULES]
    return results.select(
        "doc_id", *metrics, reduce(or_, failures).alias("base_failed"), "kept"
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report digests of each document's byte-level BPE token ids and of the decoded bytes."""
    docs = read_table(spark, folder, "documents")
    return byte_bpe.round_trip(docs, vocabulary_path("byte_bpe_50k.tiktoken")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's byte and token counts and how many characters fit the token limit."""
    docs = read_table(spark, folder, "documents")
    counts = token_counts.prefix_token_counts(
        docs, vocabulary_path("byte_bpe_50k.json")
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        token_counts.longest_prefix(col("steps"), lit(TOKEN_LIMIT)).alias(
            "chars_within_limit"
        ),
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece with its checksum and ids."""
    pieces = packing.pack(docs, vocabulary_path("word_bpe_49k.json"), END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the position of each document piece in the training sequences."""
    return build_training_pieces(read_table(spark, folder, "documents")).drop("ids")


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret spans, with counts by kind and by verdict (live or example)."""
    findings = secret_scan.find_secrets_by_document(
        read_table(spark, folder, "documents")
    )
    return findings.select(
        "doc_id",
        *_span_summary([detector.kind for detector in secret_scan.BASE_DETECTORS]),
        _count_spans("verdict", secret_scan.LIVE),
        _count_spans("verdict", secret_scan.EXAMPLE),
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding, with recall measured on a sample."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_SPACING == 0)
    result = neighbours.find_nearest_neighbours(
        vector_index.build_index(embeddings), queries
    )
    return result.rows.withColumn("sample_recall", lit(result.recall))


def _total_length(spans_col: str) -> Column:
    total = aggregate(spans_col, lit(0), lambda acc, span: acc + span.end - span.start)
    return total.cast("long")


def _count_spans(field: str, value: str) -> Column:
    matching = F.filter("spans", lambda span: span[field] == value)
    return size(matching).cast("long").alias(f"n_{value}")


def _span_summary(base_kinds: Sequence[str]) -> list[Column]:
    base_spans = F.filter("spans", lambda span: span.kind.isin(*base_kinds))
    return [
        *(_count_spans("kind", kind) for kind in base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    ]
