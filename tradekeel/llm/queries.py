"""Queries that run each operator with default settings on all documents in a folder.

Texts and token lists are reported as digests, which makes the results small and easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradekeel.llm.byte_pairs import Tokenizer, round_trip
from tradekeel.llm.co_training import score_quality
from tradekeel.llm.corpus import read_documents, read_labels
from tradekeel.llm.mixing import CYCLING_WEIGHTS, MixConfig, mix_report
from tradekeel.llm.near_duplicates import group_near_duplicates
from tradekeel.llm.quality_rules import evaluate_quality_rules
from tradekeel.llm.secret_scans import RULES, scan_secrets
from tradekeel.llm.substrings import remove_repeated_passages
from tradekeel.llm.suffix_arrays import remove_repeated_bytes


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed from each document by deduplicating passages of 35 words or more."""
    return remove_repeated_passages(read_documents(spark, folder)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes removed from each document by deduplicating strings of 200 bytes or more."""
    return remove_repeated_bytes(read_documents(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_round_trip(
    spark: SparkSession, folder: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = Tokenizer.load(spark, rank_file)
    return round_trip(read_documents(spark, folder), tokenizer, keep_ids=False)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of known secret kinds per document, plus a list of all findings."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    known_kinds = [rule.kind for rule in RULES]
    return scan_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, identified by its lowest id."""
    return group_near_duplicates(read_documents(spark, folder)).select(
        "doc_id", "class_id"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the folder's labels and return each document's probability of being high quality."""
    return score_quality(read_documents(spark, folder), read_labels(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and outlier check."""
    return evaluate_quality_rules(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document by a mix with source weights 1, 2, 3, 1, ..."""
    return mix_report(read_documents(spark, folder), MixConfig(CYCLING_WEIGHTS))
