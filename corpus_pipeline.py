"""Convert raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage consumes the full output of the previous stage. Its result is written as Parquet under
``spark.checkpoint.dir`` and read back, so losing an executor recomputes at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tradekeel.llm.byte_pairs import Tokenizer, round_trip
from tradekeel.llm.co_training import drop_low_quality
from tradekeel.llm.corpus import read_documents, read_labels
from tradekeel.llm.mixing import CYCLING_WEIGHTS, MixConfig, mix_documents
from tradekeel.llm.near_duplicates import drop_near_duplicates
from tradekeel.llm.secret_scans import redact_secrets
from tradekeel.scratch import new_scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return drop_low_quality(docs, read_labels(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every detected secret with a placeholder."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weighted share of the total word count."""
    return mix_documents(docs, MixConfig(CYCLING_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded bytes."""
    return round_trip(docs, Tokenizer.load(spark))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scans", redact),
    ("source_mixing", mix),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, deleting scratch files after each stage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
