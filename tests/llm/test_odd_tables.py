"""Test all operators and stages with nulls, duplicates, conflicting columns and empty tables."""

import subprocess
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import corpus, generate_text
from tests.support import make_df, get_physical_plan, written_plans
from tradekeel.llm.byte_pairs import Tokenizer, encode_documents, round_trip
from tradekeel.llm.co_training import drop_low_quality, score_quality
from tradekeel.llm.fingerprints import build_lexicon, fingerprint_documents
from tradekeel.llm.mixing import MixConfig, mix_report
from tradekeel.llm.near_duplicates import group_near_duplicates
from tradekeel.llm.quality_rules import QualityThresholds, evaluate_quality_rules
from tradekeel.llm.secret_scans import scan_secrets
from tradekeel.llm.substrings import remove_repeated_passages
from tradekeel.llm.suffix_arrays import remove_repeated_bytes
from tradekeel.llm.token_totals import count_tokens

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row_key",
    "ROW_KEY_",
    "row",
    "rank",
    "kept",
    "label",
    "size",
    "cut",
    "spans",
    "a.b",
]
LOAD_WITHOUT_PACKAGE = """
import pickle, sys, pyspark.core.broadcast
sys.modules["tradekeel"], pyspark.core.broadcast._from_id = None, int
while sys.stdin.buffer.peek():
    pickle.load(sys.stdin.buffer)
"""


def make_labels(spark):
    return make_df(
        spark, "doc_id bigint, quality int", [(0, 0), (1, 0), (2, 1), (3, 1), (4, None)]
    )


NATIVE_OPERATORS = {
    "secrets": scan_secrets,
    "mix": lambda df: mix_report(df, MixConfig("1")),
    "rules": lambda df: evaluate_quality_rules(df, QualityThresholds(min_cohort=3)),
    "fingerprints": lambda df: fingerprint_documents(df, build_lexicon(df)),
}
OPERATORS = NATIVE_OPERATORS | {
    "passages": remove_repeated_passages,
    "bytes": remove_repeated_bytes,
    "near_duplicates": group_near_duplicates,
    "classifier": lambda df: score_quality(df, make_labels(df.sparkSession)),
    "encoding": lambda df: encode_documents(df, Tokenizer.load(df.sparkSession)),
    "round_trip": lambda df: round_trip(df, Tokenizer.load(df.sparkSession)),
    "token_counts": lambda df: count_tokens(df, Tokenizer.load(df.sparkSession)),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [None, "", generate_text(50, 1), generate_text(40_000, 2), " \t\n", "\0🙂"]
    rows += [
        dict(
            doc_id=None, text=generate_text(60, 3), lang=None, source=None, n_chars=None
        )
    ] * 2
    rows += [dict(doc_id=2, text=generate_text(70, 4), n_chars=-1)] * 3
    rows += [dict(doc_id=None, text=None, lang=None, source=None, n_chars=None)]
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS, F.create_map(F.lit("mine"), F.lit(1))
    )
    edge_case_df = corpus(spark, rows).withColumns(extra_columns)
    edge_case_df.write.parquet(f"{path}/odd")
    edge_case_df.limit(0).write.parquet(f"{path}/empty")
    make_labels(spark).write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.mark.parametrize("table", ["odd", "empty"])
@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_one_row_per_input_row(spark, folder, name, table):
    documents = spark.read.parquet(f"{folder}/{table}")
    with written_plans() as plans:
        result = OPERATORS[name](documents)
    id_counts = Counter(row.doc_id for row in result.collect())
    assert id_counts == Counter(row.doc_id for row in documents.collect())
    plan_text = " ".join([*plans, get_physical_plan(result)])
    assert "CartesianProduct" not in plan_text and "NestedLoopJoin" not in plan_text
    if name in NATIVE_OPERATORS:
        assert not any(
            node in plan_text for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
        )


@pytest.mark.parametrize("table", ["odd", "empty"])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_preserve_schema_and_extra_columns(spark, folder, name, stage, table):
    documents = spark.read.parquet(f"{folder}/{table}")
    result = stage(spark, documents, folder)
    rows = result.collect()
    assert bool(rows) == (table == "odd")
    if stage is not corpus_pipeline.encode:
        assert result.dtypes == documents.dtypes
        assert all(
            row[column] == {"mine": 1} for row in rows for column in CONFLICTING_COLUMNS
        )


def test_tasks_deserialize_without_package_installed(spark, folder, monkeypatch):
    payloads, dumps = [], cloudpickle.dumps

    def spy_dumps(*args):
        payloads.append(dumps(*args))
        return payloads[-1]

    monkeypatch.setattr(cloudpickle, "dumps", spy_dumps)
    for name in OPERATORS.keys() - NATIVE_OPERATORS.keys():
        OPERATORS[name](spark.read.parquet(f"{folder}/odd"))
    drop_low_quality(spark.read.parquet(f"{folder}/odd"), make_labels(spark))
    assert len(payloads) > 10
    command = [sys.executable, "-c", LOAD_WITHOUT_PACKAGE]
    subprocess.run(command, input=b"".join(payloads), check=True)
