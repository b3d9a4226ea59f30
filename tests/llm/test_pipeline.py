from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from tests.llm.support import corpus, generate_text, split_words
from tests.support import make_df
from tradekeel.llm.byte_pairs import Tokenizer


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    # The password is a fake test value.
    rows = [dict(text=f"{generate_text(200, 0)} password: hunter22", source="small")]
    rows += [
        dict(text=generate_text(200, n), source="small" if n < 5 else "big")
        for n in range(1, 40)
    ]
    rows += [dict(text=f"BUY{n}!! NOW!! " * 30, source="small") for n in range(40, 50)]
    rows += [
        dict(text=generate_text(200, 1) + suffix, source="small")
        for suffix in ("", " the end")
    ]
    corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(n, int(n < 40)) for n in range(0, 50, 2)]
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    encoding = Tokenizer.load(spark).encoding.value
    decoded = [(row.doc_id, encoding.decode(row.token_ids)) for row in result]
    assert [sha256(text.encode()).hexdigest() for _, text in decoded] == [
        row.decoded_sha256 for row in result
    ]
    assert max(doc_id for doc_id, _ in decoded) < 40
    small_source_docs = {
        (0, f"{generate_text(200, 0)} <SECRET>"),
        *((n, generate_text(200, n)) for n in range(1, 5)),
    }
    assert Counter(pair for pair in decoded if pair[0] < 5) == dict.fromkeys(
        small_source_docs, 3
    )
    assert sum(len(split_words(text)) for _, text in decoded) == pytest.approx(
        8001, abs=1
    )
