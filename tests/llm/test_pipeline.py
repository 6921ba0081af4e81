"""End-to-end pipeline tests on a synthetic corpus with injected test cases."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from parcelcast.llm.storing import stored
from parcelcast.session import create_lookup_df
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    corpus,
    reference_token_ids,
    load_reference_tokenizer,
    edge_case_rows,
    random_text,
    unpack_token_ids,
    preserved_columns,
)
from tests.llm.test_toxicity import text_of

LONG_TEXT = random_text(random.Random(9), 400)
INJECTED_DOCS = {
    500: LONG_TEXT,
    501: LONG_TEXT,
    502: f"{LONG_TEXT} again",
    503: "write to someone@example.org soon",
}


def run_stages(spark, rows, data_dir, monkeypatch):
    documents = corpus(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    documents.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(250)]
    create_lookup_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    results = {}
    monkeypatch.setattr(
        corpus_pipeline,
        "stored",
        lambda df, name: results.setdefault(name, stored(df, name)),
    )
    assert corpus_pipeline.run(spark, str(data_dir)) is results["packing"]
    assert all(df.dtypes == documents.dtypes for df in list(results.values())[:-1])
    return results


def test_each_stage_transforms_injected_and_edge_case_rows(
    spark, tmp_path, monkeypatch
):
    texts = {doc_id: text_of(doc_id) for doc_id in range(300)} | INJECTED_DOCS
    rows = [
        (doc_id, text, "abc"[doc_id % 3]) for doc_id, text in texts.items()
    ] + edge_case_rows()
    *stages, packed = run_stages(spark, rows, tmp_path, monkeypatch).values()
    non_toxic, deduplicated, masked, mixed = (
        Counter(row[:3] for row in df.collect()) for df in stages
    )

    assert non_toxic == Counter(row for row in rows if row[0] not in range(0, 300, 5))
    assert sorted(row[0] for row in (non_toxic - deduplicated).elements()) == [
        501,
        502,
        903,
    ]
    assert list(masked - deduplicated) == [(503, "write to [EMAIL] soon", "c")]
    assert masked.total() == deduplicated.total()
    assert set(mixed) <= set(masked) and set(mixed.values()) == {1, 2}
    assert preserved_columns(stages[-1]) == set(CONFLICTING_COLUMNS)
    assert stages[-1].filter("n_chars <> length(text)").isEmpty()

    tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    expected = Counter(
        token_id
        for row in mixed.elements()
        for token_id in reference_token_ids(tokenizer, row[1], 0)
    )
    assert (
        Counter(
            token_id
            for row in packed.collect()
            for token_id in unpack_token_ids(row.ids)
        )
        == expected
    )


def test_all_stages_handle_empty_input(spark, tmp_path, monkeypatch):
    assert all(
        df.isEmpty() for df in run_stages(spark, [], tmp_path, monkeypatch).values()
    )
