"""Test that the corpus pipeline applies every stage. All documents and email addresses are synthetic."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hearthline.operators.frames import literal_frame
from hearthline.runtime.scratch import materialize
from tests.builders import index_by_key
from tests.llm.corpora import documents, replace_words, generate_text
from tests.llm.test_tokens import make_reference_encoder

BENCHMARK_ITEM = generate_text(20, "item")
CLEAN_DOCS = {doc_id: generate_text(100, doc_id) for doc_id in range(40)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(100, doc_id).replace(" ", "### ")
    for doc_id in range(100, 130)
}
INJECTED_DOCS = {
    200: CLEAN_DOCS[0],
    201: replace_words(CLEAN_DOCS[1], 1, "copy"),
    202: f"{generate_text(80, 202)} {BENCHMARK_ITEM}",
    203: f"{generate_text(100, 203)} ada@example.invalid",
}


def make_corpus(spark, rows):
    extra_columns = {
        "n_chars": F.length("text").cast("long"),
        "score": F.lit("own"),
        "spans": F.lit("own"),
    }
    return documents(spark, rows).withColumns(extra_columns)


@pytest.fixture
def landed(spark, tmp_path):
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    literal_frame(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    literal_frame(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_only_clean_and_sanitised_documents_are_packed(spark, landed):
    make_corpus(
        spark,
        [*(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(), (5, CLEAN_DOCS[5])],
    ).write.parquet(f"{landed}/documents.parquet")
    reference_encoder = make_reference_encoder()
    expected_docs = CLEAN_DOCS | {203: f"{generate_text(100, 203)} [EMAIL]"}

    packed_df = corpus_pipeline.run(spark, landed)

    checksums = {
        doc_id: zlib.crc32(np.array([*reference_encoder(text), 0], "<u4"))
        for doc_id, text in expected_docs.items()
    }
    assert index_by_key(
        packed_df, "doc_id", "ids_crc32"
    ) == checksums and packed_df.count() == len(expected_docs)


@pytest.mark.parametrize(
    "rows",
    [[], [(900, None), (901, ""), (None, "no id"), (902, generate_text(50_000, 902))]],
)
def test_stages_preserve_schema_and_unlabelled_edge_case_rows(spark, landed, rows):
    docs_df = original_df = make_corpus(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, landed))
        assert docs_df.dtypes == original_df.dtypes

    assert set(docs_df.collect()) == set(original_df.collect())
    assert corpus_pipeline.pack_sequences(spark, docs_df, landed).filter(
        "piece = 0"
    ).count() == len(rows)
