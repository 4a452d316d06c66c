"""Test chunked encoding against encoding the full text with each tokenizer's native library."""

import os
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers

from hearthline.llm import queries
from hearthline.llm.encoders import TokenizerFile
from hearthline.llm.tokens import ChunkingConfig, count_tokens, encode_in_chunks
from hearthline.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, generate_text


def make_reference_encoder(name=queries.TOKENIZER):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_encoding_matches_full_text_encoding(name):
    rng = random.Random(1)
    reference_encoder = make_reference_encoder(name)
    encoder = TokenizerFile.read(name).encoder()
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\xa0",
        "\x1c",
        "the",
        "ing",
        "'s",
        "'",
        "l",
        "12",
        "、",
        "漢",
        "😀",
        "é",
        ".",
    ]
    fragments += ["<|endoftext|>", "<|", "</s>", "a" * 90]
    texts = ["".join(rng.choices(fragments, k=200)) for _ in range(150)] + [
        " " * 999,
        "ab" * 999,
        "<|endoftext|>" * 99,
    ]

    for text in texts:
        config = ChunkingConfig(rng.randint(20, 120), rng.randint(1, 19))
        assert np.concatenate(
            list(encode_in_chunks(encoder, text, config))
        ).tolist() == reference_encoder(text)


def test_overlap_expands_only_when_no_boundary_is_found(monkeypatch):
    encoder = TokenizerFile.read(queries.TOKENIZER).encoder()
    chunk_lengths = []
    original_encode = encoder.ids_and_starts
    monkeypatch.setattr(
        encoder,
        "ids_and_starts",
        lambda text: chunk_lengths.append(len(text)) or original_encode(text),
    )

    list(
        encode_in_chunks(
            encoder,
            f"{generate_text(900, 1)} {'x' * 1500} {generate_text(900, 2)}",
            ChunkingConfig(500, 50),
        )
    )

    assert (
        chunk_lengths[:5] == chunk_lengths[-6:-1] == [500] * 5
        and 1500 < max(chunk_lengths) < 4000
    )


def test_token_counts_query_matches_reference_encoder(spark, data_dir):
    reference_encoder = make_reference_encoder()
    rows = read_table(spark, data_dir, "documents").collect()
    expected = [
        (
            row.doc_id,
            len(row.text.encode()),
            n_tokens := len(reference_encoder(row.text)),
            n_tokens > 512,
        )
        for row in rows
    ]
    assert_same_rows(queries.token_counts(spark, data_dir).collect(), expected)


def test_handles_edge_case_rows(spark):
    reference_encoder = make_reference_encoder()
    rows = [
        (1, None),
        (2, ""),
        (None, "é<|endoftext|>"),
        (3, "a"),
        (3, "a"),
        (4, generate_text(60_000, 4)),
        (5, " " * 300_000),
    ]
    tokenizer = TokenizerFile.read(queries.TOKENIZER)

    counts_df = count_tokens(
        documents(spark, rows).withColumnRenamed("rank", "n_tokens"), tokenizer
    )

    expected = [
        (doc_id, len((text or "").encode()), len(reference_encoder(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens").collect(), expected
    )
    assert count_tokens(documents(spark, []), tokenizer).collect() == []
