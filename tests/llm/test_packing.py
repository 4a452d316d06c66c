"""Test sequence packing with exact round trips and against lower bounds on the sequence count."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm import queries
from hearthline.llm.encoders import TokenizerFile
from hearthline.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from hearthline.llm.packing_plan import plan_sequences
from tests.llm.corpora import documents, generate_text
from tests.llm.test_tokens import make_reference_encoder

HISTOGRAMS = st.dictionaries(st.integers(1, 60), st.sampled_from([1, 2, 7, 50, 10**11]))


def validate_and_count_sequences(pieces, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    sequences = {}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences.setdefault(piece.sequence_id, []).append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total_length <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@settings(max_examples=200)
@given(HISTOGRAMS, st.floats(0, 0.5), st.integers(1, 40))
def test_plan_assigns_every_item_exactly_once(histogram, large_fraction, num_groups):
    assigned_counts = Counter()
    for pattern, copies in plan_sequences(
        histogram, 60, large_fraction, num_groups
    ).items():
        assert 0 < sum(pattern) <= 60 and copies > 0
        assigned_counts.update(
            {length: pattern.count(length) * copies for length in pattern}
        )
    assert assigned_counts == histogram


def test_plan_is_optimal_on_best_fit_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert plan_sequences(histogram, 100, 1.0, 10).total() == 1100
    assert plan_sequences(histogram, 100, 0.2, 10).total() == 900


def test_packed_pieces_query_is_within_one_percent_of_lower_bound(spark, data_dir):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert (
        validate_and_count_sequences(pieces, 2048)
        <= 1.01 * sum(piece.length for piece in pieces) / 2048
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(n, generate_text(n % 23, n)) for n in range(150)] + [
        (200, None),
        (201, generate_text(20_000, 1)),
        (202, "a" + " a" * 62),
    ]
    pieces_df = tokenize_and_split(
        documents(spark, rows), TokenizerFile.read(queries.TOKENIZER), 64, end_id=0
    )

    packed_df = pack_pieces(pieces_df, 64)

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    packed_pieces = packed_df.orderBy("piece").collect()
    reconstructed = {}
    reference_encoder = make_reference_encoder()
    for piece in packed_pieces:
        token_ids = reconstructed.setdefault(piece.doc_id, [])
        assert piece.start == len(token_ids) and (
            piece.length == 64 or piece.piece == 0
        )
        token_ids += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    assert reconstructed == {
        doc_id: [*reference_encoder(text or ""), 0] for doc_id, text in rows
    }
    assert validate_and_count_sequences(packed_pieces, 64) == len(sequences)


def test_packs_all_duplicate_rows_of_equal_length(spark):
    columns = [
        "IF(id % 3 = 0, NULL, id % 500) AS doc_id",
        "0 AS piece",
        "3L AS length",
        "1 AS rank",
        "2 AS offset",
    ]

    packed_pieces = pack_pieces(spark.range(3000).selectExpr(*columns), 10).collect()

    assert (
        len(packed_pieces) == 3000
        and validate_and_count_sequences(packed_pieces, 10) == 1000
        and {row.rank for row in packed_pieces} == {1}
    )


def test_empty_input_returns_no_sequences_and_oversized_pieces_raise(spark):
    assert queries.compute_sequence_layout(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            spark.range(10, 12).selectExpr(
                "id AS doc_id", "0 AS piece", "id AS length"
            ),
            10,
        )
