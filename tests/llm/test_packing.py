import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pledgelens.llm import packing, queries
from tests.llm.corpora import with_conflicting_columns, documents, prose
from tests.llm.test_tokens import reference_token_ids, load_reference_tokenizer

TOKENIZER = "byte_bpe_50k.json"


def expected_pieces(rows, capacity):
    tokenizer = load_reference_tokenizer(TOKENIZER)
    pieces = []
    for doc_id, text in rows:
        ids = reference_token_ids(tokenizer, text, 0)
        ends = sorted(range(len(ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    return pieces


def check_sequence_lengths(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the lengths by sequence ID."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity
    return lengths


@given(st.lists(st.integers(1, 16), max_size=80))
def test_best_fit_matches_brute_force(lengths):
    bin_loads = []
    for length, (bin_id, offset) in zip(
        lengths, packing.best_fit(lengths, 16), strict=True
    ):
        assert offset == max(
            (load for load in bin_loads if load + length <= 16), default=0
        )
        if offset == 0:
            assert bin_id == len(bin_loads)
            bin_loads.append(0)
        assert bin_loads[bin_id] == offset
        bin_loads[bin_id] += length


@pytest.mark.parametrize("length", [0, 17, None])
def test_best_fit_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="cannot be packed"):
        list(packing.best_fit([length], 16))


def test_edge_case_documents_round_trip_through_packing(spark):
    rng = random.Random(5)
    rows = [(doc_id, prose(rng, rng.randint(1, 40))) for doc_id in range(200)]
    rows += [
        (200, None),
        (201, ""),
        (None, "no id"),
        rows[0],
        (1, "another text"),
        (202, prose(rng, 20_000)),
    ]
    rows += [(203, " a" * 63), (204, " a" * 64), (205, " a" * 127)]
    docs_df = with_conflicting_columns(documents(spark, rows), "ids", "length", "piece")
    pieces_df = packing.tokenize_and_chunk(
        docs_df, queries.tokenizer_path(TOKENIZER), 64, end_id=0
    )
    packed_df = packing.pack(
        with_conflicting_columns(pieces_df, "offset", "number", "size", "row", "shard"),
        64,
        shard_pieces=500,
    )
    packed_rows = packed_df.collect()
    assert Counter(
        (r.doc_id, r.piece, r.start, r.length, r.ids) for r in packed_rows
    ) == Counter(expected_pieces(rows, 64))
    assert {row.number for row in packed_rows} == {"clutter"}
    lengths = check_sequence_lengths(packed_rows, 64)
    assert len(lengths) <= 1.02 * sum(lengths.values()) / 64
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert {
        sequence_id: row.length for sequence_id, row in sequences.items()
    } == lengths
    for row in packed_rows:
        assert (
            sequences[row.sequence_id].ids[
                4 * row.offset : 4 * (row.offset + row.length)
            ]
            == row.ids
        )


def test_sample_corpus_sequence_count_is_near_lower_bound(spark, sample_dir):
    rows = (
        queries.table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 2048)
    ]
    assert sorted(tuple(row)[:5] for row in packed_rows) == sorted(expected)
    lengths = check_sequence_lengths(packed_rows, 2048)
    assert len(lengths) <= math.ceil(sum(lengths.values()) / 2048) + 2


def test_empty_input_returns_no_pieces(spark):
    assert queries.packing_plan(documents(spark, [])).collect() == []
