"""Test token counting and sequence packing against the tokenizers library."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm import queries
from storepulse.llm.packing import (
    HarmonicPackingConfig,
    Piece,
    assemble_sequences,
    pack_documents,
)
from storepulse.llm.token_counts import count_tokens, bpe_token_count
from storepulse.llm.vocabularies import load_tokenizer, read_vocabulary
from tests.llm.support import EDGE_CASE_ROWS, corpus, sort_records, run_corpus_sql
from tests.support import get_final_plan, rows

# Synthetic fragments whose boundaries tend to expose differences between tokenizers.
TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0  　́̌'<.JΣİé日😀7",
    *[
        "  ",
        "\n\n",
        "'s",
        "'LL",
        "the",
        "2024",
        "...",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|end",
    ],
]
TOKENIZER_EDGE_CASE_ROWS = [
    *EDGE_CASE_ROWS,
    (8, "a" * 50_000),
    *[
        (100 + seed, "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=seed % 40)))
        for seed in range(1500)
    ],
]


def encode_with_reference_tokenizer(
    vocabulary: str, records
) -> list[tuple[int | None, list[int]]]:
    tokenizer = load_tokenizer(read_vocabulary(vocabulary))
    return [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in records
    ]


def unpack_documents(pieces: list[dict]) -> list[tuple[int | None, list[int]]]:
    """Reassemble documents from pieces, asserting that no document or sequence has gaps or overlaps."""
    by_row = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        by_row[piece["doc_id"], piece["row_id"], piece["doc_tokens"]].append(
            (piece["start"], piece["ids"])
        )
        by_sequence[piece["sequence_id"]].append((piece["offset"], piece["ids"]))
        assert len(piece["ids"]) == 4 * piece["length"] > 0
    for parts in (*by_row.values(), *by_sequence.values()):
        parts.sort()
        assert [start for start, _ in parts] == [
            0,
            *accumulate(len(ids) // 4 for _, ids in parts[:-1]),
        ]
    assert max(piece["offset"] + piece["length"] for piece in pieces) <= 2048
    reassembled = {
        key: np.frombuffer(b"".join(ids for _, ids in parts), "<u4").tolist()
        for key, parts in by_row.items()
    }
    assert all(
        len(ids) == doc_tokens for (_, _, doc_tokens), ids in reassembled.items()
    )
    return sort_records((doc_id, ids) for (doc_id, _, _), ids in reassembled.items())


def make_blank_documents(lengths) -> list[Piece]:
    return [
        Piece(n, n, length, 0, bytes(4 * length)) for n, length in enumerate(lengths)
    ]


def test_bpe_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert bpe_token_count("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 2
    assert bpe_token_count("abc", {("a", "b"): 0, ("b", "c"): 1, ("ab", "c"): 2}) == 1
    assert bpe_token_count("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 2
    assert bpe_token_count("", {}) == 0


def test_counts_match_reference_tokenizer_on_edge_cases(spark):
    counts_df = count_tokens(
        corpus(spark, TOKENIZER_EDGE_CASE_ROWS), queries.COUNTING_VOCABULARY
    )
    tokenized = zip(
        TOKENIZER_EDGE_CASE_ROWS,
        encode_with_reference_tokenizer(
            queries.COUNTING_VOCABULARY, TOKENIZER_EDGE_CASE_ROWS
        ),
    )
    assert rows(counts_df) == sort_records(
        (n, len((text or "").encode()), len(ids)) for (n, text), (_, ids) in tokenized
    )


def test_counting_job_matches_reference_tokenizer_without_a_shuffle(spark, sample_data):
    records = rows(
        run_corpus_sql(sample_data / "sf0.001", "SELECT doc_id, text FROM documents")
    )
    result = queries.document_token_counts(spark, str(sample_data / "sf0.001"))
    expected = [
        (n, len(ids), len(ids) > 1024)
        for n, ids in encode_with_reference_tokenizer(
            queries.COUNTING_VOCABULARY, records
        )
    ]
    assert rows(result, "doc_id", "n_tokens", "over_limit") == expected
    assert "Exchange" not in get_final_plan(result)


def test_rejects_incompatible_vocabularies(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(corpus(spark, []), queries.PACKING_VOCABULARY)
    with pytest.raises(ValueError, match="white space"):
        pack_documents(corpus(spark, []), queries.COUNTING_VOCABULARY, 0, by_word=True)


@pytest.mark.parametrize("by_word", [True, False])
def test_packing_round_trips_every_row_exactly_once(spark, by_word):
    vocabulary = queries.PACKING_VOCABULARY if by_word else queries.COUNTING_VOCABULARY
    pieces = (
        pack_documents(
            corpus(spark, TOKENIZER_EDGE_CASE_ROWS), vocabulary, 1, by_word=by_word
        )
        .toArrow()
        .to_pylist()
    )
    assert unpack_documents(pieces) == sort_records(
        (n, [*ids, 1])
        for n, ids in encode_with_reference_tokenizer(
            vocabulary, TOKENIZER_EDGE_CASE_ROWS
        )
    )


def test_packing_job_has_correct_checksums_and_low_padding(spark, sample_data):
    records = rows(
        run_corpus_sql(sample_data / "sf0.001", "SELECT doc_id, text FROM documents")
    )
    ids_by_doc = {
        n: np.array([*ids, 1], "<u4")
        for n, ids in encode_with_reference_tokenizer(
            queries.PACKING_VOCABULARY, records
        )
    }
    result = queries.packed_pieces(spark, str(sample_data / "sf0.001"))
    pieces = rows(result, "doc_id", "start", "length", "ids_crc32", "sequence_id")
    assert all(
        zlib.crc32(ids_by_doc[n][start : start + length]) == checksum
        for n, start, length, checksum, _ in pieces
    )
    total_tokens = sum(piece[2] for piece in pieces)
    assert (
        total_tokens
        == sum(map(len, ids_by_doc.values()))
        > 0.98 * 2048 * len({piece[4] for piece in pieces})
    )


def test_sequence_of_size_class_k_holds_k_documents():
    sequences = HarmonicPackingConfig(60, classes=4, slack=0.5).fill(
        make_blank_documents([31, 21, 16, 30, 20, 17, 13, 14, 15, 15])
    )
    lengths = [[piece.length for piece in pieces] for pieces in sequences]
    assert lengths == [[31], [21, 30], [16, 20, 17], [13, 14, 15, 15]]


def test_document_is_split_only_to_fit_a_slot():
    piece_lengths = [
        [piece.length for piece in HarmonicPackingConfig().cut(document)]
        for document in make_blank_documents([2000, 1500, 4096])
    ]
    assert piece_lengths == [[2000], [1024, 409, 67], [2048, 2048]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 5000), max_size=200))
def test_all_sequences_except_the_last_are_full_within_slack(lengths):
    sequences = list(HarmonicPackingConfig().fill(make_blank_documents(lengths)))
    tokens_by_row = Counter()
    sizes = [sum(piece.length for piece in pieces) for pieces in sequences]
    assert all(size <= 2048 for size in sizes) and all(
        size >= 0.945 * 2048 for size in sizes[:-1]
    )
    for piece in sum(sequences, []):
        tokens_by_row[piece.row_id] += piece.length
    assert tokens_by_row == dict(enumerate(lengths))


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    parts = [(0, 2, [9]), (0, 0, [7, 70_000]), (1, 0, [1, 2, 3, 4])]
    records = [
        (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in parts
    ]
    pieces_df = spark.createDataFrame(
        records, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = rows(assemble_sequences(pieces_df, capacity=8, pad_id=5))
    assert [
        (*metadata, np.frombuffer(ids, "<u4").tolist()) for *metadata, ids in sequences
    ] == [
        (0, 3, (0, 2), [7, 70_000, 9, 5, 5, 5, 5, 5]),
        (1, 4, (0,), [1, 2, 3, 4]),
    ]
