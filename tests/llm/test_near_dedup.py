"""Test MinHash signatures, and check document and line near-deduplication against an all-pairs comparison."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storepulse.llm import queries, similarity
from storepulse.llm.blocks import RaggedArray
from storepulse.llm.line_dedup import (
    LINE_LSH_CONFIG,
    find_duplicate_lines,
    remove_duplicate_lines,
)
from storepulse.llm.minhash import (
    verify_star_candidates,
    build_probe_order,
    compute_signatures,
)
from storepulse.llm.near_dedup import (
    DOCUMENT_LSH_CONFIG,
    drop_near_duplicates,
    near_duplicates,
)
from storepulse.operators.kernels import compute_local_components
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    corpus,
    brute_force_components,
    generate_words,
    shingle_set,
    split_words,
)
from tests.support import rows


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> list[str]:
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(words)), num_edits),
            generate_words(10_000 + seed, num_edits),
        )
    )
    return [replacements.get(index, word) for index, word in enumerate(words)]


def make_near_duplicate_texts() -> list[str]:
    """Return a shuffled mix of chained overlapping texts, copies near the threshold and texts that share a passage."""
    chain = [generate_words(1, 400)[start : start + 60] for start in range(0, 200, 7)]
    edited_copies = [
        apply_random_edits(generate_words(2, 80), 1 + seed % 4, seed)
        for seed in range(60)
    ]
    shared_prefix_texts = [
        generate_words(3, 60) + generate_words(100 + seed, 5 + seed % 20)
        for seed in range(60)
    ]
    texts = [" ".join(words) for words in chain + edited_copies + shared_prefix_texts]
    random.Random(0).shuffle(texts)
    return texts


def assert_matches_brute_force(spark, texts, lsh_config):
    shingle_sets = [shingle_set(split_words(text)) for text in texts]
    result = near_duplicates(corpus(spark, enumerate(texts)), lsh_config)
    expected = list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            brute_force_components(shingle_sets, 75),
        )
    )
    assert rows(result, "doc_id", "n_shingles", "component_id") == expected


@pytest.fixture
def one_bucket(monkeypatch):
    """Force every text into one LSH bucket, so that no other band can recover an edge that a star misses."""
    original_signature = similarity._signature
    single_bucket = F.array(F.lit(7).cast("long"))
    monkeypatch.setattr(
        similarity,
        "_signature",
        lambda lsh_config: original_signature(lsh_config).withField(
            "buckets", single_bucket
        ),
    )
    return replace(DOCUMENT_LSH_CONFIG, bands=1)


@pytest.mark.parametrize("union", [4, 40, 4000])
def test_signature_agreement_estimates_jaccard_even_when_most_bins_are_empty(union):
    hash_sets = np.random.default_rng(0).integers(0, 2**64, (400, union), np.uint64)
    left, right = (
        compute_signatures(
            RaggedArray(hashes.ravel(), np.full(len(hashes), hashes.shape[1])),
            build_probe_order(240),
        )
        for hashes in (hash_sets, hash_sets[:, : union * 3 // 4])
    )
    assert all(
        np.isin(signature, hash_set).all()
        for signature, hash_set in zip(left, hash_sets)
    )
    assert (left == right).mean() == pytest.approx(0.75, abs=0.01)


@pytest.mark.parametrize(
    ("scheme", "join", "least"),
    [(DOCUMENT_LSH_CONFIG, " ".join, 1.0), (LINE_LSH_CONFIG, "".join, 0.98)],
)
def test_pairs_exactly_at_threshold_share_a_bucket(scheme, join, least):
    rng = random.Random(0)
    token_lists = [
        [chr(rng.randrange(0x4E00, 0x9000)) for _ in range(104)] for _ in range(2000)
    ]
    left, right = (
        scheme.signer()(pa.array([join(tokens[:length]) for tokens in token_lists]))
        .field("buckets")
        .to_pylist()
        for length in (104, scheme.percent + 4)
    )
    assert np.mean([bool(set(a) & set(b)) for a, b in zip(left, right)]) >= least
    assert scheme.recall(scheme.percent / 100) > 0.99


@pytest.mark.parametrize("tiles", [1, 3, 40])
def test_star_verification_returns_a_spanning_forest_per_tile(tiles):
    texts = make_near_duplicate_texts()
    tile_ids = np.arange(len(texts)) * tiles // len(texts)
    candidates = pa.table(
        {
            "tile": tile_ids,
            "component": range(len(texts)),
            "is_hub": tile_ids >= 0,
            "text": texts,
        }
    )
    edges = verify_star_candidates(candidates, DOCUMENT_LSH_CONFIG).rename_columns(
        ["node", "parent"]
    )
    component_ids = brute_force_components(
        [
            {(n, shingle) for shingle in shingle_set(split_words(text))}
            for n, text in zip(tile_ids, texts)
        ],
        75,
    )
    expected = [(node, root) for node, root in enumerate(component_ids) if node != root]
    assert len(edges) == len(expected)
    assert rows(compute_local_components(pa.table(edges))) == expected


def test_job_matches_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    assert_matches_sql(
        queries.near_duplicates(spark, str(data_dir)), data_dir, "near_duplicates"
    )


def test_components_match_brute_force(spark, many_partitions):
    assert_matches_brute_force(spark, make_near_duplicate_texts(), DOCUMENT_LSH_CONFIG)


@pytest.mark.parametrize("block_bytes", [20_000, 3_000])
def test_tiled_or_oversized_buckets_lose_no_edges(spark, one_bucket, block_bytes):
    assert_matches_brute_force(
        spark, make_near_duplicate_texts(), replace(one_bucket, block_bytes=block_bytes)
    )


@pytest.fixture
def members(monkeypatch) -> list[int]:
    """Record the number of star members in each verification pass."""
    original_confirmed = similarity._confirmed
    counts = []

    def counting_spy(stars_df, *args):
        counts.append(stars_df.count())
        return original_confirmed(stars_df, *args)

    monkeypatch.setattr(similarity, "_confirmed", counting_spy)
    return counts


def test_copies_similar_only_to_their_original_resolve_in_one_pass(spark, members):
    texts = [
        apply_random_edits(generate_words(0, 100), 2, seed) for seed in range(400)
    ] + [generate_words(0, 100)]
    assert (
        near_duplicates(corpus(spark, enumerate(map(" ".join, texts))))
        .where("kept")
        .count()
        == 1
    )
    assert len(members) == 1


def test_texts_sharing_only_a_passage_skip_tiled_comparison(spark, one_bucket, members):
    docs = corpus(
        spark,
        [
            (n, " ".join(generate_words(0, 60) + generate_words(1 + n, 12)))
            for n in range(500)
        ],
    )
    assert (
        near_duplicates(docs, replace(one_bucket, block_bytes=3_000))
        .where("kept")
        .count()
        == 500
    )
    assert members == [500, 0]


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = generate_words(0, 104)
    texts = [
        " ".join(words),
        " ".join(words[:79]),
        " ".join(words[26:]),
        "Ab\tC",
        "aB  c\n",
        "É",
        "é",
    ]
    result = near_duplicates(corpus(spark, enumerate(texts)))
    assert rows(result, "doc_id", "component_id") == list(
        enumerate([0, 0, 2, 3, 3, 5, 6])
    )


def test_document_dedup_handles_edge_case_rows(spark):
    assert rows(
        near_duplicates(corpus(spark, EDGE_CASE_ROWS)),
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    ) == [
        (-6, 1, -6, True),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        *[(4, 1, 4, True)] * 3,
        (5, 1, 4, False),
        (7, 59_997, 7, True),
        (2**62, 59_997, 7, False),
        (None, 0, None, True),
        (None, 1, 4, False),
        (None, 3, None, True),
    ]


def test_keeps_one_row_per_component_even_with_duplicate_ids(spark):
    docs = corpus(
        spark,
        [
            (1, "a b"),
            (1, "a b"),
            (1, "A B"),
            (2, "a  b"),
            (1, "other"),
            (3, None),
            (4, ""),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df.select("doc_id", F.lower("text"))) == [
        (1, "a b"),
        (1, "other"),
        (3, None),
        (4, ""),
    ]


def test_line_dedup_keeps_first_line_of_each_brute_force_component(
    spark, many_partitions
):
    lines = [
        " ".join(apply_random_edits(generate_words(seed % 25, 20), seed % 4, seed))
        for seed in range(200)
    ] + ["abc", "abd", "abc"]
    random.Random(0).shuffle(lines)
    component_ids = brute_force_components(
        [shingle_set(line) for line in lines], LINE_LSH_CONFIG.percent
    )
    line_ranges = [
        range(start, min(start + 7, len(lines))) for start in range(0, len(lines), 7)
    ]
    docs = corpus(
        spark,
        [
            (n, "\n".join(lines[i] for i in line_range))
            for n, line_range in enumerate(line_ranges)
        ],
    )
    expected = [
        (n, "\n".join(lines[i] for i in line_range if component_ids[i] == i))
        for n, line_range in enumerate(line_ranges)
    ]
    assert len(set(component_ids)) < len(
        set(lines)
    ), "some lines must be alike without being equal"
    assert rows(remove_duplicate_lines(docs), "doc_id", "text") == expected


def test_duplicate_line_references_the_retained_line(spark):
    boilerplate = "Subscribe to our newsletter for weekly offers and news"
    docs = corpus(
        spark,
        [
            (2, f"{boilerplate}!\n\nmine\n\nmine"),
            (1, f"first\n{boilerplate}"),
            (None, boilerplate),
        ],
    )
    duplicates = rows(
        find_duplicate_lines(docs), "doc_id", "line", "keep_id", "keep_line"
    )
    assert duplicates == [(2, 0, 1, 1), (2, 4, 2, 2), (None, 0, 1, 1)]


def test_line_dedup_handles_edge_case_rows(spark):
    result = remove_duplicate_lines(corpus(spark, EDGE_CASE_ROWS))
    assert rows(
        result.select("doc_id", "text", "n_lines", F.size("removed_lines"))
    ) == [
        (-6, dict(EDGE_CASE_ROWS)[-6], 4, 0),
        (1, "", 1, 0),
        (2, "", 1, 0),
        (3, " \t\r\n\v\f", 2, 0),
        *[(4, "one", 1, 0)] * 2,
        (4, "same id, other text", 1, 0),
        (5, "ONE", 1, 0),
        (7, dict(EDGE_CASE_ROWS)[7], 300, 0),
        (2**62, "", 300, 300),
        (None, "", 1, 0),
        (None, "", 1, 1),
        (None, "no id at all on this row", 1, 0),
    ]
