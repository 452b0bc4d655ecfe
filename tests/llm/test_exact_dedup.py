"""Test quotient filters against Counter, and exact deduplication against reference SQL and hand-computed results."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storepulse.llm import queries
from storepulse.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    find_duplicate_fingerprints,
)
from storepulse.llm.quotient_filter import QuotientFilter
from tests.llm.support import EDGE_CASE_ROWS, assert_matches_sql, corpus
from tests.support import rows

FINGERPRINTS = st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 9), min_size=1)


@settings(deadline=None)
@given(st.lists(FINGERPRINTS, min_size=1, max_size=5))
def test_merging_filters_preserves_fingerprint_counts(batches):
    filters = [
        QuotientFilter.build(np.array(batch), np.full(len(batch), 300))
        for batch in batches
    ]
    expected = sorted(
        (fingerprint, 300 * count)
        for fingerprint, count in Counter(sum(batches, [])).items()
    )
    assert list(zip(*QuotientFilter.merge(filters).items())) == expected


def test_counting_filter_is_smaller_than_raw_fingerprints():
    fingerprints = np.random.default_rng(0).integers(0, 2**63, 100_000)
    quotient_filter = QuotientFilter.build(fingerprints, np.ones_like(fingerprints))
    assert sum(map(len, quotient_filter[1:])) < fingerprints.nbytes


def test_finds_duplicates_across_partitions_and_small_filters(spark):
    fingerprints_df = spark.range(0, 1030, numPartitions=5).select(
        (F.col("id") % 1000 * 7919).alias("fingerprint")
    )
    assert rows(find_duplicate_fingerprints(fingerprints_df, filter_size=64)) == [
        (n * 7919,) for n in range(30)
    ]


def test_job_matches_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    assert_matches_sql(
        queries.exact_duplicates(spark, str(data_dir)), data_dir, "exact_duplicates"
    )


@pytest.mark.parametrize("bits", [63, 1])
def test_fingerprint_collisions_are_resolved_by_comparing_bytes(
    spark, many_partitions, bits
):
    assert rows(
        exact_duplicates(corpus(spark, EDGE_CASE_ROWS), bits),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == [
        (-6, -6, 1, True),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (4, 4, 3, False),
        (4, 4, 3, True),
        (5, 5, 1, True),
        (7, 7, 1, True),
        (2**62, 2**62, 1, True),
        (None, 2, 3, False),
        (None, 4, 3, False),
        (None, None, 1, True),
    ]


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = corpus(
        spark,
        [
            (1, "a", "en"),
            (2, "a", "fr"),
            (2, "a", "de"),
            (2, "b"),
            (None, "c"),
            (3, None),
            (0, ""),
        ],
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "text", "lang") == [
        (2, "a", "de"),
        (2, "b", None),
        (3, None, None),
        (None, "c", None),
    ]
