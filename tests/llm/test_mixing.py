"""Test data mixing against independently computed targets and the guarantees of fair queueing."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from storepulse.llm.mixing import MixConfig, mix_documents, build_mix_report
from storepulse.llm.queries import MIX_CONFIG
from tests.llm.support import EDGE_CASE_ROWS, corpus, sort_records, split_words
from tests.support import get_final_plan, rows


def make_skewed_documents() -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(
        ["B", "a", "hot", "z", "￿", "😀", None], [1, 8, 60, 3, 20, 9, 12], k=900
    )
    return [
        (n, "w " * rng.randrange(40), None, source) for n, source in enumerate(sources)
    ]


def compute_redistributed_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped.items()
            if scale * weight > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_each_source_is_within_one_document_of_its_redistributed_target(
    spark, many_partitions
):
    result = build_mix_report(corpus(spark, make_skewed_documents()), MIX_CONFIG)
    report = rows(result)
    by_source = defaultdict(list)
    for _, size, source_size, target, taken, source in report:
        by_source[source, source_size, target].append((size, taken))
    sizes = {
        source: sum(size for size, _ in allocations)
        for (source, _, _), allocations in by_source.items()
    }
    targets = compute_redistributed_targets(
        sizes, dict(zip(["B", "a", "hot", "z", "￿", "😀", None], [5, 2, 1] * 3))
    )

    assert len(by_source) == 7 and targets["B"] == 3 * sizes["B"]
    for (source, source_size, target), allocations in by_source.items():
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert abs(sum(taken for _, taken in allocations) - target) < 39
        epochs = {taken / size for size, taken in allocations if size}
        assert epochs <= {0, 1, 2, 3} and max(epochs) - min(epochs) <= 1
    assert 0 <= sum(sizes.values()) - sum(row[4] for row in report) < 39
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_final_plan(result))
    assert (
        rows(
            build_mix_report(
                corpus(spark, reversed(make_skewed_documents()), partitions=5),
                MIX_CONFIG,
            )
        )
        == report
    )


def test_sources_are_interleaved_in_target_proportions(spark):
    docs = corpus(spark, [(n, "two words", None, "abbbc"[n % 5]) for n in range(200)])
    mixed_df = mix_documents(docs, MixConfig({"a": 3, "b": 1}, share=0.6))
    mixed_table = mixed_df.toArrow()
    source_order = mixed_table["source"].to_pylist()
    assert mixed_df.columns == docs.columns
    assert source_order == list("aaab") * 30
    first_epoch = [
        doc_id for doc_id in mixed_table["doc_id"].to_pylist() if doc_id % 5 == 0
    ][:40]
    assert first_epoch != sorted(first_epoch) == list(range(0, 200, 5))


def test_single_source_of_edge_case_rows_is_sampled_exactly_once(spark):
    docs = corpus(spark, EDGE_CASE_ROWS)
    sizes = [(doc_id, len(split_words(text))) for doc_id, text in EDGE_CASE_ROWS]
    assert rows(
        build_mix_report(docs, MIX_CONFIG), "doc_id", "size", "taken"
    ) == sort_records((n, size, size) for n, size in sizes)
    non_blank_counts = Counter(row for row in EDGE_CASE_ROWS if split_words(row[1]))
    assert (
        Counter(rows(mix_documents(docs, MIX_CONFIG), "doc_id", "text"))
        == non_blank_counts
    )


def test_preserves_every_copy_of_a_heavily_duplicated_row(spark):
    docs = corpus(spark, [(1, "same", None, "a")] * 3000 + [(2, "other", None, "a")])
    assert rows(mix_documents(docs, MIX_CONFIG).groupBy("doc_id").count()) == [
        (1, 3000),
        (2, 1),
    ]


def test_corpus_without_words_has_zero_targets(spark):
    docs = corpus(spark, [(1, None, None, "a"), (2, " ", None, None)])
    assert rows(build_mix_report(docs, MIX_CONFIG)) == [
        (1, 0, 0, 0, 0, "a"),
        (2, 0, 0, 0, 0, None),
    ]
