"""Compare the executor-side Arrow kernels with brute force on generated inputs with many ties."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.operators import kernels

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)

words = st.lists(st.sampled_from("abcd"), max_size=4)
texts_strategy = st.lists(
    st.tuples(st.sampled_from([None, "x", "y"]), words), max_size=12
)
ids = st.sampled_from(["a", "B", "b", "é", "10", "9", "\U0001f45f", "Ａ"])


def make_tile_table(id_col: str, entries: list[tuple]) -> pa.Table:
    schema = pa.schema(
        {
            id_col: pa.string(),
            "category": pa.string(),
            "features": pa.list_(pa.string()),
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, (str(n), *entry))) for n, entry in enumerate(entries)],
        schema,
    )


def grade(left_tokens: list[str], right_tokens: list[str]) -> int:
    a, b = Counter(left_tokens), Counter(right_tokens)
    dot = sum(a[word] * b[word] for word in a)
    return dot and round(1e9 * dot / math.hypot(*a.values()) / math.hypot(*b.values()))


@hypothesis_settings
@given(probes=texts_strategy, items=texts_strategy, block_rows=st.integers(1, 12))
def test_blockwise_top_k_matches_brute_force(probes, items, block_rows):
    blocks = make_tile_table("productid", items).to_batches(block_rows)
    batches = kernels.find_top_k_matches(
        make_tile_table("probe", probes), blocks, kernels.word_cosines, 2
    )
    matches = [match for batch in batches for match in batch.to_pylist()]
    for probe_id, (category_filter, query) in enumerate(probes):
        candidates = [
            (-grade(query, text), str(n))
            for n, (category, text) in enumerate(items)
            if category_filter in (None, category)
        ]
        actual = [
            (-match["grade"], match["productid"])
            for match in matches
            if match["probe"] == str(probe_id)
        ]
        assert (
            sorted(actual)[:2] == sorted(match for match in candidates if match[0])[:2]
        )


def test_top_k_excludes_any_number_of_known_products():
    known_ids = pa.array([[str(n) for n in range(98)] + ["elsewhere"], None, ["0"]])
    probes = make_tile_table("probe", [(None, ["a"])] * 3).append_column(
        "known", known_ids
    )
    (matches,) = kernels.find_top_k_matches(
        probes,
        [make_tile_table("productid", [(None, ["a"])] * 100)],
        kernels.word_cosines,
        2,
    )
    assert matches["productid"].to_pylist() == ["98", "99", "0", "1", "1", "10"]


@hypothesis_settings
@given(links=st.lists(st.tuples(ids, ids), min_size=1, max_size=8))
def test_each_node_maps_to_min_id_of_its_connected_component(links):
    components = {node: {node} for edge in links for node in edge}
    for a, b in links:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    result = kernels.compute_local_components(
        pa.table(list(zip(*links)), names=["node", "parent"])
    )
    assert dict(zip(*result.to_pydict().values())) == {
        n: min(c) for n, c in components.items() if n != min(c)
    }
