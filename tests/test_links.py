"""Tests for the product graph jobs on edge cases: a long chain and a graph with no edges."""

from __future__ import annotations

import random

import numpy as np
import pytest

from storepulse.operators import links
from storepulse.plans import links as jobs
from storepulse.sources.tables import read_table, read_tables
from tests.support import rows, write_source_tables


def find_substitutes(spark, source, links_per_block):
    metadata, inventory = read_tables(spark, source, "product_metadata", "inventory")
    return links.find_in_stock_substitutes(
        *links.build_link_graph(metadata), inventory, links_per_block
    )


def test_bidirectional_chain_converges_in_few_iterations(
    spark, tmp_path, many_partitions, monkeypatch
):
    original_finish = links._finish_locally
    iterations = []
    monkeypatch.setattr(
        links,
        "_finish_locally",
        lambda *args: iterations.append(1) or original_finish(*args),
    )
    chain = [
        {"productid": f"C{n}", "similar_products": [f"C{n - 1}", f"C{n + 1}"]}
        for n in range(201)
    ]
    inventory = [{"productid": f"C{n}", "stock": n // 200} for n in range(201)]
    source = write_source_tables(tmp_path, product_metadata=chain, inventory=inventory)
    assert rows(find_substitutes(spark, source, 2)) == sorted(
        (f"C{n}", "C200", 200 - n, 1) for n in range(200)
    )
    assert len(iterations) <= 11


def test_link_rank_is_uniform_without_edges(spark, tmp_path):
    source = write_source_tables(
        tmp_path, product_metadata=[{"productid": "A"}, {"productid": "B"}]
    )
    assert rows(jobs.product_link_rank(spark, source)) == [
        ("A", 0, 0, 0.5),
        ("B", 0, 0, 0.5),
    ]
